"""Keeping a report table current by recomputing only what new shards touch.

A daily export arrives in shards, late, more than once, or first as an intraday
shard that the daily one replaces. A stored row is out of date exactly if a
shard that came or went holds events of its key (a session, say). To find those
keys, and then the other shards that hold the rest of their events, an index
table next to the report lists the keys of each shard that it was built from.

A refresh therefore reads the shards that came, the older shards that share a
key with them, and the report's days that change; everything else stays as it
is. It may run again at any time: the index is brought up to date last, so a
refresh that was stopped does the same work once more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrail.functions.params import param_int
from tagtrail.operators.sessions import user_sessions
from tagtrail.operators.vitals import web_vitals_summary
from tagtrail.plans import tables
from tagtrail.session import shared_dir

SHARD = "table_suffix"

#: Table property that says which table lists the keys of each shard.
INDEX_PROPERTY = "keys_by_shard"


@dataclass(frozen=True)
class Report:
    """A report whose rows each depend on the events of one key."""

    build: Callable[[DataFrame], DataFrame]
    #: The key of an event, by the report's column that holds it.
    keys: dict[str, Column]
    #: Columns that tell the report's rows apart.
    row_keys: list[str]
    #: The column by whose days the table is partitioned.
    day: str
    cluster_by: list[str]


def sessions_report() -> Report:
    keys = {"user_pseudo_id": F.col("user_pseudo_id"), "ga_session_id": param_int("ga_session_id")}
    return Report(user_sessions, keys, list(keys), "session_date_pt", [])


def web_vitals_report() -> Report:
    """The web-vitals summary. Its labels belong to a session id, whoever had it."""

    def build(events: DataFrame) -> DataFrame:
        summary = web_vitals_summary(events, seconds=True)
        return summary.withColumn("event_day", F.to_date("event_timestamp"))

    keys = {"ga_session_id": param_int("ga_session_id")}
    return Report(build, keys, ["ga_session_id", "metric_id"], "event_day", ["metric_name"])


def counted_shards(events: DataFrame) -> list[str]:
    """Suffixes of the shards that count: all but the intraday ones whose day has its daily shard."""
    present = {r[0] for r in events.select(SHARD).distinct().collect()}  # one or two for each day
    return sorted(s for s in present if s.removeprefix("intraday_") == s or s.removeprefix("intraday_") not in present)


def _index(spark: SparkSession, name: str, report: Report) -> str:
    """The table that lists the keys of each shard stored in ``name``; a new or recreated table starts without any."""
    index = tables.table_properties(spark, name).get(INDEX_PROPERTY)
    if index is None or not tables.table_exists(spark, index):
        index = f"{name}__keys"
        for old in (f"{index}__staging", index):
            spark.sql(f"DROP TABLE IF EXISTS {old}")
        fields = [f for f in spark.table(name).schema.fields if f.name in report.keys]
        tables.ensure_table(spark, index, T.StructType([*fields, T.StructField(SHARD, T.StringType())]), SHARD)
        tables.set_table_property(spark, name, INDEX_PROPERTY, index)
    tables.replay_staged(spark, index, SHARD)
    return index


def _days(rows: DataFrame, column: str) -> list[str | None]:
    return [None if r[0] is None else str(r[0]) for r in rows.select(column).distinct().collect()]


def refresh_affected(
    spark: SparkSession, events: DataFrame, name: str, report: Report, arrived: Iterable[str] = ()
) -> dict:
    """Bring table ``name`` to what ``report`` makes of all counted shards of ``events``.

    The table is created when absent. ``arrived`` names shards that were
    written again under a suffix known before. Rows that come out as they were
    keep their ``last_updated``. Returns the shards that came and went and the
    days that were rewritten; with no such shard nothing is read or written.
    """
    shared_dir(spark)
    if "." in name:
        tables.ensure_namespace(spark, name.rsplit(".", 1)[0])
    tables.ensure_table(spark, name, report.build(events.limit(0)).schema, report.day)
    tables.replay_staged(spark, name, report.day)
    index = _index(spark, name, report)
    stored, listed, keys = spark.table(name), spark.table(index), list(report.keys)

    counted, known = counted_shards(events), set(tables.partition_values(spark, index))
    if not known:
        tables.forget_half_load(spark, name, report.day)
    came = sorted((set(counted) - known) | (set(arrived) & set(counted)))
    moved = came + sorted(known - set(counted))
    if not moved:
        return {"came": [], "went": [], "days": []}

    found = events.where(F.col(SHARD).isin(came)).select(*(c.alias(k) for k, c in report.keys.items()), SHARD)
    found = found.distinct().checkpoint()
    # A shard without any key still gets its place in the index.
    seen = spark.createDataFrame([(s,) for s in came], f"{SHARD} string")
    keys_by_shard = found.unionByName(seen, allowMissingColumns=True)

    if not known and not tables.partition_values(spark, name):
        # Nothing is stored that could be compared or has to stay.
        rows = report.build(events.where(F.col(SHARD).isin(came))).dropna(subset=keys)
        with tables.compiled_code(spark):
            tables.load_first(rows, name, report.day, report.cluster_by)
        tables.replace_partitions(spark, index, keys_by_shard, SHARD, moved)
        filled = (None if v == tables.NO_DAY else v for v in tables.partition_values(spark, name))
        return {"came": came, "went": [], "days": sorted(filled, key=str)}

    changed = listed.where(F.col(SHARD).isin(moved)).unionByName(found).select(*keys).dropna().distinct().checkpoint()
    others = listed.where(~F.col(SHARD).isin(moved)).join(changed, keys, "left_semi")
    shards = came + [r[0] for r in others.select(SHARD).distinct().collect()]

    # Picked after the build, as events are far wider than what reports make of them.
    rebuilt = report.build(events.where(F.col(SHARD).isin(shards))).join(changed, keys, "left_semi")

    # To find the days of outdated rows, only their keys and days are read.
    old_days = _days(stored.select(*keys, report.day).join(changed, keys, "left_semi"), report.day)
    outdated = stored.where(tables.on_partitions(report.day, old_days)).join(changed, keys, "left_semi")
    with tables.compiled_code(spark):
        fresh = _keep_unchanged(rebuilt, outdated, report.row_keys).checkpoint()

    days = sorted({*old_days, *_days(fresh, report.day)}, key=str)
    survivors = stored.where(tables.on_partitions(report.day, days)).join(changed, keys, "left_anti")
    tables.replace_partitions(spark, name, survivors.unionByName(fresh), report.day, days, report.cluster_by)
    tables.replace_partitions(spark, index, keys_by_shard, SHARD, moved)
    return {"came": came, "went": moved[len(came) :], "days": days}


def _keep_unchanged(fresh: DataFrame, stored: DataFrame, row_keys: list[str]) -> DataFrame:
    """``fresh`` with the ``last_updated`` of those ``stored`` rows that equal it in all other columns."""
    text = F.to_json(F.struct(*(c for c in stored.columns if c != "last_updated")), {"ignoreNullFields": "false"})
    content = F.sha2(text, 256)
    before = stored.select(*(F.col(k).alias(f"_{k}") for k in row_keys), content.alias("_was"), F.col("last_updated").alias("_since"))
    same = F.col("_is") == F.col("_was")
    for k in row_keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    matched = fresh.select(*stored.columns, content.alias("_is")).join(before, same, "left")
    return matched.withColumn("last_updated", F.coalesce("_since", "last_updated")).select(*stored.columns)
