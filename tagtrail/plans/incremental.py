"""Incremental refresh of the sessions and error tables.

Both refreshes find their cutoff from the stored data (never the clock), then
read only the export shards from the cutoff on, so a daily run scans a few
shards instead of the whole history.

* Sessions: rows from the cutoff on are recomputed and their partitions
  rewritten with survivors plus replacements (staged, replayable).
* Errors: unseen exceptions are appended; stored rows are never updated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrail.operators.errors import ERROR_COLUMNS, website_errors
from tagtrail.operators.sessions import SESSION_COLUMNS, user_sessions
from tagtrail.plans import tables
from tagtrail.sources.export import shard_range


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def _ensure_namespace_of(spark: SparkSession, name: str) -> None:
    """Create the namespace of a qualified table name when absent."""
    if "." in name:
        tables.ensure_namespace(spark, name.rsplit(".", 1)[0])


def refresh_cutoff(spark: SparkSession, name: str, column: str, days: int) -> dt.date | None:
    """Newest stored ``column`` day minus ``days``; None for an empty table."""
    row = spark.table(name).agg(F.date_sub(F.to_date(F.max(column)), days).alias("c")).first()
    return row["c"] if row else None


SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField(c, t)
        for c, t in zip(
            SESSION_COLUMNS,
            [
                T.StringType(),
                T.StringType(),
                T.LongType(),
                T.DateType(),
                T.TimestampType(),
                T.DateType(),
                T.TimestampType(),
                T.TimestampType(),
                T.StringType(),
                T.LongType(),
                *[T.LongType()] * 11,
                T.DoubleType(),
                T.StringType(),
                T.DoubleType(),
                *[T.StringType()] * 12,
                T.BooleanType(),
                T.StringType(),
                T.DoubleType(),
                *[T.StringType()] * 4,
            ],
        )
    ]
)

SESSIONS_VERSION = "5.8"


def refresh_sessions(
    spark: SparkSession,
    events: DataFrame,
    name: str,
    as_of: dt.date | str,
    lookback_days: int = 2,
    initial_days: int | None = None,
    max_session_days: int = 1,
    version: str = SESSIONS_VERSION,
) -> dict:
    """Bring the sessions table ``name`` up to date from ``events``.

    The cutoff ``c`` is the newest stored ``session_date`` minus
    ``lookback_days``. Stored rows with ``session_date >= c`` are removed;
    sessions are recomputed from the shards between ``c - max_session_days``
    and ``as_of`` (as text, so intraday shards are left out), and those with
    an event on or after ``c`` replace any stored row with the same
    ``unique_session_id``. Each touched ``session_date_pt`` partition is
    rewritten with its survivors. An empty table is loaded from every shard,
    or from the last ``initial_days`` days; a first load that was interrupted is
    done again.

    The scan always goes on to the newest stored day, even past ``as_of``, so
    no row is removed whose shard isn't read again. A session that began before
    the scanned shards keeps one row, which then covers those shards alone;
    :func:`tagtrail.plans.affected.refresh_affected` rebuilds such sessions whole.
    """
    as_of = _as_date(as_of)
    _ensure_namespace_of(spark, name)
    tables.versioned_table(spark, name, SESSIONS_SCHEMA, "session_date_pt", version)
    tables.replay_staged(spark, name, "session_date_pt")
    tables.forget_half_load(spark, name, "session_date_pt")
    cutoff = refresh_cutoff(spark, name, "session_date", lookback_days)

    if cutoff is None:
        source = events
        if initial_days is not None:
            source = shard_range(events, as_of - dt.timedelta(days=initial_days), as_of)
        tables.load_first(user_sessions(source), name, "session_date_pt")
        return {"cutoff": None, "mode": "initial"}

    as_of = max(as_of, cutoff + dt.timedelta(days=lookback_days + 1))
    scan = shard_range(events, cutoff - dt.timedelta(days=max_session_days), as_of)
    fresh = user_sessions(scan, extra={"_last_event_date": F.max("event_date")}).where(
        F.to_date(F.col("_last_event_date"), "yyyyMMdd") >= F.lit(cutoff)
    ).drop("_last_event_date")
    fresh = fresh.persist()
    stored = spark.table(name)
    fresh_keys = fresh.select("unique_session_id")
    # A session may be of any length, so its id is looked up in the whole table, of which only ids and days are read.
    replaced = stored.select("unique_session_id", "session_date_pt").join(fresh_keys, "unique_session_id", "left_semi")
    removed = F.coalesce(F.col("session_date") >= F.lit(cutoff), F.lit(False))
    places = stored.where(removed).select("session_date_pt").unionByName(replaced.select("session_date_pt"))
    touched_rows = places.unionByName(fresh.select("session_date_pt")).distinct().collect()
    days = sorted(str(r[0]) for r in touched_rows if r[0] is not None)
    touched = days + [None] * any(r[0] is None for r in touched_rows)
    day = F.col("session_date_pt")
    rewritten = day.isin(days) | (day.isNull() if None in touched else F.lit(False))
    survivors = stored.where(rewritten & ~removed).join(fresh_keys, "unique_session_id", "left_anti")
    new_rows = survivors.unionByName(fresh.select(*stored.columns))
    tables.replace_partitions(spark, name, new_rows, "session_date_pt", touched)
    fresh.unpersist()
    return {"cutoff": cutoff, "mode": "incremental", "touched": touched}


ERRORS_INCREMENTAL_COLUMNS = ["last_updated", *ERROR_COLUMNS]
ERRORS_SCHEMA = T.StructType(
    [T.StructField("last_updated", T.TimestampType())]
    + [
        T.StructField(c, T.TimestampType() if c in ("event_timestamp", "event_date") else T.StringType())
        for c in ERROR_COLUMNS
    ]
    + [T.StructField("event_day", T.DateType())]
)
ERROR_MATCH_KEYS = ["event_timestamp", "error_message", "page_location"]


def merge_insert_only(source: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows with no target row equal on ``keys`` (NULLs count as equal)."""
    cond = None
    for k in keys:
        c = source[k].eqNullSafe(target[k])
        cond = c if cond is None else cond & c
    return source.join(target.select(*keys), cond, "left_anti")


def ensure_session_table(spark: SparkSession, name: str, version: str = SESSIONS_VERSION) -> None:
    """Create the sessions table (and its namespace) when absent, at schema ``version``."""
    _ensure_namespace_of(spark, name)
    tables.versioned_table(spark, name, SESSIONS_SCHEMA, "session_date_pt", version)


def ensure_error_table(spark: SparkSession, name: str) -> None:
    """Create the incremental error table (and its namespace) when absent."""
    _ensure_namespace_of(spark, name)
    tables.ensure_table(spark, name, ERRORS_SCHEMA, "event_day")


def refresh_errors(
    spark: SparkSession,
    events: DataFrame,
    name: str,
    as_of: dt.date | str,
    lookback_days: int = 2,
    since: dt.date | None = None,
) -> dict:
    """Append unseen exceptions to the error table ``name``; never update stored rows.

    The cutoff ``c`` is the newest stored ``event_date`` minus
    ``lookback_days``. Candidates are the exceptions of shards between ``c``
    and the day before ``as_of`` (as text). A candidate is inserted unless
    the table already holds a row with equal ``event_timestamp``,
    ``error_message`` and ``page_location``, NULLs counting as equal; so
    rerunning adds nothing, while repeats inside the source are all kept.
    The stored side of the match reads only partitions from the earliest
    candidate day on, and the rows without a readable time. If the table holds
    only such rows, there is no cutoff and all shards are read. ``since`` names
    the oldest shard that was exported again; the cutoff then reaches back to it.
    """
    as_of = _as_date(as_of)
    _ensure_namespace_of(spark, name)
    tables.ensure_table(spark, name, ERRORS_SCHEMA, "event_day")
    tables.forget_half_load(spark, name, "event_day")
    cutoff = refresh_cutoff(spark, name, "event_date", lookback_days)

    def stamped(df: DataFrame) -> DataFrame:
        return df.select(
            F.current_timestamp().alias("last_updated"),
            *ERROR_COLUMNS,
            F.to_date("event_timestamp").alias("event_day"),
        )

    if cutoff is None and spark.table(name).isEmpty():
        tables.load_first(stamped(website_errors(events)), name, "event_day")
        return {"cutoff": None, "mode": "initial"}

    if cutoff is not None:
        cutoff = min(cutoff, since or cutoff)
    candidates = website_errors(shard_range(events, cutoff, as_of - dt.timedelta(days=1))).persist()
    first_day = candidates.agg(F.min(F.to_date("event_timestamp"))).first()[0]
    day = F.col("event_day")
    target = spark.table(name).where(day.isNull() | (day >= F.lit(first_day)))
    unseen = merge_insert_only(candidates, target, ERROR_MATCH_KEYS)
    tables.append_rows(stamped(unseen), name, "event_day")
    candidates.unpersist()
    return {"cutoff": cutoff, "mode": "incremental"}
