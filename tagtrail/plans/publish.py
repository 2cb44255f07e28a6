"""Publishing several report tables at once.

Dashboards join reports, so all of them must come from the same shards. Every
build writes its rows into partitions of its own, and one small view says which
build is live. Replacing that view is a single catalog change, so it puts all
reports live together. Until then readers see the build before, also if this
one stops halfway. The build that was live before is kept to fall back to.

One publisher at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.errors import missing_pages, website_errors
from tagtrail.operators.sessions import user_sessions
from tagtrail.operators.vitals import web_vitals_summary
from tagtrail.plans import tables

Report = Callable[[DataFrame], DataFrame]

#: The reports that go live together, built from export events.
REPORTS: dict[str, Report] = {
    "user_sessions": user_sessions,
    "web_vitals_summary": lambda events: web_vitals_summary(events, seconds=True),
    "website_errors": website_errors,
    "missing_pages": missing_pages,
}


def _day(rows: DataFrame) -> Column:
    return F.col("session_date_pt") if "session_date_pt" in rows.columns else F.to_date("event_timestamp")


def _builds_table(namespace: str, report: str) -> str:
    return f"{namespace}.{report}_builds"


def _point(spark: SparkSession, namespace: str, live: int | None, previous: int | None) -> None:
    live, previous = ("NULL" if b is None else str(b) for b in (live, previous))
    select = f"SELECT CAST({live} AS INT) AS build, CAST({previous} AS INT) AS previous"
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.live_build AS {select}")


def live_build(spark: SparkSession, namespace: str) -> tuple[int | None, int | None]:
    """Numbers of the live build and of the one before it."""
    if not tables.table_exists(spark, f"{namespace}.live_build"):
        return None, None
    return tuple(spark.table(f"{namespace}.live_build").first())


def _stored_partitions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Build and day of every partition, from the catalog."""
    if not tables.table_exists(spark, table):
        return []
    pairs = (r[0].split("/") for r in spark.sql(f"SHOW PARTITIONS {table}").collect())
    return [(int(build.split("=", 1)[1]), day.split("=", 1)[1]) for build, day in pairs]


def publish(spark: SparkSession, events: DataFrame, namespace: str, reports: Mapping[str, Report] = REPORTS) -> int:
    """Build all ``reports`` from the shards that ``events`` holds now, then put them live together.

    Each report is read as the view ``namespace.report``. Builds older than the
    one that was live before, and what stopped builds left, are removed once
    the new one is live. Returns the number of the new build.
    """
    tables.ensure_namespace(spark, namespace)
    live, previous = live_build(spark, namespace)
    if live is None:
        _point(spark, namespace, None, None)
    stored = [b for r in reports for b, _ in _stored_partitions(spark, _builds_table(namespace, r))]
    build = 1 + max([*stored, live or 0, previous or 0])

    shards = [r[0] for r in events.select("table_suffix").distinct().collect()]  # later ones wait for the next build
    fixed = events.where(F.col("table_suffix").isin(shards))
    for name, report in reports.items():
        table = _builds_table(namespace, name)
        with tables.compiled_code(spark):
            rows = report(fixed)
            placed = rows.select("*", F.lit(build).alias("build"), _day(rows).alias("day"))
            placed.hint("rebalance", "day").write.mode("append").partitionBy("build", "day").saveAsTable(table)
        shown = ", ".join(f"`{c}`" for c in rows.columns)
        of_live = f"SELECT {shown} FROM {table} WHERE build = (SELECT build FROM {namespace}.live_build)"
        spark.sql(f"CREATE VIEW IF NOT EXISTS {namespace}.{name} AS {of_live}")
    _point(spark, namespace, build, live)
    _remove_builds(spark, namespace, reports, keep={build, live})
    return build


def fall_back(spark: SparkSession, namespace: str) -> int:
    """Put the build before live again, for all reports; the one that was live is kept. Returns its number."""
    live, previous = live_build(spark, namespace)
    if previous is None:
        raise ValueError(f"{namespace} has no build to fall back to")
    _point(spark, namespace, previous, live)
    return previous


def _remove_builds(spark: SparkSession, namespace: str, reports: Mapping[str, Report], keep: set[int | None]) -> None:
    for name in reports:
        table = _builds_table(namespace, name)
        old = [(b, d) for b, d in _stored_partitions(spark, table) if b not in keep]
        specs = (f"PARTITION (build = {b}, day = {'NULL' if d == tables.NO_DAY else repr(d)})" for b, d in old)
        if old:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def stored_builds(spark: SparkSession, namespace: str, reports: Mapping[str, Report] = REPORTS) -> DataFrame:
    """Rows of every stored build by report and day, and whether it is live."""
    live, _ = live_build(spark, namespace)
    out = None
    for name in reports:
        rows = spark.table(_builds_table(namespace, name)).groupBy("build", "day").agg(F.count(F.lit(1)).alias("rows"))
        is_live = (F.col("build") == F.lit(live)).alias("live")
        part = rows.select("build", is_live, F.lit(name).alias("report_table"), "day", "rows")
        out = part if out is None else out.unionByName(part)
    return out
