"""The event export read as a stream.

``realtime_active_users`` keeps state by minute and forms windows on read. ``late_data_refresh``
is a file stream over arriving daily shards that calls the batch refreshes
from ``foreachBatch``: re-exported days replace earlier data, which keyed
stream state cannot express, while the refreshes already handle it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.plans.affected import refresh_affected, sessions_report
from tagtrail.plans.incremental import refresh_errors


MINUTE = 60_000_000


def _minute() -> Column:
    """The minute of an event, in epoch microseconds."""
    at = F.col("event_timestamp")
    return (at - F.pmod(at, F.lit(MINUTE))).alias("minute")


def rows_by_minute(events: DataFrame) -> DataFrame:
    """Rows of each minute of event time."""
    return events.where(F.col("event_timestamp").isNotNull()).groupBy(_minute()).agg(F.count(F.lit(1)).alias("events"))


def active_minutes(events: DataFrame) -> DataFrame:
    """Each minute in which a user was active, once; state is keyed by (minute, user), not by the windows they lie in."""
    seen = events.where(F.col("event_timestamp").isNotNull() & F.col("user_pseudo_id").isNotNull())
    return seen.select(_minute(), "user_pseudo_id").dropDuplicates(["minute", "user_pseudo_id"])


def finish_active_users(users: DataFrame, rows: DataFrame, window_minutes: int = 30, slide_minutes: int = 1) -> DataFrame:
    """Sliding windows holding at least one user, with their distinct users and rows.

    ``users`` are :func:`active_minutes` and ``rows`` are :func:`rows_by_minute`. A
    window counts a user at the first of their minutes in it, so each minute adds
    them only to the windows that their minute before isn't in.
    """
    width, slide = window_minutes * MINUTE, slide_minutes * MINUTE

    def start_after(at: Column) -> Column:
        return at - F.pmod(at, F.lit(slide)) + F.lit(slide)

    def by_window(minutes: DataFrame, after: Column, count: Column, name: str) -> DataFrame:
        spans = minutes.select(start_after(after).alias("first"), start_after(F.col("minute")).alias("end"), count.alias("n"))
        spans = spans.where(F.col("first") < F.col("end")).groupBy("first", "end").agg(F.sum("n").alias("n"))
        starts = F.explode(F.sequence("first", F.col("end") - F.lit(slide), F.lit(slide))).alias("start")
        return spans.select(starts, "n").groupBy("start").agg(F.sum("n").alias(name))

    before = F.lag("minute").over(Window.partitionBy("user_pseudo_id").orderBy("minute"))
    oldest = F.col("minute") - F.lit(width)
    active = by_window(users.withColumn("before", before), F.greatest(oldest, F.col("before")), F.lit(1), "active_users")
    counted = active.join(by_window(rows, oldest, F.col("events"), "events"), "start")
    start, end = F.timestamp_micros("start"), F.timestamp_micros(F.col("start") + F.lit(width))
    return counted.select(start.alias("window_start"), end.alias("window_end"), "active_users", "events")


def shard_refresher(spark: SparkSession, sessions_table: str, errors_table: str, export_path: str):
    """``foreachBatch`` body: refresh both tables for the daily shards that arrived.

    The batch only says which shards arrived; the refreshes read the export
    folder itself, with partition pruning on the suffix. Sessions are rebuilt if
    an arrived shard holds or held events of theirs, from all shards that do,
    and unseen errors are taken from the arrived shards. So an old day that is
    exported again leaves other days alone, and a batch of several shards gives
    the same tables as one refresh for each.
    """
    from tagtrail.sources.export import read_export

    def run(batch: DataFrame, _batch_id: int) -> None:
        daily = F.col("table_suffix").rlike("^[0-9]{8}$")
        arrived = sorted(r[0] for r in batch.where(daily).select("table_suffix").distinct().collect())
        if not arrived:
            return
        oldest, newest = (dt.datetime.strptime(s, "%Y%m%d").date() for s in (arrived[0], arrived[-1]))
        events = read_export(spark, export_path).where(daily)
        refresh_affected(spark, events, sessions_table, sessions_report(), arrived)
        failures = events.where(F.col("table_suffix").isin(arrived))
        refresh_errors(spark, failures, errors_table, newest + dt.timedelta(days=1), since=oldest)

    return run


def late_data_refresh(
    spark: SparkSession,
    arrivals: str,
    checkpoint: str,
    sessions_table: str,
    errors_table: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Refresh the sessions and error tables for every shard that arrived since the last run.

    ``arrivals`` is the export folder (partitioned by ``table_suffix``) that
    new or re-exported shards are written into. The file stream's checkpoint
    records which files were processed, so a stopped run resumes with the
    shards it had not seen, and a re-exported shard (new files) is processed
    again. Runs until all current input is handled.
    """
    from tagtrail.plans.incremental import ensure_error_table, ensure_session_table
    from tagtrail.schema import EXPORT_SCHEMA
    from tagtrail.streaming.runner import drain

    ensure_session_table(spark, sessions_table)
    ensure_error_table(spark, errors_table)
    reader = spark.readStream.schema(EXPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived = reader.parquet(arrivals).select("table_suffix")
    writer = arrived.writeStream.foreachBatch(
        shard_refresher(spark, sessions_table, errors_table, arrivals)
    ).option("checkpointLocation", checkpoint)
    drain(writer)


def _export_streams_sql() -> str:
    minute = 60_000_000
    return f"""
WITH r AS (SELECT user_pseudo_id, event_timestamp - (event_timestamp % {minute}) - k * {minute} AS s
           FROM export_events, range(0, 30) t(k)),
w AS (SELECT s, count(DISTINCT user_pseudo_id) AS active_users, count(*) AS events FROM r GROUP BY s)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 30 * {minute}) AS window_end, active_users, events
FROM w WHERE active_users > 0"""


# What the active-users stream's final result holds, restated in DuckDB SQL.
SQL = {"realtime_active_users": _export_streams_sql()}
