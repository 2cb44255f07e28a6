"""Live telemetry: the batch classifiers applied to streams, plus windowed state.

The per-row classifiers of ``tagtrail.operators.telemetry`` are stateless,
so the streaming jobs are the same column expressions over a file stream,
appended exactly once to a folder. Windowed counts keep their state in the
checkpoint; no watermark is set because late rows must still be counted,
so state grows with the number of windows (RocksDB state).

Exact distinct users per window are counted without holding a set per
window: one stream de-duplicates (window, key, user) triples, whose state is
spread over all tasks by hash, and then counts them per window; a second
stream counts rows per window. The two small results are joined on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.telemetry import client_error_events, normalize_vitals

BEACON_COLUMNS = [
    "beacon_id",
    "ts",
    "user_pseudo_id",
    "ga_session_id",
    "page_location",
    "name",
    "id",
    "rating",
    "value",
    "delta",
]


def stream_normalize_vitals(beacons: DataFrame) -> DataFrame:
    return normalize_vitals(beacons)


def stream_dedup_beacons(beacons: DataFrame) -> DataFrame:
    """Each beacon once, however far apart its retransmissions arrive (state: seen ids)."""
    return beacons.dropDuplicates(["beacon_id"]).select(*BEACON_COLUMNS)


def stream_client_errors(raw: DataFrame, calls: DataFrame, requests: DataFrame) -> DataFrame:
    return client_error_events(raw, calls, requests)


def _error_window() -> F.Column:
    return F.window("ts", "5 minutes")


def stream_error_counts(errors: DataFrame) -> DataFrame:
    """Errors per five-minute window and error type."""
    return errors.groupBy(_error_window().alias("w"), "error_type").agg(F.count(F.lit(1)).alias("errors"))


def stream_error_users(errors: DataFrame) -> DataFrame:
    """Distinct users per five-minute window and error type (state keyed by window, type and user)."""
    return (
        errors.where(F.col("user_pseudo_id").isNotNull())
        .select(_error_window().alias("w"), "error_type", "user_pseudo_id")
        .dropDuplicates(["w", "error_type", "user_pseudo_id"])
        .groupBy("w", "error_type")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def finish_error_counts(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Join the two snapshots: one row per window and error type with errors and users."""
    key = ["w", "error_type"]
    j = counts.select(F.struct(*key).alias("_k"), "w", "error_type", "errors").join(
        users.select(F.struct(*key).alias("_k"), "users"), "_k", "left"
    )
    return j.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "error_type",
        "errors",
        F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users"),
    )


def stream_vitals_p75_hourly(beacons: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hourly p75 per metric from deduplicated beacons, from a quantile sketch."""
    return (
        beacons.dropDuplicates(["beacon_id"])
        .groupBy(F.window("ts", "1 hour").alias("w"), "name")
        .agg(
            F.count(F.lit(1)).alias("reports"),
            F.percentile_approx("value", 0.75, accuracy).alias("p75"),
        )
    )


def finish_vitals_p75(batch: DataFrame) -> DataFrame:
    return batch.select(F.col("w.start").alias("hour_start"), "name", "reports", "p75")


def _streams_sql() -> dict[str, str]:
    from tagtrail.operators.telemetry import SQL as BATCH

    cols = ", ".join(BEACON_COLUMNS)
    return {
        "stream_normalize_vitals": BATCH["normalize_vitals"],
        "stream_client_errors": BATCH["client_error_events"],
        "stream_dedup_beacons": f"SELECT DISTINCT ON (beacon_id) {cols} FROM vital_beacons",
        "stream_error_counts_5min": f"""
WITH e AS ({BATCH['client_error_events']}),
b AS (SELECT time_bucket(INTERVAL 5 MINUTE, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, error_type,
  user_pseudo_id FROM e)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, error_type, count(*) AS errors,
  count(DISTINCT user_pseudo_id) AS users
FROM b GROUP BY window_start, error_type""",
    }


# What each stream's final result holds, restated in DuckDB SQL.
SQL = _streams_sql()
