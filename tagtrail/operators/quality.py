"""Shape and quality of the export: shard inventory, quality checks, quarantine, flat views.

All of these are single-pass projections or per-shard aggregates; the
quality report's exact repeat count is described at its function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import param, param_int, pivot_params, text_as_number, user_property
from tagtrail.functions.web import micros_to_timestamp

BOUNDED_SCAN = ("20240101", "20240131")


def export_shard_inventory(events: DataFrame, bounds: tuple[str, str] = BOUNDED_SCAN) -> DataFrame:
    """One row per shard: kind, date, rows, rows without a user, time span, bounded-scan membership."""
    suffix = F.col("table_suffix")
    agg = events.groupBy("table_suffix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_pseudo_id").isNull()).alias("rows_without_user"),
        F.min("event_timestamp").alias("_min"),
        F.max("event_timestamp").alias("_max"),
    )
    return agg.select(
        "table_suffix",
        suffix.startswith("intraday_").alias("is_intraday"),
        F.to_date(F.substring(suffix, -8, 8), "yyyyMMdd").alias("shard_date"),
        "rows",
        "rows_without_user",
        micros_to_timestamp(F.col("_min")).alias("min_ts"),
        micros_to_timestamp(F.col("_max")).alias("max_ts"),
        suffix.between(bounds[0], bounds[1]).alias("bounded_scan"),
    )


def _has_repeated_key(bag: str = "event_params") -> Column:
    keys = F.col(bag)["key"]
    return F.size(keys) > F.size(F.array_distinct(keys))


def _bad_engaged() -> Column:
    v = param("session_engaged")
    only_string = v["double_value"].isNull() & v["int_value"].isNull() & v["string_value"].isNotNull()
    return only_string & text_as_number(v["string_value"]).isNull()


# Start of the export day (UTC+10) in microseconds, relative to midnight UTC.
EXPORT_OFFSET_MICROS = 10 * 3600 * 1_000_000


def export_quality_report(events: DataFrame) -> DataFrame:
    """Per shard: repeats, missing identities, late rows, repeated keys, unreadable engagement.

    Rows are grouped by a digest of their JSON text, in which NULL fields show
    too, so repeats are counted in one pass and whole rows are never shuffled.
    """
    day_start = (
        F.unix_micros(F.to_timestamp(F.col("event_date"), "yyyyMMdd")) - F.lit(EXPORT_OFFSET_MICROS)
    )
    content = F.to_json(F.struct(*events.columns), {"ignoreNullFields": "false"})
    flags = {
        "no_user": F.col("user_pseudo_id").isNull(),
        "no_session_id": param_int("ga_session_id").isNull(),
        "late_rows": F.col("event_timestamp") < day_start,
        "repeated_key_rows": _has_repeated_key(),
        "bad_engaged_rows": _bad_engaged(),
    }
    groups = events.select(
        "table_suffix", F.sha2(content, 256).alias("_digest"), *[c.cast("int").alias(k) for k, c in flags.items()]
    ).groupBy("table_suffix", "_digest").agg(F.count(F.lit(1)).alias("n"), *[F.sum(k).alias(k) for k in flags])
    per_shard = groups.groupBy("table_suffix").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeat_rows"),
        *[F.sum(k).cast("long").alias(k) for k in flags],
    )
    return per_shard.select("table_suffix", "rows", "repeat_rows", *flags)


QUARANTINE_COLUMNS = ["table_suffix", "event_timestamp", "event_name", "user_pseudo_id", "reason"]


def quarantine_reason(events: DataFrame) -> Column:
    user = F.col("user_pseudo_id")
    return (
        F.when(user.isNull() | (F.trim(user) == ""), F.lit("no_user"))
        .when(param_int("ga_session_id").isNull(), F.lit("no_session_id"))
        .when(_has_repeated_key(), F.lit("repeated_key"))
    )


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with the first failing reason)."""
    tagged = events.withColumn("_reason", quarantine_reason(events))
    clean = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(
        "table_suffix", "event_timestamp", "event_name", "user_pseudo_id", F.col("_reason").alias("reason")
    )
    return clean, bad


def flatten_event_params(events: DataFrame) -> DataFrame:
    """One row per bag entry, with its position and a text rendering of its value."""
    exploded = events.select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.posexplode("event_params").alias("position", "p"),
    )
    v = F.col("p.value")
    return exploded.select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.col("position").cast("int").alias("position"),
        F.col("p.key").alias("key"),
        v["string_value"].alias("string_value"),
        v["int_value"].alias("int_value"),
        v["double_value"].alias("double_value"),
        F.coalesce(v["string_value"], v["int_value"].cast("string"), v["double_value"].cast("string")).alias(
            "value_text"
        ),
    )


# The commonly used parameters of the wide view: column -> (key, slot reader).
FLAT_PARAMS = {
    "ga_session_id": ("ga_session_id", "int"),
    "page_location": ("page_location", "string"),
    "page_type": ("page_type", "text"),
    "metric_id": ("metric_id", "string"),
    "metric_value": ("metric_value", "number"),
    "metric_rating": ("metric_rating", "string"),
    "currency": ("currency", "string"),
    "session_engaged": ("session_engaged", "flag"),
}


def flat_events(events: DataFrame) -> DataFrame:
    """One row per export row with the common parameters as typed columns."""
    return events.select(
        "table_suffix",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *pivot_params(FLAT_PARAMS),
        user_property("customer_group_name").alias("customer_group_name"),
    )


def _quality_sql() -> dict[str, str]:
    from tagtrail.functions.duck import dflag, dint, dnumber, dparam, dstring, dtext, dts

    # Spark's array_distinct keeps one NULL key; DuckDB's list_distinct drops NULLs.
    rep = ("(len(event_params) > len(list_distinct(list_transform(event_params, lambda p: p.key))) "
           "+ CASE WHEN len(list_filter(event_params, lambda p: p.key IS NULL)) > 0 THEN 1 ELSE 0 END)")
    v = dparam("session_engaged")
    bad = (f"({v}.double_value IS NULL AND {v}.int_value IS NULL AND {v}.string_value IS NOT NULL "
           f"AND TRY_CAST(trim({v}.string_value) AS DECIMAL(38,9)) IS NULL)")
    late = "(event_timestamp < epoch_us(strptime(event_date, '%Y%m%d')) - 36000000000)"
    return {
        "export_shard_inventory": f"""
SELECT table_suffix, starts_with(table_suffix, 'intraday_') AS is_intraday,
  CAST(strptime(right(table_suffix, 8), '%Y%m%d') AS DATE) AS shard_date, count(*) AS rows,
  count_if(user_pseudo_id IS NULL) AS rows_without_user, {dts('min(event_timestamp)')} AS min_ts,
  {dts('max(event_timestamp)')} AS max_ts, table_suffix BETWEEN '20240101' AND '20240131' AS bounded_scan
FROM export_events GROUP BY table_suffix""",
        "export_quality_report": f"""
WITH f AS (SELECT table_suffix, export_events AS r, user_pseudo_id IS NULL AS no_user,
    {dint('ga_session_id')} IS NULL AS no_session_id, {late} AS late, {rep} AS repeated_key, {bad} AS bad_engaged
  FROM export_events),
g AS (SELECT table_suffix, r, count(*) AS n, any_value(no_user) AS no_user, any_value(no_session_id) AS no_session_id,
    any_value(late) AS late, any_value(repeated_key) AS repeated_key, any_value(bad_engaged) AS bad_engaged
  FROM f GROUP BY table_suffix, r)
SELECT table_suffix, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows,
  CAST(sum(CASE WHEN no_user THEN n ELSE 0 END) AS BIGINT) AS no_user,
  CAST(sum(CASE WHEN no_session_id THEN n ELSE 0 END) AS BIGINT) AS no_session_id,
  CAST(sum(CASE WHEN late THEN n ELSE 0 END) AS BIGINT) AS late_rows,
  CAST(sum(CASE WHEN repeated_key THEN n ELSE 0 END) AS BIGINT) AS repeated_key_rows,
  CAST(sum(CASE WHEN bad_engaged THEN n ELSE 0 END) AS BIGINT) AS bad_engaged_rows
FROM g GROUP BY table_suffix""",
        "quarantine_bad_events": f"""
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id,
  CASE WHEN user_pseudo_id IS NULL OR trim(user_pseudo_id) = '' THEN 'no_user'
       WHEN {dint('ga_session_id')} IS NULL THEN 'no_session_id'
       WHEN {rep} THEN 'repeated_key' END AS reason
FROM export_events
WHERE user_pseudo_id IS NULL OR trim(user_pseudo_id) = '' OR {dint('ga_session_id')} IS NULL OR {rep}""",
        "flatten_event_params": """
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, CAST(i - 1 AS INTEGER) AS position,
  event_params[i].key AS key, event_params[i].value.string_value AS string_value,
  event_params[i].value.int_value AS int_value, event_params[i].value.double_value AS double_value,
  coalesce(event_params[i].value.string_value, CAST(event_params[i].value.int_value AS VARCHAR),
           CAST(event_params[i].value.double_value AS VARCHAR)) AS value_text
FROM export_events, range(1, len(event_params) + 1) t(i)""",
        "flat_events": f"""
SELECT table_suffix, event_timestamp, event_name, user_pseudo_id, {dint('ga_session_id')} AS ga_session_id,
  {dstring('page_location')} AS page_location, {dtext('page_type')} AS page_type,
  {dstring('metric_id')} AS metric_id, {dnumber('metric_value')} AS metric_value,
  {dstring('metric_rating')} AS metric_rating, {dstring('currency')} AS currency,
  {dflag('session_engaged')} AS session_engaged,
  {dstring('customer_group_name', 'user_properties')} AS customer_group_name
FROM export_events""",
    }


# What each export-quality job returns, restated in DuckDB SQL.
SQL = _quality_sql()
