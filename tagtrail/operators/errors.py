"""Error and page-view logs flattened from the export, and error reports.

``website_errors`` and ``missing_pages`` are projections of one event type:
a filter and a select that stay in one code-generated stage and read only
the columns they name. The reports on top are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.params import param_string, param_text
from tagtrail.functions.web import micros_to_timestamp, page_path

ERROR_COLUMNS = [
    "event_timestamp",
    "event_date",
    "device_browser",
    "device_browser_version",
    "device_category",
    "device_mobile_marketing_name",
    "device_mobile_brand_name",
    "device_mobile_model_name",
    "device_operating_system",
    "device_operating_system_version",
    "page_location",
    "page_type",
    "error_message",
    "error_type",
    "error_filename",
    "error_lineno",
    "error_colno",
    "error_object_type",
]

PAGE_VIEW_COLUMNS = [
    "event_timestamp",
    "event_date",
    "source",
    "medium",
    "campaign",
    "page_location",
    "page_type",
    "page_referrer",
]


def _event_time() -> list[Column]:
    ts = micros_to_timestamp(F.col("event_timestamp"))
    return [ts.alias("event_timestamp"), F.date_trunc("day", ts).alias("event_date")]


def website_errors(events: DataFrame, coerce: bool = False) -> DataFrame:
    """Every ``exception`` event as one 18-column row, repeats included.

    Error fields read the string slot only, as the log has always stored
    them: a line number sent as an integer reads as NULL. ``coerce=True``
    reads the integer slot as text when the string slot is empty.
    """
    read = param_text if coerce else param_string
    return events.where(F.col("event_name") == "exception").select(
        *_event_time(),
        F.col("device.web_info.browser").alias("device_browser"),
        F.col("device.web_info.browser_version").alias("device_browser_version"),
        F.col("device.category").alias("device_category"),
        F.col("device.mobile_marketing_name").alias("device_mobile_marketing_name"),
        F.col("device.mobile_brand_name").alias("device_mobile_brand_name"),
        F.col("device.mobile_model_name").alias("device_mobile_model_name"),
        F.col("device.operating_system").alias("device_operating_system"),
        F.col("device.operating_system_version").alias("device_operating_system_version"),
        param_string("page_location").alias("page_location"),
        param_text("page_type").alias("page_type"),
        *[
            read(k).alias(k)
            for k in (
                "error_message",
                "error_type",
                "error_filename",
                "error_lineno",
                "error_colno",
                "error_object_type",
            )
        ],
    )


def missing_pages(events: DataFrame, page_types: list[str] | None = None) -> DataFrame:
    """Every ``page_view`` as one 8-column row, repeats included.

    There is no page-type filter by default (reports filter later);
    ``page_types`` keeps only the given page types.
    """
    out = events.where(F.col("event_name") == "page_view").select(
        *_event_time(),
        param_string("source").alias("source"),
        param_string("medium").alias("medium"),
        param_string("campaign").alias("campaign"),
        param_string("page_location").alias("page_location"),
        param_text("page_type").alias("page_type"),
        param_string("page_referrer").alias("page_referrer"),
    )
    if page_types is not None:
        out = out.where(F.col("page_type").isin(page_types))
    return out


def _day() -> Column:
    return F.to_date(F.col("event_timestamp")).alias("day")


def error_trend_by_day(errors: DataFrame) -> DataFrame:
    """Errors and distinct affected pages per UTC day and error type."""
    return errors.groupBy(_day(), "error_type").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("page_location").alias("pages")
    )


def top_error_messages(errors: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` most frequent messages of each day."""
    counts = (
        errors.where(F.col("error_message").isNotNull())
        .groupBy(_day(), "error_message")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("page_location").alias("pages"))
    )
    w = Window.partitionBy("day").orderBy(
        F.desc("occurrences"), F.col("error_message").cast("binary").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("day", "rank", "error_message", "occurrences", "pages")
    )


def error_issue_list(errors: DataFrame) -> DataFrame:
    """Issues by type and message with first and last sighting."""
    return errors.groupBy("error_type", "error_message").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.countDistinct("page_location").alias("pages"),
        F.countDistinct("device_browser").alias("browsers"),
    )


def page_error_rates(events: DataFrame) -> DataFrame:
    """Errors per thousand page views for each page path.

    Page views (the rows of ``missing_pages``) and errors (the rows of
    ``website_errors``) are counted in one scan and one aggregate.
    """
    name = F.col("event_name")
    rows = events.where(name.isin("page_view", "exception")).select(
        name, page_path(param_string("page_location")).alias("page_path")
    ).where(F.col("page_path").isNotNull())
    counts = rows.groupBy("page_path").agg(
        F.count_if(name == "page_view").alias("page_views"), F.count_if(name == "exception").alias("errors")
    )
    pv, er = F.col("page_views"), F.col("errors")
    return counts.select(
        "page_path", "page_views", "errors", F.when(pv > 0, 1000.0 * er / pv).alias("errors_per_1000_views")
    )


def not_found_pages(page_views: DataFrame) -> DataFrame:
    """Pages of type '404' with the pages that refer to them."""
    return (
        page_views.where(F.col("page_type") == "404")
        .groupBy("page_location", "page_referrer")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def not_found_by_source(page_views: DataFrame) -> DataFrame:
    """Views of '404' pages by the campaign source, medium and campaign of the view.

    Says which traffic sources send visitors to missing pages (a broken ad
    or e-mail link shows up as one source with many 404 views).
    """
    return (
        page_views.where(F.col("page_type") == "404")
        .groupBy("source", "medium", "campaign")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.countDistinct("page_location").alias("pages"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )


def error_browser_matrix(errors: DataFrame) -> DataFrame:
    """Errors by browser, version and type, with the share of that browser version."""
    counts = errors.groupBy("device_browser", "device_browser_version", "error_type").agg(
        F.count(F.lit(1)).alias("errors")
    )
    w = Window.partitionBy("device_browser", "device_browser_version")
    return counts.withColumn("share", F.col("errors") / F.sum("errors").over(w))


def daily_error_anomalies(errors: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Flag days whose error count exceeds mean + ``sigmas`` std of the previous ``days`` days.

    Days without errors inside the range count as 0. The daily series is
    tiny (one row per day), so the calendar is built with ``sequence`` over
    the observed bounds and the rolling baseline is a range window.
    """
    from tagtrail.session import shared_dir

    shared_dir(errors.sparkSession)
    # the daily series feeds both the calendar bounds and the join: compute it once
    daily = errors.groupBy(_day()).agg(F.count(F.lit(1)).alias("errors")).checkpoint()
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    series = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("errors"), F.lit(0)).cast("long").alias("errors")
    )
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    n = F.count("errors").over(w)
    mean = F.avg("errors").over(w)
    std = F.stddev_pop("errors").over(w)
    out = series.select(
        "day",
        "errors",
        F.when(n >= days, mean).alias("baseline_mean"),
        F.when(n >= days, std).alias("baseline_std"),
    )
    return out.withColumn(
        "anomaly",
        F.coalesce(F.col("errors") > F.col("baseline_mean") + sigmas * F.col("baseline_std"), F.lit(False)),
    )


def _errors_sql() -> dict[str, str]:
    from tagtrail.functions.duck import dpath, dstring, dtext, dts

    ts = dts("event_timestamp")
    errors = f"""
SELECT {ts} AS event_timestamp, date_trunc('day', {ts}) AS event_date,
  device.web_info.browser AS device_browser, device.web_info.browser_version AS device_browser_version,
  device.category AS device_category, device.mobile_marketing_name AS device_mobile_marketing_name,
  device.mobile_brand_name AS device_mobile_brand_name, device.mobile_model_name AS device_mobile_model_name,
  device.operating_system AS device_operating_system,
  device.operating_system_version AS device_operating_system_version,
  {dstring('page_location')} AS page_location, {dtext('page_type')} AS page_type,
  {dstring('error_message')} AS error_message, {dstring('error_type')} AS error_type,
  {dstring('error_filename')} AS error_filename, {dstring('error_lineno')} AS error_lineno,
  {dstring('error_colno')} AS error_colno, {dstring('error_object_type')} AS error_object_type
FROM export_events WHERE event_name = 'exception'"""
    views = f"""
SELECT {ts} AS event_timestamp, date_trunc('day', {ts}) AS event_date,
  {dstring('source')} AS source, {dstring('medium')} AS medium, {dstring('campaign')} AS campaign,
  {dstring('page_location')} AS page_location, {dtext('page_type')} AS page_type,
  {dstring('page_referrer')} AS page_referrer
FROM export_events WHERE event_name = 'page_view'"""
    return {
        "website_errors": errors,
        "missing_pages": views,
        "error_trend_by_day": f"""
WITH e AS ({errors})
SELECT CAST(event_timestamp AS DATE) AS day, error_type, count(*) AS errors,
  count(DISTINCT page_location) AS pages
FROM e GROUP BY 1, 2""",
        "top_error_messages": f"""
WITH e AS ({errors}),
c AS (SELECT CAST(event_timestamp AS DATE) AS day, error_message, count(*) AS occurrences,
  count(DISTINCT page_location) AS pages FROM e WHERE error_message IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY occurrences DESC, error_message) AS INTEGER) AS rank FROM c)
SELECT day, rank, error_message, occurrences, pages FROM r WHERE rank <= 10""",
        "error_issue_list": f"""
WITH e AS ({errors})
SELECT error_type, error_message, count(*) AS occurrences, min(event_timestamp) AS first_seen,
  max(event_timestamp) AS last_seen, count(DISTINCT page_location) AS pages,
  count(DISTINCT device_browser) AS browsers
FROM e GROUP BY 1, 2""",
        "page_error_rates": f"""
WITH v AS (SELECT {dpath('page_location')} AS page_path, count(*) AS page_views FROM ({views})
           WHERE page_location IS NOT NULL GROUP BY 1),
e AS (SELECT {dpath('page_location')} AS page_path, count(*) AS errors FROM ({errors})
      WHERE page_location IS NOT NULL GROUP BY 1)
SELECT coalesce(v.page_path, e.page_path) AS page_path, coalesce(page_views, 0) AS page_views,
  coalesce(errors, 0) AS errors,
  CASE WHEN coalesce(page_views, 0) > 0 THEN 1000.0 * coalesce(errors, 0) / page_views END AS errors_per_1000_views
FROM v FULL OUTER JOIN e ON v.page_path = e.page_path""",
        "not_found_pages": f"""
SELECT page_location, page_referrer, count(*) AS views, min(event_timestamp) AS first_seen,
  max(event_timestamp) AS last_seen
FROM ({views}) WHERE page_type = '404' GROUP BY 1, 2""",
        "not_found_by_source": f"""
SELECT source, medium, campaign, count(*) AS views, count(DISTINCT page_location) AS pages,
  min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM ({views}) WHERE page_type = '404' GROUP BY 1, 2, 3""",
        "error_browser_matrix": f"""
WITH c AS (SELECT device_browser, device_browser_version, error_type, count(*) AS errors
           FROM ({errors}) GROUP BY 1, 2, 3)
SELECT *, errors / sum(errors) OVER (PARTITION BY device_browser, device_browser_version) AS share FROM c""",
        "daily_error_anomalies": f"""
WITH d AS (SELECT CAST(event_timestamp AS DATE) AS day, count(*) AS errors FROM ({errors}) GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
s AS (SELECT cal.day, CAST(coalesce(d.errors, 0) AS BIGINT) AS errors FROM cal LEFT JOIN d USING (day)),
w AS (SELECT day, errors,
  count(errors) OVER win AS n, avg(errors) OVER win AS m, stddev_pop(errors) OVER win AS sd
  FROM s WINDOW win AS (ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT day, errors, CASE WHEN n >= 7 THEN m END AS baseline_mean, CASE WHEN n >= 7 THEN sd END AS baseline_std,
  coalesce(errors > CASE WHEN n >= 7 THEN m END + 3 * CASE WHEN n >= 7 THEN sd END, false) AS anomaly
FROM w""",
    }


# What each error job returns, restated in DuckDB SQL.
SQL = _errors_sql()
