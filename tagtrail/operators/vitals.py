"""Web-vitals reports from the event export.

A *metric instance* is one measurement, identified by ``metric_id`` within a
session; the browser may report it several times with growing values, so
instances collapse to their largest value before any report uses them.

Scale notes. Instances are a grouped aggregate (partial aggregation on the
map side removes repeated reports before the shuffle). Session labels of the
summary are a second, much smaller aggregate joined back on the session id,
rather than a window over the session: a window would put every instance of a
hot session in one task, while a join lets adaptive execution split a skewed
partition. Percentiles are exact (``operators.quantiles``) or sketch based
(``percentile_approx``) per group, never collected on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import (
    param_double,
    param_flag,
    param_int,
    param_number,
    param_string,
    param_text,
)
from tagtrail.functions.web import (
    join_debug_target,
    metric_status,
    metric_units,
    micros_to_timestamp,
    millis_to_timestamp,
    page_path,
    rating_class,
    trunc_toward_zero,
)

METRICS = ["LCP", "FID", "CLS", "TTFB", "FCP", "INP"]
# Events that only feed the session labels of the summary.
LABEL_EVENTS = ["first_visit", "purchase"]

SUMMARY_COLUMNS = [
    "last_updated",
    "ga_session_id",
    "user_type",
    "session_engagement",
    "country",
    "call_timestamp",
    "call_sequence",
    "page_timestamp",
    "device_category",
    "device_os",
    "traffic_medium",
    "traffic_name",
    "traffic_source",
    "page_path",
    "debug_target",
    "event_timestamp",
    "event_date",
    "metric_id",
    "metric_value",
    "user_pseudo_id",
    "session_revenue",
    "metric_rating",
    "page_location",
    "page_type",
    "continent",
    "region",
    "device_browser",
    "effective_connection_type",
    "save_data",
    "width",
    "height",
    "metric_name",
    "metric_status",
]


def _summary_rows(events: DataFrame, per_user: bool) -> DataFrame:
    name = F.col("event_name")
    rows = events.where(name.isin(METRICS + LABEL_EVENTS))
    if per_user:
        rows = rows.where(F.col("user_pseudo_id").isNotNull())
    return rows.select(
        param_int("ga_session_id").alias("ga_session_id"),
        param_string("metric_id").alias("metric_id"),
        "event_name",
        "user_pseudo_id",
        "event_timestamp",
        "event_date",
        param_number("metric_value").alias("value"),
        param_flag("session_engaged").alias("engaged"),
        F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
        param_int("call_timestamp").alias("call_ms"),
        param_int("call_sequence").alias("call_sequence"),
        param_number("page_timestamp").alias("page_ms"),
        F.col("device.category").alias("device_category"),
        F.col("device.operating_system").alias("device_os"),
        F.col("device.web_info.browser").alias("device_browser"),
        F.col("traffic_source.medium").alias("traffic_medium"),
        F.col("traffic_source.name").alias("traffic_name"),
        F.col("traffic_source.source").alias("traffic_source"),
        F.col("geo.country").alias("country"),
        F.col("geo.continent").alias("continent"),
        F.col("geo.region").alias("region"),
        param_string("page_location").alias("page_location"),
        param_string("debug_target").alias("debug_target"),
        param_string("debug_target2").alias("debug_target2"),
        param_string("metric_rating").alias("metric_rating"),
        param_text("page_type").alias("page_type"),
        param_string("effective_connection_type").alias("effective_connection_type"),
        param_string("save_data").alias("save_data"),
        param_int("width").alias("width"),
        param_int("height").alias("height"),
    ).where(F.col("ga_session_id").isNotNull())


def web_vitals_summary(events: DataFrame, per_user: bool = False, seconds: bool = False) -> DataFrame:
    """One row per session and metric instance, labelled with user type and engagement.

    Sessions are keyed by ``ga_session_id`` alone by default, as the export's
    own summary does (users sharing an id share labels); ``per_user=True``
    keys them by user and session id. The rating and the debug target are
    each taken from the report with the largest value that has one, the latest if several do. ``seconds=True`` shows LCP, TTFB and
    FCP in seconds instead of milliseconds.
    """
    rows = _summary_rows(events, per_user)
    session_key = ["user_pseudo_id", "ga_session_id"] if per_user else ["ga_session_id"]
    group_key = session_key + ["metric_id"]
    name = F.col("event_name")
    is_label = name.isin(LABEL_EVENTS)

    def largest(*reported: str) -> Column:
        """Columns of the largest report that has the first of them."""
        return F.max(F.when(F.col(reported[0]).isNotNull(), F.struct("value", "event_timestamp", *reported)))

    groups = rows.groupBy(*group_key).agg(
        F.max(F.when(is_label, 1).otherwise(0)).alias("_has_label_row"),
        F.min(F.when(~is_label, name)).alias("metric_name"),
        F.max("value").alias("metric_value"),
        F.max("event_timestamp").alias("_max_ts"),
        F.max("event_date").alias("_max_date"),
        F.sum("purchase_revenue").alias("session_revenue"),
        largest("metric_rating").alias("_rated"),
        largest("debug_target", "debug_target2").alias("_aimed"),
        *[
            F.max(c).alias(c)
            for c in [
                "country",
                "call_ms",
                "call_sequence",
                "page_ms",
                "device_category",
                "device_os",
                "traffic_medium",
                "traffic_name",
                "traffic_source",
                "page_location",
                *([] if per_user else ["user_pseudo_id"]),
                "page_type",
                "continent",
                "region",
                "device_browser",
                "effective_connection_type",
                "save_data",
                "width",
                "height",
            ]
        ],
    )
    groups = groups.select("*", "_rated.metric_rating", "_aimed.debug_target", "_aimed.debug_target2")
    # The labels need few columns, so reading these again moves far less than storing the wide instances would.
    labels = rows.groupBy(*session_key).agg(
        F.max((name == "first_visit").cast("int")).alias("_first_visit"), F.max("engaged").alias("_engaged")
    )
    joined = groups.where(
        (F.col("_has_label_row") == 0) & F.col("metric_name").isNotNull()
    ).join(labels, session_key, "inner")

    value = F.col("metric_value")
    if seconds:
        value = metric_units(F.col("metric_name"), value)
    return joined.select(
        F.current_timestamp().alias("last_updated"),
        "ga_session_id",
        F.when(F.col("_first_visit") == 1, "New user").otherwise("Returning user").alias("user_type"),
        F.when(F.col("_engaged") > 0, "Engaged").otherwise("Not engaged").alias("session_engagement"),
        "country",
        millis_to_timestamp(F.col("call_ms")).alias("call_timestamp"),
        "call_sequence",
        millis_to_timestamp(F.col("page_ms")).alias("page_timestamp"),
        "device_category",
        "device_os",
        "traffic_medium",
        "traffic_name",
        "traffic_source",
        page_path(F.col("page_location")).alias("page_path"),
        join_debug_target(F.col("debug_target"), F.col("debug_target2")).alias("debug_target"),
        micros_to_timestamp(F.col("_max_ts")).alias("event_timestamp"),
        F.to_date(F.col("_max_date"), "yyyyMMdd").alias("event_date"),
        "metric_id",
        value.alias("metric_value"),
        "user_pseudo_id",
        "session_revenue",
        "metric_rating",
        "page_location",
        "page_type",
        "continent",
        "region",
        "device_browser",
        "effective_connection_type",
        "save_data",
        "width",
        "height",
        "metric_name",
        metric_status(F.col("metric_rating")).alias("metric_status"),
    )


PER_USER_COLUMNS = [
    "user_pseudo_id",
    "ga_session_id",
    "metric_id",
    "metric_name",
    "metric_value",
    "event_timestamp",
    "event_date",
    "user_type",
    "session_engagement",
    "metric_rating",
    "page_path",
]


def web_vitals_summary_per_user(events: DataFrame) -> DataFrame:
    """The summary with sessions keyed by user and session id."""
    return web_vitals_summary(events, per_user=True).select(*PER_USER_COLUMNS)


def _ttfb_histogram(values: DataFrame, width_ms: float) -> DataFrame:
    bucket = trunc_toward_zero(F.col("v") / F.lit(float(width_ms)))
    return (
        values.where(F.col("v").isNotNull())
        .groupBy(bucket.alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("page_views"))
        .select(
            (F.col("_bucket") * width_ms).alias("TTFB_from_ms"),
            ((F.col("_bucket") + 1) * width_ms).alias("TTFB_to_ms"),
            "page_views",
        )
        .orderBy("TTFB_from_ms")
    )


def ttfb_distribution(events: DataFrame, width_ms: float = 100.0, coerce: bool = False) -> DataFrame:
    """Histogram of TTFB reports in ``width_ms`` buckets (empty buckets omitted).

    By default only the double slot is read, so integer-slot values count as
    missing (they show up in ``ttfb_null_report``); ``coerce=True`` also
    reads the integer slot. Every report counts, repeats included.
    """
    value = param_number("metric_value") if coerce else param_double("metric_value")
    values = events.where(F.col("event_name") == "TTFB").select(value.alias("v"))
    return _ttfb_histogram(values, width_ms)


def ttfb_null_report(events: DataFrame) -> DataFrame:
    """TTFB reports without a double value, by browser, device category and OS version."""
    return (
        events.where((F.col("event_name") == "TTFB") & param_double("metric_value").isNull())
        .groupBy(
            F.col("device.browser").alias("browser"),
            F.col("device.category").alias("category"),
            F.col("device.operating_system_version").alias("operating_system_version"),
        )
        .agg(F.count(F.lit(1)).alias("page_views"))
        .orderBy(F.desc("page_views"), "browser", "category", "operating_system_version")
    )


# ---------------------------------------------------------------------------
# Metric instances keyed by name, session id and metric id, for page reports.
# ---------------------------------------------------------------------------

# Order of ratings from worst to best, for ties between reports of equal value.
_RATING_RANK = {"poor": 0, "needs_improvement": 1, "good": 2, "other": 3}


def _rating_rank(cls: Column) -> Column:
    out = F.lit(4)
    for k, v in sorted(_RATING_RANK.items(), key=lambda kv: -kv[1]):
        out = F.when(cls == k, v).otherwise(out)
    return out


def metric_instances(events: DataFrame, with_user: bool = False, with_version: bool = False) -> DataFrame:
    """One row per metric instance with its value and the fields of its top report.

    An instance is the rows with equal event name (one of the six metrics),
    integer ``ga_session_id`` and ``metric_id``, none NULL (plus
    ``user_pseudo_id`` with ``with_user``). ``value`` is the largest reported
    value; instances without any value are dropped. The *top report* is the
    one with the largest value; fields taken from it are resolved by a
    per-field tie rule. ``with_version`` adds the top report's browser version
    (read only when asked for, so other jobs keep their narrower scan).
    """
    name = F.col("event_name")
    rows = events.where(name.isin(METRICS))
    if with_user:
        rows = rows.where(F.col("user_pseudo_id").isNotNull())
    rows = rows.select(
        "user_pseudo_id",
        name.alias("metric_name"),
        param_int("ga_session_id").alias("ga_session_id"),
        param_string("metric_id").alias("metric_id"),
        "event_timestamp",
        param_number("metric_value").alias("v"),
        param_string("page_location").alias("page_location"),
        rating_class(param_string("metric_rating")).alias("rating"),
        param_string("effective_connection_type").alias("ect"),
        param_string("save_data").alias("save_data"),
        F.col("device.category").alias("device_category"),
        F.col("device.web_info.browser").alias("browser"),
        *([F.col("device.web_info.browser_version").alias("browser_version")] if with_version else []),
        join_debug_target(param_string("debug_target"), param_string("debug_target2")).alias("target"),
    ).where(F.col("ga_session_id").isNotNull() & F.col("metric_id").isNotNull())
    key = (["user_pseudo_id"] if with_user else []) + ["metric_name", "ga_session_id", "metric_id"]

    # Ties between reports with the same top value: smallest text with NULL
    # last, so NULL-able fields are wrapped as (is_null, value) pairs.
    def nulls_last(c: str) -> Column:
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("x"))

    def top(*fields: Column) -> Column:
        """max over reports of (value, then inverted tie order)."""
        return F.struct(F.col("v").alias("v"), *fields)

    agg = rows.groupBy(*key).agg(
        F.max("v").alias("value"),
        F.max("event_timestamp").alias("max_ts"),
        F.min("page_location").alias("page_location"),
        # worst rating among the reports with the largest value
        F.min(F.when(F.col("v").isNotNull(), F.struct(-F.col("v"), _rating_rank(F.col("rating")), F.col("rating").alias("r"))))[
            "r"
        ].alias("rating"),
        F.min(
            F.when(
                F.col("v").isNotNull(),
                F.struct(-F.col("v"), nulls_last("ect").alias("a"), nulls_last("save_data").alias("b")),
            )
        ).alias("_conn"),
        F.min(
            F.when(
                F.col("v").isNotNull(),
                F.struct(
                    -F.col("v"),
                    nulls_last("device_category").alias("a"),
                    nulls_last("browser").alias("b"),
                    *([nulls_last("browser_version").alias("c")] if with_version else []),
                ),
            )
        ).alias("_dev"),
        F.min(F.when(F.col("v").isNotNull(), F.struct(-F.col("v"), nulls_last("target").alias("a")))).alias(
            "_target"
        ),
    )
    return agg.where(F.col("value").isNotNull()).select(
        *key,
        "value",
        "max_ts",
        page_path(F.col("page_location")).alias("page_path"),
        "rating",
        F.col("_conn.a.x").alias("effective_connection_type"),
        F.col("_conn.b.x").alias("save_data"),
        F.col("_dev.a.x").alias("device_category"),
        F.col("_dev.b.x").alias("browser"),
        *([F.col("_dev.c.x").alias("browser_version")] if with_version else []),
        F.col("_target.a.x").alias("debug_target"),
    )


def p75_by(inst: DataFrame, group: list[str], extra: dict | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Instances and exact nearest-rank p75 of ``value`` per group (skew-safe selection)."""
    from tagtrail.operators.quantiles import exact_quantile

    out = exact_quantile(inst, group, "value", 0.75, "p75", extra=extra, keep=keep)
    return out.withColumnRenamed("n", "instances")


def vitals_p75_by_page(events: DataFrame) -> DataFrame:
    """Exact nearest-rank p75 per page path and metric."""
    return p75_by(metric_instances(events), ["page_path", "metric_name"])


def vitals_p75_approx_by_page(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p75 per page path and metric from a quantile sketch (rank error about 1/accuracy)."""
    inst = metric_instances(events)
    return inst.groupBy("page_path", "metric_name").agg(
        F.count(F.lit(1)).alias("instances"),
        F.percentile_approx("value", 0.75, accuracy).alias("p75"),
    )


def vitals_p75_by_day(events: DataFrame) -> DataFrame:
    """Daily exact nearest-rank p75 per metric (UTC day of the instance's last report): the trend line."""
    inst = metric_instances(events).withColumn("day", F.to_date(micros_to_timestamp(F.col("max_ts"))))
    return p75_by(inst, ["day", "metric_name"])


def vitals_p75_by_browser_version(events: DataFrame) -> DataFrame:
    """Daily exact p75 per metric, browser and browser version.

    A jump in one version's line on the days after a browser release, with
    the other versions flat, points at the browser rather than the site.
    """
    inst = metric_instances(events, with_version=True).withColumn(
        "day", F.to_date(micros_to_timestamp(F.col("max_ts")))
    )
    return p75_by(inst, ["day", "metric_name", "browser", "browser_version"])


def vitals_rating_share_by_day(events: DataFrame) -> DataFrame:
    """Daily count of instances per metric by rating class."""
    inst = metric_instances(events)
    r = F.col("rating")
    return inst.groupBy(
        F.to_date(micros_to_timestamp(F.col("max_ts"))).alias("day"), "metric_name"
    ).agg(
        F.count(F.lit(1)).alias("instances"),
        F.count_if(r == "good").alias("good"),
        F.count_if(r == "needs_improvement").alias("needs_improvement"),
        F.count_if(r == "poor").alias("poor"),
        F.count_if(r == "other").alias("other"),
    )


def cwv_assessment_by_page(events: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pass or fail each page on LCP, INP and CLS by the share of good instances."""
    inst = metric_instances(events).where(F.col("metric_name").isin("LCP", "INP", "CLS"))
    aggs = []
    for m in ("LCP", "INP", "CLS"):
        is_m = F.col("metric_name") == m
        aggs.append(F.count_if(is_m).alias(f"{m.lower()}_instances"))
        aggs.append(F.count_if(is_m & (F.col("rating") == "good")).alias(f"_{m.lower()}_good"))
    per_page = inst.groupBy("page_path").agg(*aggs)
    cols = ["page_path"]
    passes = F.lit(True)
    for m in ("lcp", "inp", "cls"):
        n = F.col(f"{m}_instances")
        share = F.when(n > 0, F.col(f"_{m}_good") / n)
        cols += [n.alias(f"{m}_instances"), share.alias(f"{m}_good_share")]
        passes = passes & ((n == 0) | (share >= threshold))
    return per_page.select(*cols, passes.alias("passes"))


def vitals_by_connection(events: DataFrame) -> DataFrame:
    """Percentiles by connection type and save-data mode."""
    keys = ["effective_connection_type", "save_data", "metric_name"]
    return p75_by(metric_instances(events), keys, extra={"mean_value": F.avg("_v")})


def vitals_by_device(events: DataFrame) -> DataFrame:
    """Percentiles by device category and browser."""
    return p75_by(metric_instances(events), ["device_category", "browser", "metric_name"])


def poor_vitals_debug_targets(events: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` page elements behind poor LCP, CLS and INP instances."""
    from pyspark.sql import Window

    inst = metric_instances(events).where(
        F.col("metric_name").isin("LCP", "CLS", "INP") & (F.col("rating") == "poor")
    )
    counts = inst.groupBy("metric_name", "debug_target").agg(F.count(F.lit(1)).alias("poor_instances"))
    w = Window.partitionBy("metric_name").orderBy(
        F.desc("poor_instances"), F.col("debug_target").asc_nulls_last()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("metric_name", "rank", "debug_target", "poor_instances")
    )


def _sessions_sql() -> str:
    from tagtrail.operators.sessions import USER_SESSIONS_SQL

    return USER_SESSIONS_SQL


def _vitals_sql() -> dict[str, str]:
    from tagtrail.functions.duck import dflag, dint, dnumber, dpath, dstring, dtext, dts, ddouble

    metrics = ", ".join(f"'{m}'" for m in METRICS)
    every = ", ".join(f"'{m}'" for m in METRICS + LABEL_EVENTS)

    def ms_ts(c: str) -> str:
        return f"make_timestamp(CAST(round({c}) AS BIGINT) * 1000)"

    def summary(per_user: bool) -> str:
        key = "user_pseudo_id, ga_session_id" if per_user else "ga_session_id"
        pick = [
            "country", "call_ms", "call_sequence", "page_ms", "device_category", "device_os",
            "traffic_medium", "traffic_name", "traffic_source", "page_location",
            *([] if per_user else ["user_pseudo_id"]), "page_type",
            "continent", "region", "device_browser", "effective_connection_type", "save_data",
            "width", "height",
        ]

        def largest(column: str, *reported: str) -> str:
            top = ", ".join(f"{c} DESC NULLS LAST" for c in ["v", "event_timestamp", *reported])
            return f"first({column} ORDER BY {top}) FILTER (WHERE {reported[0]} IS NOT NULL) AS {column}"

        target = "debug_target", "debug_target2"
        reports = ", ".join([largest("metric_rating", "metric_rating"), *(largest(c, *target) for c in target)])
        user_filter = "AND user_pseudo_id IS NOT NULL" if per_user else ""
        seconds = "metric_value / CASE WHEN metric_name IN ('LCP', 'TTFB', 'FCP') THEN 1000 ELSE 1 END"
        value = "metric_value" if per_user else seconds
        return f"""
WITH r AS (
  SELECT {dint('ga_session_id')} AS ga_session_id, {dstring('metric_id')} AS metric_id, event_name,
    user_pseudo_id, event_timestamp, event_date, {dnumber('metric_value')} AS v,
    {dflag('session_engaged')} AS engaged, ecommerce.purchase_revenue AS pr,
    {dint('call_timestamp')} AS call_ms, {dint('call_sequence')} AS call_sequence,
    {dnumber('page_timestamp')} AS page_ms, device.category AS device_category,
    device.operating_system AS device_os, device.web_info.browser AS device_browser,
    traffic_source.medium AS traffic_medium, traffic_source.name AS traffic_name,
    traffic_source.source AS traffic_source, geo.country AS country, geo.continent AS continent,
    geo.region AS region, {dstring('page_location')} AS page_location,
    {dstring('debug_target')} AS debug_target, {dstring('debug_target2')} AS debug_target2,
    {dstring('metric_rating')} AS metric_rating, {dtext('page_type')} AS page_type,
    {dstring('effective_connection_type')} AS effective_connection_type,
    {dstring('save_data')} AS save_data, {dint('width')} AS width, {dint('height')} AS height
  FROM export_events WHERE event_name IN ({every}) {user_filter}
), r2 AS (SELECT * FROM r WHERE ga_session_id IS NOT NULL),
i AS (
  SELECT {key}, metric_id,
    max(CASE WHEN event_name IN ('first_visit', 'purchase') THEN 1 ELSE 0 END) AS has_label,
    min(CASE WHEN event_name NOT IN ('first_visit', 'purchase') THEN event_name END) AS metric_name,
    max(v) AS metric_value, max(event_timestamp) AS max_ts, max(event_date) AS max_date,
    sum(pr) AS session_revenue, {reports},
    {', '.join(f'max({c}) AS {c}' for c in pick)}
  FROM r2 GROUP BY {key}, metric_id
), l AS (
  SELECT {key}, max(CASE WHEN event_name = 'first_visit' THEN 1 ELSE 0 END) AS fv, max(engaged) AS eng
  FROM r2 GROUP BY {key}
)
SELECT current_timestamp AS last_updated, ga_session_id,
  CASE WHEN fv = 1 THEN 'New user' ELSE 'Returning user' END AS user_type,
  CASE WHEN eng > 0 THEN 'Engaged' ELSE 'Not engaged' END AS session_engagement,
  country, make_timestamp(call_ms * 1000) AS call_timestamp, call_sequence,
  {ms_ts('page_ms')} AS page_timestamp, device_category, device_os, traffic_medium, traffic_name,
  traffic_source, {dpath('page_location')} AS page_path,
  debug_target || coalesce(debug_target2, '') AS debug_target,
  {dts('max_ts')} AS event_timestamp, CAST(strptime(max_date, '%Y%m%d') AS DATE) AS event_date,
  metric_id, {value} AS metric_value, user_pseudo_id, session_revenue, metric_rating, page_location, page_type,
  continent, region, device_browser, effective_connection_type, save_data, width, height, metric_name,
  CASE WHEN metric_rating = 'good' THEN 'Good'
       WHEN metric_rating IN ('ni', 'needs-improvement') THEN 'Needs Improvement'
       WHEN metric_rating = 'poor' THEN 'Poor' ELSE metric_rating END AS metric_status
FROM i JOIN l USING ({key})
WHERE has_label = 0 AND metric_name IS NOT NULL"""

    def histogram(value: str) -> str:
        return f"""
WITH v AS (SELECT {value} AS v FROM export_events WHERE event_name = 'TTFB'),
b AS (SELECT CAST(CAST(CASE WHEN v < 0 THEN ceil(v / 100.0) ELSE floor(v / 100.0) END AS BIGINT) AS DOUBLE) AS b
      FROM v WHERE v IS NOT NULL)
SELECT b * 100 AS TTFB_from_ms, (b + 1) * 100 AS TTFB_to_ms, count(*) AS page_views
FROM b GROUP BY b ORDER BY 1"""

    def instances(with_user: bool) -> str:
        user = "user_pseudo_id, " if with_user else ""
        user_filter = "AND user_pseudo_id IS NOT NULL" if with_user else ""
        return f"""
r AS (
  SELECT user_pseudo_id, event_name AS metric_name, {dint('ga_session_id')} AS ga_session_id,
    {dstring('metric_id')} AS metric_id, event_timestamp, {dnumber('metric_value')} AS v,
    {dstring('page_location')} AS page_location,
    CASE WHEN lower(trim({dstring('metric_rating')})) = 'good' THEN 'good'
         WHEN lower(trim({dstring('metric_rating')})) IN ('ni', 'needs-improvement') THEN 'needs_improvement'
         WHEN lower(trim({dstring('metric_rating')})) = 'poor' THEN 'poor' ELSE 'other' END AS rating,
    {dstring('effective_connection_type')} AS ect, {dstring('save_data')} AS save_data,
    device.category AS device_category, device.web_info.browser AS browser,
    device.web_info.browser_version AS browser_version,
    {dstring('debug_target')} || coalesce({dstring('debug_target2')}, '') AS target
  FROM export_events WHERE event_name IN ({metrics}) {user_filter}
), r2 AS (SELECT * FROM r WHERE ga_session_id IS NOT NULL AND metric_id IS NOT NULL),
a AS (
  SELECT {user}metric_name, ga_session_id, metric_id, max(v) AS value, max(event_timestamp) AS max_ts,
    min(page_location) AS page_location,
    (min(struct_pack(nv := -v, rk := CASE rating WHEN 'poor' THEN 0 WHEN 'needs_improvement' THEN 1
                                         WHEN 'good' THEN 2 ELSE 3 END, r := rating))
       FILTER (WHERE v IS NOT NULL)).r AS rating,
    min(struct_pack(nv := -v, a := struct_pack(n := ect IS NULL, x := ect),
                    b := struct_pack(n := save_data IS NULL, x := save_data))) FILTER (WHERE v IS NOT NULL) AS conn,
    min(struct_pack(nv := -v, a := struct_pack(n := device_category IS NULL, x := device_category),
                    b := struct_pack(n := browser IS NULL, x := browser),
                    c := struct_pack(n := browser_version IS NULL, x := browser_version))) FILTER (WHERE v IS NOT NULL) AS dev,
    min(struct_pack(nv := -v, a := struct_pack(n := target IS NULL, x := target))) FILTER (WHERE v IS NOT NULL) AS tgt
  FROM r2 GROUP BY ALL
), inst AS (
  SELECT {user}metric_name, ga_session_id, metric_id, value, max_ts, {dpath('page_location')} AS page_path,
    rating, conn.a.x AS effective_connection_type, conn.b.x AS save_data, dev.a.x AS device_category,
    dev.b.x AS browser, dev.c.x AS browser_version, tgt.a.x AS debug_target
  FROM a WHERE value IS NOT NULL
)"""

    p75 = "list_sort(list(value))[CAST(ceil(0.75 * count(*)) AS BIGINT)]"
    return {
        "web_vitals_summary": summary(False),
        "ttfb_distribution": histogram(ddouble("metric_value")),
        "ttfb_distribution_coerced": histogram(dnumber("metric_value")),
        "ttfb_null_report": f"""
SELECT device.browser AS browser, device.category AS category,
  device.operating_system_version AS operating_system_version, count(*) AS page_views
FROM export_events WHERE event_name = 'TTFB' AND {ddouble('metric_value')} IS NULL
GROUP BY 1, 2, 3 ORDER BY page_views DESC""",
        "web_vitals_summary_per_user": f"""
SELECT {', '.join(PER_USER_COLUMNS)} FROM ({summary(True)})""",
        "vitals_p75_by_page": f"""
WITH {instances(False)}
SELECT page_path, metric_name, count(*) AS instances, {p75} AS p75 FROM inst GROUP BY 1, 2""",
        "vitals_rating_share_by_day": f"""
WITH {instances(False)}
SELECT CAST({dts('max_ts')} AS DATE) AS day, metric_name, count(*) AS instances,
  count_if(rating = 'good') AS good, count_if(rating = 'needs_improvement') AS needs_improvement,
  count_if(rating = 'poor') AS poor, count_if(rating = 'other') AS other
FROM inst GROUP BY 1, 2""",
        "cwv_assessment_by_page": f"""
WITH {instances(False)},
p AS (SELECT page_path,
  count_if(metric_name = 'LCP') AS lcp_instances, count_if(metric_name = 'LCP' AND rating = 'good') AS lg,
  count_if(metric_name = 'INP') AS inp_instances, count_if(metric_name = 'INP' AND rating = 'good') AS ig,
  count_if(metric_name = 'CLS') AS cls_instances, count_if(metric_name = 'CLS' AND rating = 'good') AS cg
  FROM inst WHERE metric_name IN ('LCP', 'INP', 'CLS') GROUP BY 1)
SELECT page_path,
  lcp_instances, CASE WHEN lcp_instances > 0 THEN lg / lcp_instances END AS lcp_good_share,
  inp_instances, CASE WHEN inp_instances > 0 THEN ig / inp_instances END AS inp_good_share,
  cls_instances, CASE WHEN cls_instances > 0 THEN cg / cls_instances END AS cls_good_share,
  (lcp_instances = 0 OR lg / lcp_instances >= 0.75) AND (inp_instances = 0 OR ig / inp_instances >= 0.75)
    AND (cls_instances = 0 OR cg / cls_instances >= 0.75) AS passes
FROM p""",
        "vitals_by_connection": f"""
WITH {instances(False)}
SELECT effective_connection_type, save_data, metric_name, count(*) AS instances, {p75} AS p75,
  avg(value) AS mean_value
FROM inst GROUP BY 1, 2, 3""",
        "vitals_by_device": f"""
WITH {instances(False)}
SELECT device_category, browser, metric_name, count(*) AS instances, {p75} AS p75
FROM inst GROUP BY 1, 2, 3""",
        "vitals_p75_by_day": f"""
WITH {instances(False)}
SELECT CAST({dts('max_ts')} AS DATE) AS day, metric_name, count(*) AS instances, {p75} AS p75 FROM inst GROUP BY 1, 2""",
        "vitals_p75_by_browser_version": f"""
WITH {instances(False)}
SELECT CAST({dts('max_ts')} AS DATE) AS day, metric_name, browser, browser_version, count(*) AS instances,
  {p75} AS p75 FROM inst GROUP BY 1, 2, 3, 4""",
        "vitals_vs_conversion": f"""
WITH {instances(True)},
s AS ({_sessions_sql()}),
j AS (SELECT i.*, coalesce(s.session_purchase_count > 0, false) AS converted
      FROM inst i LEFT JOIN s USING (user_pseudo_id, ga_session_id))
SELECT metric_name, converted, count(*) AS instances, count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions,
  {p75} AS p75
FROM j GROUP BY 1, 2""",
        "poor_vitals_debug_targets": f"""
WITH {instances(False)},
c AS (SELECT metric_name, debug_target, count(*) AS poor_instances FROM inst
      WHERE metric_name IN ('LCP', 'CLS', 'INP') AND rating = 'poor' GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY metric_name
        ORDER BY poor_instances DESC, debug_target ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT metric_name, rank, debug_target, poor_instances FROM k WHERE rank <= 10""",
    }


# What each vitals job returns, restated in DuckDB SQL.
SQL = _vitals_sql()
