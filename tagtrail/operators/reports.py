"""Reports on top of the session table.

Every report starts from the session aggregate (one shuffle on the session
key, with map-side partial aggregation) and then groups the much smaller
session rows again. Per-session figures a report needs beyond the 43
columns are computed inside the same session aggregate, as ``extra``
aggregates, rather than by a second pass over the events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import param_int, param_string
from tagtrail.functions.web import page_path
from tagtrail.operators.sessions import FUNNEL_EVENTS, user_sessions


def _nulls_last(c: str) -> Column:
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("x"))


def _purchasing() -> Column:
    return F.col("session_purchase_count") > 0


def _sum_or_zero(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def daily_session_kpis(events: DataFrame) -> DataFrame:
    s = user_sessions(events)
    return s.groupBy("session_date_pt").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("session_engaged")).alias("engaged_sessions"),
        F.count_if(F.col("session_first_visit") == 1).alias("new_user_sessions"),
        F.sum("session_page_view_count").cast("long").alias("page_views"),
        F.sum("session_purchase_count").cast("long").alias("purchases"),
        _sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd"),
    )


def funnel_conversion_by_day(events: DataFrame) -> DataFrame:
    """Sessions reaching each of the 11 funnel steps per day (step order not enforced)."""
    s = user_sessions(events)
    per_day = s.groupBy("session_date_pt").agg(
        F.count(F.lit(1)).alias("_sessions"),
        *[F.count_if(F.col(f"session_{n}_count") > 0).alias(f"_r{i}") for i, n in enumerate(FUNNEL_EVENTS, 1)],
    )
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step_index"), F.lit(n).alias("step"), F.col(f"_r{i}").alias("n"))
            for i, n in enumerate(FUNNEL_EVENTS, 1)
        ]
    )
    return per_day.select("session_date_pt", "_sessions", F.explode(steps).alias("s")).select(
        "session_date_pt",
        F.col("s.step_index").alias("step_index"),
        F.col("s.step").alias("step"),
        F.col("s.n").alias("sessions_reaching"),
        (F.col("s.n") / F.col("_sessions")).alias("share"),
    )


def traffic_source_performance(events: DataFrame) -> DataFrame:
    """Sessions, engagement, purchases and revenue by the session's campaign source."""
    first_source = F.min(
        F.when(
            F.col("source").isNotNull(),
            F.struct("event_timestamp", "source", F.col("medium").alias("m"), F.col("campaign").alias("c")),
        )
    )
    s = user_sessions(events, extra={"_src": first_source})
    return s.groupBy(
        F.col("_src.source").alias("source"), F.col("_src.m").alias("medium"), F.col("_src.c").alias("campaign")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_engaged")).alias("engaged_sessions"),
        F.count_if(_purchasing()).alias("purchasing_sessions"),
        _sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd"),
    )


def landing_page_report(events: DataFrame) -> DataFrame:
    """Sessions, engagement and purchases by the path of the session's first page view."""
    first_view = F.min(F.when(F.col("view_location").isNotNull(), F.struct("event_timestamp", "view_location")))
    s = user_sessions(events, extra={"_landing": first_view})
    return (
        s.groupBy(page_path(F.col("_landing.view_location")).alias("landing_path"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("session_engaged")).alias("engaged_sessions"),
            F.count_if(_purchasing()).alias("purchasing_sessions"),
        )
        .withColumn("engagement_rate", F.col("engaged_sessions") / F.col("sessions"))
    )


def sessions_by_landing_source(events: DataFrame) -> DataFrame:
    """Sessions, engagement and revenue by landing path and campaign source together.

    Campaign landing pages are tuned per source: a page that converts search
    visitors may lose social ones. Both per-session picks (first page view,
    first tagged source) are extra aggregates of the one session shuffle, so
    the report costs the same single pass as either one-dimensional report.
    """
    first_view = F.min(F.when(F.col("view_location").isNotNull(), F.struct("event_timestamp", "view_location")))
    first_source = F.min(
        F.when(F.col("source").isNotNull(), F.struct("event_timestamp", "source", F.col("medium").alias("m")))
    )
    s = user_sessions(events, extra={"_landing": first_view, "_src": first_source})
    return (
        s.groupBy(
            page_path(F.col("_landing.view_location")).alias("landing_path"),
            F.col("_src.source").alias("source"),
            F.col("_src.m").alias("medium"),
        )
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("session_engaged")).alias("engaged_sessions"),
            F.count_if(_purchasing()).alias("purchasing_sessions"),
            _sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd"),
        )
        .withColumn("engagement_rate", F.col("engaged_sessions") / F.col("sessions"))
        .withColumn("conversion_rate", F.col("purchasing_sessions") / F.col("sessions"))
    )


def new_vs_returning_conversion(events: DataFrame) -> DataFrame:
    s = user_sessions(events)
    user_type = F.when(F.col("session_first_visit") == 1, "New user").otherwise("Returning user")
    return (
        s.groupBy(user_type.alias("user_type"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(_purchasing()).alias("purchasing_sessions"),
            _sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd"),
        )
        .select(
            "user_type",
            "sessions",
            "purchasing_sessions",
            (F.col("purchasing_sessions") / F.col("sessions")).alias("conversion_rate"),
            "revenue_usd",
        )
    )


def device_breakdown(events: DataFrame) -> DataFrame:
    """Sessions by the device of the session's earliest row."""
    first_device = F.min(
        F.struct(
            "event_timestamp",
            _nulls_last("device_category").alias("a"),
            _nulls_last("device_browser").alias("b"),
            _nulls_last("device_operating_system").alias("c"),
        )
    )
    s = user_sessions(events, extra={"_dev": first_device})
    return s.groupBy(
        F.col("_dev.a.x").alias("device_category"),
        F.col("_dev.b.x").alias("browser"),
        F.col("_dev.c.x").alias("operating_system"),
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("session_engaged")).alias("engaged_sessions"),
        F.count_if(_purchasing()).alias("purchasing_sessions"),
    )


# Lower bounds of the session-length buckets, in seconds; the last is open.
DURATION_BUCKETS = [0, 10, 30, 60, 180, 600, 1800]


def session_duration_histogram(events: DataFrame, bounds: list[int] = DURATION_BUCKETS) -> DataFrame:
    """Sessions per length bucket; every bucket is listed, empty ones with 0."""
    s = user_sessions(events)
    secs = (F.unix_micros("session_end_timestamp") - F.unix_micros("session_start_timestamp")) / 1e6
    counts = []
    for i, lo in enumerate(bounds):
        hi = bounds[i + 1] if i + 1 < len(bounds) else None
        cond = secs >= lo if hi is None else (secs >= lo) & (secs < hi)
        counts.append(F.count_if(cond).alias(f"_b{i}"))
    totals = s.agg(*counts)
    buckets = F.array(
        *[
            F.struct(
                F.lit(lo).cast("int").alias("bucket_from_s"),
                F.lit(bounds[i + 1] if i + 1 < len(bounds) else None).cast("int").alias("bucket_to_s"),
                F.col(f"_b{i}").alias("sessions"),
            )
            for i, lo in enumerate(bounds)
        ]
    )
    return totals.select(F.inline(buckets))


def user_value_snapshot(events: DataFrame) -> DataFrame:
    """One row per browser user with sessions, purchases, revenue and lifetime value."""
    s = user_sessions(events)
    per_user = s.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_start_timestamp").alias("first_seen"),
        F.max("session_end_timestamp").alias("last_seen"),
        F.sum("session_purchase_count").cast("long").alias("purchases"),
        _sum_or_zero("session_purchase_revenue_in_usd").alias("revenue_usd"),
    )
    profile = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(F.max("user_ltv.revenue").alias("ltv_revenue"), F.min("user_id").alias("user_id"))
    )
    return per_user.join(profile, "user_pseudo_id", "left")


def retention_cohorts(events: DataFrame, weeks: int = 4) -> DataFrame:
    """Of users first seen in a week, how many are active in each of the next ``weeks`` weeks."""
    from tagtrail.session import shared_dir

    shared_dir(events.sparkSession)
    # both the cohorts and the active weeks read the sessions: compute them once
    s = user_sessions(events).select("user_pseudo_id", "session_date_pt", "session_first_visit").checkpoint()
    week = F.date_trunc("week", F.col("session_date_pt")).cast("date")
    cohort = (
        s.where(F.col("session_first_visit") == 1)
        .groupBy("user_pseudo_id")
        .agg(F.min("session_date_pt").alias("_first"))
        .select("user_pseudo_id", F.date_trunc("week", F.col("_first")).cast("date").alias("cohort_week"))
    )
    active_weeks = s.select("user_pseudo_id", week.alias("week")).distinct()
    offsets = (
        active_weeks.join(cohort, "user_pseudo_id")
        .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .where(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    grid = (
        cohort.groupBy("cohort_week")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week_offset"))
    )
    return grid.join(offsets, ["cohort_week", "week_offset"], "left").select(
        "cohort_week", "week_offset", "cohort_size", F.coalesce("active_users", F.lit(0)).alias("active_users")
    )


def revenue_by_country_currency(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("event_name") == "purchase")
    currency = F.upper(F.trim(param_string("currency")))
    return rows.groupBy(F.col("geo.country").alias("country"), currency.alias("currency")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct(param_string("transaction_id")).alias("orders"),
        F.sum("ecommerce.purchase_revenue").alias("revenue"),
        F.sum("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
    )


def engagement_time_by_page(events: DataFrame) -> DataFrame:
    ms = param_int("engagement_time_msec")
    rows = events.where(F.col("event_name") == "user_engagement").select(
        page_path(param_string("page_location")).alias("path"), "user_pseudo_id", ms.alias("ms")
    ).where(F.col("ms").isNotNull())
    return rows.groupBy("path").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.sum("ms").cast("long").alias("total_engagement_ms"),
        (F.sum("ms") / F.count(F.lit(1))).alias("avg_engagement_ms"),
    )


def error_impact_on_conversion(events: DataFrame) -> DataFrame:
    """Conversion of sessions that hit an exception against those that did not."""
    s = user_sessions(events)
    hit = (
        events.where((F.col("event_name") == "exception") & F.col("user_pseudo_id").isNotNull())
        .select("user_pseudo_id", param_int("ga_session_id").alias("ga_session_id"))
        .where(F.col("ga_session_id").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    flagged = s.join(hit, ["user_pseudo_id", "ga_session_id"], "left").withColumn(
        "has_error", F.coalesce(F.col("_hit"), F.lit(False))
    )
    return (
        flagged.groupBy("has_error")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(_purchasing()).alias("purchasing_sessions"))
        .withColumn("conversion_rate", F.col("purchasing_sessions") / F.col("sessions"))
    )


def vitals_vs_conversion(events: DataFrame) -> DataFrame:
    """Vitals percentiles for instances of sessions that purchased against those that did not."""
    from tagtrail.operators.vitals import metric_instances, p75_by

    inst = metric_instances(events, with_user=True)
    buyers = user_sessions(events).where(_purchasing()).select(
        "user_pseudo_id", "ga_session_id", F.lit(True).alias("_bought")
    )
    j = inst.join(buyers, ["user_pseudo_id", "ga_session_id"], "left").withColumn(
        "converted", F.coalesce(F.col("_bought"), F.lit(False))
    )
    keys = ["metric_name", "converted"]
    sessions = {"sessions": F.countDistinct("user_pseudo_id", "ga_session_id")}
    out = p75_by(j, keys, extra=sessions, keep=("user_pseudo_id", "ga_session_id"))
    return out.select(*keys, "instances", "sessions", "p75")


def _reports_sql() -> dict[str, str]:
    from tagtrail.functions.duck import dint, dpath, dstring
    from tagtrail.operators.sessions import SESSION_EVENTS, USER_SESSIONS_SQL

    s = f"WITH s AS ({USER_SESSIONS_SQL})"
    names = ", ".join(f"'{n}'" for n in SESSION_EVENTS)
    # Session rows as the session table reads them, for per-session extras.
    rows = f"""rw AS (
  SELECT user_pseudo_id, {dint('ga_session_id')} AS ga_session_id, event_name, event_timestamp,
    {dstring('source')} AS source, {dstring('medium')} AS medium, {dstring('campaign')} AS campaign,
    CASE WHEN event_name = 'page_view' THEN {dstring('page_location')} END AS view_location,
    device.category AS device_category, device.web_info.browser AS device_browser,
    device.operating_system AS device_operating_system
  FROM export_events WHERE event_name IN ({names}) AND user_pseudo_id IS NOT NULL
    AND {dint('ga_session_id')} IS NOT NULL)"""
    steps = " UNION ALL ".join(
        f"SELECT session_date_pt, {i} AS step_index, '{n}' AS step, count_if(session_{n}_count > 0) AS n, count(*) AS d FROM s GROUP BY 1"
        for i, n in enumerate(FUNNEL_EVENTS, 1)
    )
    buckets = " UNION ALL ".join(
        f"SELECT {lo} AS bucket_from_s, {hi if hi is not None else 'NULL'} AS bucket_to_s, "
        f"count_if(d >= {lo}{'' if hi is None else f' AND d < {hi}'}) AS sessions FROM dur"
        for lo, hi in zip(DURATION_BUCKETS, DURATION_BUCKETS[1:] + [None])
    )
    nl = "struct_pack(n := {c} IS NULL, x := {c})"
    return {
        "daily_session_kpis": f"""{s}
SELECT session_date_pt, count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users,
  count_if(session_engaged) AS engaged_sessions, count_if(session_first_visit = 1) AS new_user_sessions,
  CAST(sum(session_page_view_count) AS BIGINT) AS page_views, CAST(sum(session_purchase_count) AS BIGINT) AS purchases,
  coalesce(sum(session_purchase_revenue_in_usd), 0.0) AS revenue_usd
FROM s GROUP BY 1""",
        "funnel_conversion_by_day": f"""{s}, st AS ({steps})
SELECT session_date_pt, CAST(step_index AS INTEGER) AS step_index, step, n AS sessions_reaching, n / d AS share FROM st""",
        "new_vs_returning_conversion": f"""{s}
SELECT CASE WHEN session_first_visit = 1 THEN 'New user' ELSE 'Returning user' END AS user_type,
  count(*) AS sessions, count_if(session_purchase_count > 0) AS purchasing_sessions,
  count_if(session_purchase_count > 0) / count(*) AS conversion_rate,
  coalesce(sum(session_purchase_revenue_in_usd), 0.0) AS revenue_usd
FROM s GROUP BY 1""",
        "session_duration_histogram": f"""{s},
dur AS (SELECT (epoch_us(session_end_timestamp) - epoch_us(session_start_timestamp)) / 1e6 AS d FROM s)
SELECT CAST(bucket_from_s AS INTEGER) AS bucket_from_s, CAST(bucket_to_s AS INTEGER) AS bucket_to_s, sessions
FROM ({buckets})""",
        "user_value_snapshot": f"""{s},
u AS (SELECT user_pseudo_id, count(*) AS sessions, min(session_start_timestamp) AS first_seen,
  max(session_end_timestamp) AS last_seen, CAST(sum(session_purchase_count) AS BIGINT) AS purchases,
  coalesce(sum(session_purchase_revenue_in_usd), 0.0) AS revenue_usd FROM s GROUP BY 1),
p AS (SELECT user_pseudo_id, max(user_ltv.revenue) AS ltv_revenue, min(user_id) AS user_id
  FROM export_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1)
SELECT u.*, p.ltv_revenue, p.user_id FROM u LEFT JOIN p USING (user_pseudo_id)""",
        "retention_cohorts": f"""{s},
c AS (SELECT user_pseudo_id, CAST(date_trunc('week', min(session_date_pt)) AS DATE) AS cohort_week
  FROM s WHERE session_first_visit = 1 GROUP BY 1),
w AS (SELECT DISTINCT user_pseudo_id, CAST(date_trunc('week', session_date_pt) AS DATE) AS week FROM s),
a AS (SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active_users
  FROM w JOIN c USING (user_pseudo_id) WHERE week >= cohort_week AND week - cohort_week <= 28 GROUP BY 1, 2),
g AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_week, cohort_size, CAST(o AS INTEGER) AS week_offset FROM g, range(0, 5) t(o))
SELECT cohort_week, week_offset, cohort_size, coalesce(active_users, 0) AS active_users
FROM grid LEFT JOIN a USING (cohort_week, week_offset)""",
        "revenue_by_country_currency": f"""
SELECT geo.country AS country, upper(trim({dstring('currency')})) AS currency, count(*) AS purchases,
  count(DISTINCT {dstring('transaction_id')}) AS orders, sum(ecommerce.purchase_revenue) AS revenue,
  sum(ecommerce.purchase_revenue_in_usd) AS revenue_usd
FROM export_events WHERE event_name = 'purchase' GROUP BY 1, 2""",
        "engagement_time_by_page": f"""
WITH r AS (SELECT {dpath(dstring('page_location'))} AS path, user_pseudo_id, {dint('engagement_time_msec')} AS ms
  FROM export_events WHERE event_name = 'user_engagement')
SELECT path, count(*) AS events, count(DISTINCT user_pseudo_id) AS users, CAST(sum(ms) AS BIGINT) AS total_engagement_ms,
  sum(ms) / count(*) AS avg_engagement_ms
FROM r WHERE ms IS NOT NULL GROUP BY 1""",
        "error_impact_on_conversion": f"""{s},
e AS (SELECT DISTINCT user_pseudo_id, {dint('ga_session_id')} AS ga_session_id FROM export_events
  WHERE event_name = 'exception' AND user_pseudo_id IS NOT NULL AND {dint('ga_session_id')} IS NOT NULL)
SELECT e.ga_session_id IS NOT NULL AS has_error, count(*) AS sessions,
  count_if(session_purchase_count > 0) AS purchasing_sessions,
  count_if(session_purchase_count > 0) / count(*) AS conversion_rate
FROM s LEFT JOIN e USING (user_pseudo_id, ga_session_id) GROUP BY 1""",
        "traffic_source_performance": f"""{s}, {rows},
x AS (SELECT user_pseudo_id, ga_session_id,
  min(struct_pack(t := event_timestamp, source := source, m := medium, c := campaign)) FILTER (WHERE source IS NOT NULL) AS src
  FROM rw GROUP BY 1, 2)
SELECT src.source AS source, src.m AS medium, src.c AS campaign, count(*) AS sessions,
  count_if(session_engaged) AS engaged_sessions, count_if(session_purchase_count > 0) AS purchasing_sessions,
  coalesce(sum(session_purchase_revenue_in_usd), 0.0) AS revenue_usd
FROM s JOIN x USING (user_pseudo_id, ga_session_id) GROUP BY 1, 2, 3""",
        "landing_page_report": f"""{s}, {rows},
x AS (SELECT user_pseudo_id, ga_session_id,
  min(struct_pack(t := event_timestamp, v := view_location)) FILTER (WHERE view_location IS NOT NULL) AS lp
  FROM rw GROUP BY 1, 2)
SELECT {dpath('lp.v')} AS landing_path, count(*) AS sessions, count_if(session_engaged) AS engaged_sessions,
  count_if(session_purchase_count > 0) AS purchasing_sessions, count_if(session_engaged) / count(*) AS engagement_rate
FROM s JOIN x USING (user_pseudo_id, ga_session_id) GROUP BY 1""",
        "sessions_by_landing_source": f"""{s}, {rows},
x AS (SELECT user_pseudo_id, ga_session_id,
  min(struct_pack(t := event_timestamp, v := view_location)) FILTER (WHERE view_location IS NOT NULL) AS lp,
  min(struct_pack(t := event_timestamp, source := source, m := medium)) FILTER (WHERE source IS NOT NULL) AS src
  FROM rw GROUP BY 1, 2)
SELECT {dpath('lp.v')} AS landing_path, src.source AS source, src.m AS medium, count(*) AS sessions,
  count_if(session_engaged) AS engaged_sessions, count_if(session_purchase_count > 0) AS purchasing_sessions,
  coalesce(sum(session_purchase_revenue_in_usd), 0.0) AS revenue_usd,
  count_if(session_engaged) / count(*) AS engagement_rate,
  count_if(session_purchase_count > 0) / count(*) AS conversion_rate
FROM s JOIN x USING (user_pseudo_id, ga_session_id) GROUP BY 1, 2, 3""",
        "device_breakdown": f"""{s}, {rows},
x AS (SELECT user_pseudo_id, ga_session_id,
  min(struct_pack(t := event_timestamp, a := {nl.format(c='device_category')}, b := {nl.format(c='device_browser')},
                  c := {nl.format(c='device_operating_system')})) AS dev
  FROM rw GROUP BY 1, 2)
SELECT dev.a.x AS device_category, dev.b.x AS browser, dev.c.x AS operating_system, count(*) AS sessions,
  count_if(session_engaged) AS engaged_sessions, count_if(session_purchase_count > 0) AS purchasing_sessions
FROM s JOIN x USING (user_pseudo_id, ga_session_id) GROUP BY 1, 2, 3""",
    }


# What each session report returns, restated in DuckDB SQL.
SQL = _reports_sql()
