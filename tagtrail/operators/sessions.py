"""User sessions from the event export.

A session is the set of rows sharing ``user_pseudo_id`` and the integer
``ga_session_id`` parameter (the client's session start in epoch seconds,
unique only per user). There is no gap-based sessionisation here; see
``tagtrail.operators.sequences.gap_sessions`` for that audit.

The whole table is one grouped aggregate: Spark computes it as a partial
aggregate per scan task, one shuffle on the session key and a final merge,
so a user with very many rows (a monitoring robot) costs one partial row per
task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import param_flag, param_int, param_string, param_text, user_property
from tagtrail.functions.web import micros_to_timestamp, session_uid

# The shop funnel, in step order; each gets a per-session count column.
FUNNEL_EVENTS = [
    "page_view",
    "view_item_list",
    "view_item",
    "select_item",
    "add_to_cart",
    "view_cart",
    "begin_checkout",
    "add_customer_info",
    "add_shipping_info",
    "add_billing_info",
    "purchase",
]
# Rows read by the session table: the funnel plus the two session markers.
SESSION_EVENTS = FUNNEL_EVENTS + ["session_start", "first_visit"]

PACIFIC = "America/Los_Angeles"

SESSION_COLUMNS = [
    "unique_session_id",
    "user_pseudo_id",
    "ga_session_id",
    "session_date_pt",
    "last_updated",
    "session_date",
    "session_start_timestamp",
    "session_end_timestamp",
    "user_id",
    "session_first_visit",
    *[f"session_{n}_count" for n in FUNNEL_EVENTS],
    "session_purchase_revenue",
    "session_purchase_currency",
    "session_purchase_revenue_in_usd",
    "session_device_category",
    "session_device_browser",
    "session_device_operating_system",
    "session_country",
    "session_landing_page",
    "session_landing_page_type",
    "session_referrer",
    "session_campaign",
    "session_source",
    "session_medium",
    "session_term",
    "session_gclid",
    "session_engaged",
    "customer_group_name",
    "user_ltv_revenue",
    "user_ltv_currency",
    "user_campaign",
    "user_medium",
    "user_source",
]


def session_rows(events: DataFrame) -> DataFrame:
    """Rows that belong to a session: the 13 session events with both ids.

    The parameters the aggregate needs are extracted here, once per row and
    before the shuffle, so only narrow columns cross the network.
    """
    name = F.col("event_name")
    return (
        events.where(name.isin(SESSION_EVENTS) & F.col("user_pseudo_id").isNotNull())
        .select(
            "user_pseudo_id",
            param_int("ga_session_id").alias("ga_session_id"),
            "event_name",
            "event_timestamp",
            "event_date",
            "user_id",
            F.col("ecommerce.purchase_revenue").alias("purchase_revenue"),
            F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_in_usd"),
            F.when(name == "purchase", param_string("currency")).alias("purchase_currency"),
            F.col("device.category").alias("device_category"),
            F.col("device.web_info.browser").alias("device_browser"),
            F.col("device.operating_system").alias("device_operating_system"),
            F.col("geo.country").alias("country"),
            F.when(name == "session_start", param_string("page_location")).alias("landing_page"),
            F.when(name == "page_view", param_text("page_type")).alias("view_page_type"),
            F.when(name == "page_view", param_string("page_location")).alias("view_location"),
            F.when(name == "session_start", param_string("page_referrer")).alias("referrer"),
            param_string("campaign").alias("campaign"),
            param_string("source").alias("source"),
            param_string("medium").alias("medium"),
            param_string("term").alias("term"),
            param_string("gclid").alias("gclid"),
            param_flag("session_engaged").alias("engaged"),
            user_property("customer_group_name").alias("customer_group_name"),
            F.col("user_ltv.revenue").alias("ltv_revenue"),
            F.col("user_ltv.currency").alias("ltv_currency"),
            F.col("traffic_source.name").alias("ts_name"),
            F.col("traffic_source.medium").alias("ts_medium"),
            F.col("traffic_source.source").alias("ts_source"),
        )
        .where(F.col("ga_session_id").isNotNull())
    )


def _earliest(value: Column) -> Column:
    """Value of the earliest row where it is set (ties: smallest value)."""
    return F.min(F.when(value.isNotNull(), F.struct(F.col("event_timestamp"), value.alias("v"))))[
        "v"
    ]


def session_aggregates(rows: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per session with the aggregate inputs of the report columns.

    ``extra`` adds named aggregate expressions over the session's rows, for
    reports that need one more per-session figure without a second pass.
    Columns the table defines as "some non-NULL value" take the smallest.
    """
    name = F.col("event_name")
    aggs = [
        F.min("event_timestamp").alias("_min_ts"),
        F.max("event_timestamp").alias("_max_ts"),
        F.min("event_date").alias("_min_event_date"),
        F.min("user_id").alias("user_id"),
        F.max(F.when(name == "first_visit", 1).otherwise(0)).cast("long").alias("session_first_visit"),
        *[F.count_if(name == n).alias(f"session_{n}_count") for n in FUNNEL_EVENTS],
        F.sum("purchase_revenue").alias("session_purchase_revenue"),
        F.min("purchase_currency").alias("session_purchase_currency"),
        F.sum("purchase_revenue_in_usd").alias("session_purchase_revenue_in_usd"),
        F.min("device_category").alias("session_device_category"),
        F.min("device_browser").alias("session_device_browser"),
        F.min("device_operating_system").alias("session_device_operating_system"),
        F.min("country").alias("session_country"),
        F.min("landing_page").alias("session_landing_page"),
        _earliest(F.col("view_page_type")).alias("session_landing_page_type"),
        F.min("referrer").alias("session_referrer"),
        F.min("campaign").alias("session_campaign"),
        F.min("source").alias("session_source"),
        F.min("medium").alias("session_medium"),
        F.min("term").alias("session_term"),
        F.min("gclid").alias("session_gclid"),
        F.coalesce(F.max("engaged") > 0, F.lit(False)).alias("session_engaged"),
        F.min("customer_group_name").alias("customer_group_name"),
        F.max("ltv_revenue").alias("user_ltv_revenue"),
        F.max("ltv_currency").alias("user_ltv_currency"),
        F.min("ts_name").alias("user_campaign"),
        F.min("ts_medium").alias("user_medium"),
        F.min("ts_source").alias("user_source"),
    ]
    for alias, expr in (extra or {}).items():
        aggs.append(expr.alias(alias))
    return rows.groupBy("user_pseudo_id", "ga_session_id").agg(*aggs)


def finish_sessions(agg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Keep sessions with a page view and shape the 43 report columns."""
    start = micros_to_timestamp(F.col("_min_ts"))
    out = agg.where(F.col("session_page_view_count") > 0).select(
        session_uid("user_pseudo_id", "ga_session_id").alias("unique_session_id"),
        "user_pseudo_id",
        "ga_session_id",
        F.to_date(F.from_utc_timestamp(start, PACIFIC)).alias("session_date_pt"),
        F.current_timestamp().alias("last_updated"),
        F.to_date(F.col("_min_event_date"), "yyyyMMdd").alias("session_date"),
        start.alias("session_start_timestamp"),
        micros_to_timestamp(F.col("_max_ts")).alias("session_end_timestamp"),
        *SESSION_COLUMNS[8:],
        *(extra or []),
    )
    return out


def user_sessions(events: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """The 43-column session report table (plus any ``extra`` aggregates)."""
    agg = session_aggregates(session_rows(events), extra)
    return finish_sessions(agg, list((extra or {}).keys()))


def _session_sql() -> str:
    from tagtrail.functions.duck import dflag, dint, dpacific_date, dstring, dtext, dts

    names = ", ".join(f"'{n}'" for n in SESSION_EVENTS)
    counts = ",\n    ".join(
        f"CAST(count_if(event_name = '{n}') AS BIGINT) AS session_{n}_count" for n in FUNNEL_EVENTS
    )
    return f"""
WITH r AS (
  SELECT user_pseudo_id, {dint('ga_session_id')} AS ga_session_id, event_name, event_timestamp,
    event_date, user_id,
    ecommerce.purchase_revenue AS purchase_revenue,
    ecommerce.purchase_revenue_in_usd AS purchase_revenue_in_usd,
    CASE WHEN event_name = 'purchase' THEN {dstring('currency')} END AS purchase_currency,
    device.category AS device_category, device.web_info.browser AS device_browser,
    device.operating_system AS device_operating_system, geo.country AS country,
    CASE WHEN event_name = 'session_start' THEN {dstring('page_location')} END AS landing_page,
    CASE WHEN event_name = 'page_view' THEN {dtext('page_type')} END AS view_page_type,
    CASE WHEN event_name = 'session_start' THEN {dstring('page_referrer')} END AS referrer,
    {dstring('campaign')} AS campaign, {dstring('source')} AS source,
    {dstring('medium')} AS medium, {dstring('term')} AS term, {dstring('gclid')} AS gclid,
    {dflag('session_engaged')} AS engaged,
    {dstring('customer_group_name', 'user_properties')} AS customer_group_name,
    user_ltv.revenue AS ltv_revenue, user_ltv.currency AS ltv_currency,
    traffic_source.name AS ts_name, traffic_source.medium AS ts_medium,
    traffic_source.source AS ts_source
  FROM export_events
  WHERE event_name IN ({names}) AND user_pseudo_id IS NOT NULL
), g AS (
  SELECT user_pseudo_id, ga_session_id,
    min(event_timestamp) AS min_ts, max(event_timestamp) AS max_ts, min(event_date) AS min_date,
    min(user_id) AS user_id,
    CAST(max(CASE WHEN event_name = 'first_visit' THEN 1 ELSE 0 END) AS BIGINT) AS session_first_visit,
    {counts},
    sum(purchase_revenue) AS session_purchase_revenue,
    min(purchase_currency) AS session_purchase_currency,
    sum(purchase_revenue_in_usd) AS session_purchase_revenue_in_usd,
    min(device_category) AS session_device_category,
    min(device_browser) AS session_device_browser,
    min(device_operating_system) AS session_device_operating_system,
    min(country) AS session_country,
    min(landing_page) AS session_landing_page,
    (min(struct_pack(t := event_timestamp, v := view_page_type)) FILTER (WHERE view_page_type IS NOT NULL)).v
      AS session_landing_page_type,
    min(referrer) AS session_referrer, min(campaign) AS session_campaign,
    min(source) AS session_source, min(medium) AS session_medium, min(term) AS session_term,
    min(gclid) AS session_gclid,
    coalesce(max(engaged) > 0, false) AS session_engaged,
    min(customer_group_name) AS customer_group_name,
    max(ltv_revenue) AS user_ltv_revenue, max(ltv_currency) AS user_ltv_currency,
    min(ts_name) AS user_campaign, min(ts_medium) AS user_medium, min(ts_source) AS user_source
  FROM r WHERE ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ga_session_id
)
SELECT user_pseudo_id || '.' || CAST(ga_session_id AS VARCHAR) AS unique_session_id,
  user_pseudo_id, ga_session_id,
  {dpacific_date('min_ts')} AS session_date_pt,
  current_timestamp AS last_updated,
  CAST(strptime(min_date, '%Y%m%d') AS DATE) AS session_date,
  {dts('min_ts')} AS session_start_timestamp, {dts('max_ts')} AS session_end_timestamp,
  {', '.join(SESSION_COLUMNS[8:])}
FROM g WHERE session_page_view_count > 0
"""


# What the session table holds, restated in DuckDB SQL.
USER_SESSIONS_SQL = _session_sql()
