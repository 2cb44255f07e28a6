"""Approximate counts for dashboards over long ranges.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``):
each task keeps a fixed-size sketch per group and the sketches merge after
the shuffle, so memory per group is constant however many users there are.
The top-pages list needs no sketch: a page-path count is a grouped
aggregate combined on the map side, and the top 20 are taken with a bounded
per-task heap (``TakeOrderedAndProject``), so its counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import param_int, param_string
from tagtrail.functions.web import page_path, session_uid

# Relative standard deviation of the distinct-count sketches; 1% keeps the
# estimates well inside a 5% error bound.
SKETCH_RSD = 0.01


def approx_daily_users(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users_estimate")
    )


def _page_views(events: DataFrame) -> DataFrame:
    return events.where(F.col("event_name") == "page_view").select(
        "user_pseudo_id",
        param_int("ga_session_id").alias("ga_session_id"),
        param_string("page_location").alias("loc"),
    ).where(F.col("loc").isNotNull())


def approx_top_pages(events: DataFrame, top_n: int = 20) -> DataFrame:
    counts = _page_views(events).groupBy(page_path(F.col("loc")).alias("path")).agg(
        F.count(F.lit(1)).alias("views_estimate")
    )
    return counts.orderBy(F.desc("views_estimate"), "path").limit(top_n)


def approx_sessions_by_page(events: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    views = _page_views(events).where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())
    return views.groupBy(page_path(F.col("loc")).alias("path")).agg(
        F.approx_count_distinct(session_uid("user_pseudo_id", "ga_session_id"), rsd).alias("sessions_estimate")
    )
