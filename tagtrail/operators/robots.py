"""Visitors that are programs rather than people.

Crawlers, monitors and scrapers run the site's scripts too, so the export holds
their events. They give themselves away by what people can't or don't do: open
pages faster than anyone reads, go on through day and night, keep the same pace
at all times of the day for weeks, or view many pages without ever staying on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.params import param_string

#: Page views within one minute that no person makes.
FAST_VIEWS = 30

#: Hours of one UTC day with page views that leave no time to sleep.
AWAKE_HOURS = 21

#: Page views that show a visitor's daily rhythm, and the least share of them that falls in every six hours of the day
#: if there is no rhythm. An even pace gives 25%.
RHYTHM_VIEWS, NIGHT_SHARE = 200, 0.15

#: Page views after which a person would have stayed on a page, scrolled or used the shop at least once.
IDLE_VIEWS = 20

#: Events that people cause by what they do on a page.
ACTIONS = ["user_engagement", "scroll", "select_item", "add_to_cart", "view_cart", "begin_checkout", "purchase"]


def find_robots(
    events: DataFrame,
    fast_views: int = FAST_VIEWS,
    awake_hours: int = AWAKE_HOURS,
    rhythm_views: int = RHYTHM_VIEWS,
    night_share: float = NIGHT_SHARE,
    idle_views: int = IDLE_VIEWS,
) -> DataFrame:
    """One row for each browser that shows at least one sign of a program.

    ``signs`` lists them: ``fast`` (``fast_views`` page views or more in one
    minute), ``sleepless`` (page views in ``awake_hours`` hours of one UTC day
    or more) and ``idle`` (``idle_views`` page views or more and none of
    ``ACTIONS``). Repeated rows count once; rows without a browser id belong
    to nobody. Counts are summed up by minute, hour and day, so a robot with
    most of the rows is counted by many tasks.
    """
    known = events.where(F.col("user_pseudo_id").isNotNull() & F.col("event_name").isin("page_view", *ACTIONS))
    page = F.when(F.col("event_name") == "page_view", param_string("page_location"))
    once = known.select("user_pseudo_id", "event_timestamp", "event_name", page.alias("page")).distinct()

    minute = F.expr("event_timestamp div 60000000")
    viewed = F.col("event_name") == "page_view"
    minutes = once.groupBy("user_pseudo_id", minute.alias("minute")).agg(F.count_if(viewed).alias("views"), F.count_if(~viewed).alias("actions"))
    hours = minutes.groupBy("user_pseudo_id", F.expr("minute div 60").alias("hour")).agg(
        F.sum("views").alias("views"), F.sum("actions").alias("actions"), F.max("views").alias("busiest_minute")
    )
    # A visitor's night is in one of these stretches, whatever their time zone.
    time_of_day = F.col("hour") % 24
    nights = {f"from_{h}": F.sum(F.when((time_of_day - h + 24) % 24 < 6, F.col("views")).otherwise(0)) for h in range(24)}
    days = hours.groupBy("user_pseudo_id", F.expr("hour div 24").alias("day")).agg(
        F.sum("views").alias("views"),
        F.sum("actions").alias("actions"),
        F.max("busiest_minute").alias("busiest_minute"),
        F.count_if(F.col("views") > 0).alias("hours"),
        *(views.alias(name) for name, views in nights.items()),
    )
    visitors = days.groupBy("user_pseudo_id").agg(
        F.sum("views").alias("page_views"),
        F.sum("actions").alias("actions"),
        F.max("busiest_minute").alias("most_views_in_a_minute"),
        F.max("hours").alias("most_hours_in_a_day"),
        F.least(*map(F.sum, nights)).alias("quietest_six_hours"),
    )
    signs = {
        "fast": F.col("most_views_in_a_minute") >= fast_views,
        "sleepless": F.col("most_hours_in_a_day") >= awake_hours,
        "no_night": (F.col("page_views") >= rhythm_views) & (F.col("quietest_six_hours") >= night_share * F.col("page_views")),
        "idle": (F.col("page_views") >= idle_views) & (F.col("actions") == 0),
    }
    shown = F.array_compact(F.array(*(F.when(found, F.lit(sign)) for sign, found in signs.items())))
    return visitors.withColumn("signs", shown).where(F.size("signs") > 0)


def without_robots(events: DataFrame, robots: DataFrame) -> DataFrame:
    """``events`` without those of the browsers in ``robots``; rows without a browser id stay."""
    return events.join(robots.select("user_pseudo_id"), "user_pseudo_id", "left_anti").select(*events.columns)
