"""Order-dependent jobs: gap sessions, page transitions, identity graph, id collisions.

Skew. One browser (a monitoring robot) may hold a large share of all rows,
and a plain window partitioned by user would put all of it in one task.
Ordered work is therefore split into fixed time buckets per key: rows are
windowed within (key, bucket), which spreads a hot key over many tasks, and
the boundaries between consecutive buckets are stitched with a window over a
per-bucket summary (one row per key and bucket, far smaller than the rows).
The result is exact for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.params import param_int, param_string
from tagtrail.functions.web import micros_to_timestamp, page_path
from tagtrail.operators.components import connected_components

HOUR_MICROS = 3600 * 1_000_000
GAP_MICROS = 30 * 60 * 1_000_000


def gap_sessions(events: DataFrame, gap_micros: int = GAP_MICROS, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Sessions rebuilt from activity gaps longer than ``gap_micros`` (exactly the gap does not split)."""
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_timestamp",
        param_int("ga_session_id").alias("sid"),
        F.floor(F.col("event_timestamp") / F.lit(bucket_micros)).alias("bucket"),
    )
    local = Window.partitionBy("user_pseudo_id", "bucket").orderBy("event_timestamp")
    prev = F.lag("event_timestamp").over(local)
    flagged = rows.withColumn(
        "_split", F.when(prev.isNotNull() & (F.col("event_timestamp") - prev > gap_micros), 1).otherwise(0)
    )
    # Rows with equal timestamps are tied; ordering the split first among
    # them gives every tied row the same running count.
    running = Window.partitionBy("user_pseudo_id", "bucket").orderBy("event_timestamp", F.desc("_split"))
    flagged = flagged.withColumn(
        "_local", F.sum("_split").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    # the bucket summary and the final join both read the flagged rows: keep
    # them (narrow columns) in the shared folder instead of scanning twice
    from tagtrail.session import shared_dir

    shared_dir(events.sparkSession)
    flagged = flagged.checkpoint()
    summary = flagged.groupBy("user_pseudo_id", "bucket").agg(
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        F.sum("_split").alias("_splits"),
    )
    by_user = Window.partitionBy("user_pseudo_id").orderBy("bucket")
    prev_last = F.lag("_last").over(by_user)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap_micros), 1).otherwise(0)
    ).withColumn("_starts", F.col("_opens") + F.col("_splits"))
    summary = summary.withColumn(
        "_before",
        F.sum("_starts").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        - F.col("_starts"),
    ).select("user_pseudo_id", "bucket", "_before", "_opens")
    indexed = flagged.join(summary, ["user_pseudo_id", "bucket"]).withColumn(
        "gap_index", (F.col("_before") + F.col("_opens") + F.col("_local") - 1).cast("int")
    )
    return indexed.groupBy("user_pseudo_id", "gap_index").agg(
        micros_to_timestamp(F.min("event_timestamp")).alias("start_ts"),
        micros_to_timestamp(F.max("event_timestamp")).alias("end_ts"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("sid").alias("session_ids"),
    )


def page_transitions(events: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Counts of consecutive page-path pairs within sessions."""
    session = ["user_pseudo_id", "ga_session_id"]
    views = (
        events.where((F.col("event_name") == "page_view") & F.col("user_pseudo_id").isNotNull())
        .select(
            "user_pseudo_id",
            param_int("ga_session_id").alias("ga_session_id"),
            "event_timestamp",
            param_string("page_location").alias("loc"),
        )
        .where(F.col("ga_session_id").isNotNull() & F.col("loc").isNotNull())
        .withColumn("bucket", F.floor(F.col("event_timestamp") / F.lit(bucket_micros)))
    )
    keys = session + ["bucket"]
    # One shuffle: co-locate each session bucket, then drop repeated views and
    # order inside it without moving rows again.
    from tagtrail.session import shared_dir

    shared_dir(events.sparkSession)
    # the within-bucket pairs and the bucket ends both read the views: keep
    # them once (checkpointing keeps their partitioning)
    views = views.repartition(*keys).dropDuplicates(keys + ["event_timestamp", "loc"]).checkpoint()
    local = Window.partitionBy(*keys).orderBy("event_timestamp", "loc")
    inner = (
        views.withColumn("_next", F.lead("loc").over(local))
        .where(F.col("_next").isNotNull())
        .select(*session, F.col("loc").alias("a"), F.col("_next").alias("b"))
    )
    ends = views.groupBy(*keys).agg(
        F.min(F.struct("event_timestamp", "loc")).alias("_first"),
        F.max(F.struct("event_timestamp", "loc")).alias("_last"),
    )
    nxt = F.lead("_first").over(Window.partitionBy(*session).orderBy("bucket"))
    across = (
        ends.withColumn("_nfirst", nxt)
        .where(F.col("_nfirst").isNotNull())
        .select(*session, F.col("_last.loc").alias("a"), F.col("_nfirst.loc").alias("b"))
    )
    pairs = inner.unionByName(across)
    return pairs.groupBy(page_path(F.col("a")).alias("from_path"), page_path(F.col("b")).alias("to_path")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct(*session).alias("sessions"),
    )


def session_id_collisions(events: DataFrame) -> DataFrame:
    """Session ids used by two or more browsers."""
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", param_int("ga_session_id").alias("ga_session_id")
    ).where(F.col("ga_session_id").isNotNull())
    return (
        rows.groupBy("ga_session_id")
        .agg(F.countDistinct("user_pseudo_id").alias("users"), F.count(F.lit(1)).alias("events"))
        .where(F.col("users") >= 2)
    )


# ---------------------------------------------------------------------------
# Identity graph
# ---------------------------------------------------------------------------


def identity_stitching(events: DataFrame) -> DataFrame:
    """One person key per browser id, linking browsers through shared customer ids.

    Browser nodes are tagged ``b`` and customer nodes ``c``; since ``b``
    sorts first, a component's smallest node is always its smallest browser
    id, which is the person key.
    """
    rows = events.select("user_pseudo_id", "user_id")
    browsers = rows.where(F.col("user_pseudo_id").isNotNull()).select(
        F.concat(F.lit("b"), "user_pseudo_id").alias("node")
    ).distinct()
    edges = (
        rows.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull())
        .select(F.concat(F.lit("b"), "user_pseudo_id").alias("src"), F.concat(F.lit("c"), "user_id").alias("dst"))
        .distinct()
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(
        F.count_if(F.col("node").startswith("b")).alias("browser_ids"),
        F.count_if(F.col("node").startswith("c")).alias("customer_ids"),
    )
    linked = labels.join(sizes, "label")
    out = browsers.join(linked, "node", "left").select(
        F.expr("substring(node, 2)").alias("user_pseudo_id"),
        F.expr("substring(coalesce(label, node), 2)").alias("person_key"),
        F.coalesce(F.col("browser_ids"), F.lit(1)).cast("long").alias("browser_ids"),
        F.coalesce(F.col("customer_ids"), F.lit(0)).cast("long").alias("customer_ids"),
    )
    return out


def _sequences_sql() -> dict[str, str]:
    from tagtrail.functions.duck import dint, dpath, dstring, dts

    return {
        "gap_sessions": f"""
WITH r AS (SELECT user_pseudo_id, event_timestamp, {dint('ga_session_id')} AS sid FROM export_events
  WHERE user_pseudo_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL OR event_timestamp - lag(event_timestamp) OVER w > {GAP_MICROS}
  THEN 1 ELSE 0 END AS s FROM r WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)),
g AS (SELECT *, CAST(sum(s) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, s DESC
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS INTEGER) AS gap_index FROM f)
SELECT user_pseudo_id, gap_index, {dts('min(event_timestamp)')} AS start_ts, {dts('max(event_timestamp)')} AS end_ts,
  count(*) AS events, count(DISTINCT sid) AS session_ids FROM g GROUP BY 1, 2""",
        "page_transitions": f"""
WITH v AS (SELECT DISTINCT user_pseudo_id, {dint('ga_session_id')} AS sid, event_timestamp, {dstring('page_location')} AS loc
  FROM export_events WHERE event_name = 'page_view' AND user_pseudo_id IS NOT NULL),
p AS (SELECT user_pseudo_id, sid, loc AS a,
  lead(loc) OVER (PARTITION BY user_pseudo_id, sid ORDER BY event_timestamp, loc) AS b
  FROM v WHERE sid IS NOT NULL AND loc IS NOT NULL)
SELECT {dpath('a')} AS from_path, {dpath('b')} AS to_path, count(*) AS transitions,
  count(DISTINCT (user_pseudo_id, sid)) AS sessions
FROM p WHERE b IS NOT NULL GROUP BY 1, 2""",
        "session_id_collisions": f"""
SELECT {dint('ga_session_id')} AS ga_session_id, count(DISTINCT user_pseudo_id) AS users, count(*) AS events
FROM export_events WHERE user_pseudo_id IS NOT NULL AND {dint('ga_session_id')} IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_pseudo_id) >= 2""",
    }


# What each sequence job returns, restated in DuckDB SQL.
SQL = _sequences_sql()
