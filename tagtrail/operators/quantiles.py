"""Exact nearest-rank quantiles per group without gathering a whole group in one task.

``percentile_disc`` keeps every distinct value of a group in one buffer in
one task, which a heavy group (the home page's LCP, say) cannot afford. Here
equal values are counted first. The counts are then put in order of group and
value over all tasks, so a heavy group spans many of them. Each task's total
tells which task holds a group's rank, and only that task's counts are summed
up one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import shared_dir


def exact_quantile(
    df: DataFrame,
    group: list[str],
    value: str,
    p: float,
    name: str,
    extra: dict | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``group`` columns, ``n`` (rows with a non-NULL value) and the nearest-rank ``p`` quantile as ``name``.

    NULL group values form their own groups: the group is carried as one
    struct key, and struct keys with NULL fields match each other in joins.
    ``extra`` adds named aggregates per group over the same rows, which may
    use the ``keep`` columns. The narrow input rows are checkpointed to the
    shared folder once, so the export isn't scanned for each aggregate.
    """
    shared_dir(df.sparkSession)
    rows = df.select(F.struct(*group).alias("_g"), F.col(value).alias("_v"), *keep).where(F.col("_v").isNotNull())
    rows = rows.checkpoint()
    groups = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("n"), *[e.alias(k) for k, e in (extra or {}).items()])

    counts = rows.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.repartitionByRange("_g", "_v").withColumn("_task", F.spark_partition_id()).checkpoint()
    # One row for each task that holds part of a group.
    tasks = counts.groupBy("_g", "_task").agg(F.sum("_c").alias("_sum"))
    before = F.sum("_sum").over(Window.partitionBy("_g").orderBy("_task")) - F.col("_sum")
    rank = F.ceil(F.lit(p) * F.col("n")).cast("long")
    held = (F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_sum"))
    tasks = tasks.withColumn("_before", before).join(groups.withColumn("_k", F.greatest(rank, F.lit(1))), "_g").where(held)

    reached = F.sum("_c").over(Window.partitionBy("_g").orderBy("_v")) + F.col("_before")
    found = counts.join(tasks, ["_g", "_task"]).withColumn("_reached", reached)
    found = found.where((F.col("_reached") >= F.col("_k")) & (F.col("_reached") - F.col("_c") < F.col("_k")))
    return found.select(*[F.col(f"_g.{c}").alias(c) for c in group], "n", F.col("_v").alias(name), *(extra or {}).keys())


def nearest_rank_position(n: int, p: float) -> int:
    """1-based position of the nearest-rank ``p`` quantile among ``n`` sorted values."""
    return max(1, math.ceil(p * n))
