"""Erasing customers who ask to be forgotten.

A customer is known by a customer id, but most of what was recorded about them
carries only the id of their browser. Export rows that hold both ids tell which
browsers are theirs. A browser that another customer used as well is kept, as
its rows may be about either of them; only rows that name the customer go.

The export is rewritten last. Until then it still tells whose browsers they
are, so an erasure that was stopped halfway is completed by running it again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.plans import tables

RECEIPT = "table_name string, part string, rows_before long, rows_erased long"


def browsers_of(events: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Browsers (``user_pseudo_id``) that ``events`` joins to one of ``user_ids`` and to no other customer."""
    both = events.where(F.col("user_pseudo_id").isNotNull() & F.col("user_id").isNotNull()).select("user_pseudo_id", "user_id").distinct()
    asked = user_ids.select("user_id", F.lit(True).alias("asked"))
    owners = both.join(asked, "user_id", "left").groupBy("user_pseudo_id")
    return owners.agg(F.every(F.coalesce("asked", F.lit(False))).alias("all_asked")).where("all_asked").select("user_pseudo_id")


def _partition_column(spark: SparkSession, name: str) -> str:
    return next(c.name for c in spark.catalog.listColumns(name) if c.isPartition)


def _rewrite(spark: SparkSession, name: str, erased: Iterable[DataFrame]) -> list[tuple[str, str, int, int]]:
    """Keep only rows of table ``name`` that match none of the keys in ``erased``; returns its lines of the receipt."""
    part = _partition_column(spark, name)

    def kept(rows: DataFrame) -> DataFrame:
        for keys in erased:
            rows = rows.join(keys, keys.columns, "left_anti")
        return rows

    stored = spark.table(name)
    before = stored.groupBy(part).agg(F.count(F.lit(1)).alias("before"))
    after = kept(stored).groupBy(F.col(part).alias("_part")).agg(F.count(F.lit(1)).alias("after"))
    counts = before.join(after, before[part].eqNullSafe(after["_part"]), "left")
    # One row for each partition of the table.
    counts = [(None if r[0] is None else str(r[0]), r[1], r[1] - (r[2] or 0)) for r in counts.select(part, "before", "after").collect()]
    touched = [p for p, _, gone in counts if gone]
    if touched:
        tables.replace_partitions(spark, name, kept(stored.where(tables.on_partitions(part, touched))), part, touched, in_place=True)
    return [(name.rsplit(".", 1)[-1], *line) for line in counts]


def erase_visitors(spark: SparkSession, export: str, telemetry: Iterable[str], user_ids: DataFrame) -> DataFrame:
    """Erase the customers in ``user_ids`` (column ``user_id``) from the catalog table ``export`` and the ``telemetry`` tables.

    All tables have a ``user_pseudo_id`` and one partition column. Erased are
    all rows of the customers' own browsers, and every other export row with
    one of their ids. Ids are compared exactly; NULL is nobody's id. Other rows
    stay as they are, repeats included, and partitions without an erased row
    aren't rewritten. Replaced files are deleted and no copy of them is kept.

    Returns a receipt that names nobody: ``rows_before`` and ``rows_erased``
    of each partition (``part``) of each table. Run again, nothing is left to
    erase.
    """
    telemetry = list(telemetry)
    for name in [*telemetry, export]:
        tables.replay_staged(spark, name, _partition_column(spark, name))
    # Cached and not checkpointed, as files with the ids of forgotten people would stay behind.
    user_ids = user_ids.select("user_id").dropna().distinct().persist()
    browsers = browsers_of(spark.table(export), user_ids).persist()
    theirs = tables.for_lookup(browsers)
    lines = [line for name in telemetry for line in _rewrite(spark, name, [theirs])]
    lines += _rewrite(spark, export, [theirs, tables.for_lookup(user_ids)])
    browsers.unpersist()
    user_ids.unpersist()
    return spark.createDataFrame(lines, RECEIPT)
