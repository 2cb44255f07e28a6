"""Mixing sources to target weights by balanced sampling.

Every document has an expected number of copies: its source's target over its
source's size. The whole part is certain. The cube method decides the rest: it
moves the fractional parts of a few documents at a time along a direction that
changes neither the expected words nor the expected documents, until one of
them is 0 or 1. That leaves a handful of undecided documents in each cell of a
source; those of many cells meet in the next round, and so on until one small
landing problem is left for each source, which is solved outright.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import shared_dir

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)

#: Words of the mix for each word of the corpus, and the most copies of a document.
SHARE, MOST_COPIES = 1.5, 2

#: Documents of a source, in expectation, whose fates are decided together.
CELL_DOCUMENTS = 4_096

#: Documents of a source left for the landing, which tries every choice among them.
LANDING_DOCUMENTS = 12

#: Nearer than this to 0 or 1 counts as decided.
_NEAR = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to ``source, source_size, documents``, one row for each source.

    Sources share ``SHARE`` of all words by weight, but none gets more than
    ``MOST_COPIES`` times its size; what it can't take goes to the others by
    weight. That is one common level, times weight, cut off at each source's
    limit. Sources reach their limits in the order of limit over weight, so
    running totals in that order give the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    # The list of sources is short: this orders names, not documents.
    sizes = sizes.withColumn("weight", F.get(weights, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(WEIGHTS)))))
    sizes = sizes.withColumn("limit", F.col("source_size") * float(MOST_COPIES))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * SHARE
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    sizes = sizes.withColumn("_level", left / open_weight)
    level = F.min(F.when(F.col("_level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "_level")))
    sizes = sizes.withColumn("_level", level.over(everything)["_level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("_level") * F.col("weight"), F.col("limit")))
    return sizes.withColumn("target", target).drop("weight", "limit", "_level")


def _flight(chances: np.ndarray, sizes: np.ndarray, leave: int = 2) -> np.ndarray:
    """Move ``chances`` until at most ``leave`` are strictly between 0 and 1, keeping their sum and their sum of words."""
    chances = chances.copy()
    scale = max(float(sizes.max(initial=0)), 1.0)
    undecided = np.flatnonzero((chances > _NEAR) & (chances < 1 - _NEAR)).tolist()
    waiting, left = iter(undecided), len(undecided)
    held: list[int] = []
    while True:
        while len(held) < 3 and (i := next(waiting, None)) is not None:
            held.append(i)
        if len(held) < 3 or left <= leave:
            return chances
        # The direction that is orthogonal to (1, 1, 1) and to the sizes.
        a, b, c = (sizes[i] / scale for i in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        step = min((1 - chances[i]) / w if w > 0 else -chances[i] / w for i, w in zip(held, way, strict=True) if w)
        for i, w in zip(held, way, strict=True):
            chances[i] += step * w
        kept = [i for i in held if _NEAR < chances[i] < 1 - _NEAR]
        left -= len(held) - len(kept)
        held = kept


def _landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last few documents so that the words taken are nearest to those expected, then the documents."""
    chances = chances.copy()
    left = np.flatnonzero((chances > _NEAR) & (chances < 1 - _NEAR))
    options = (np.arange(2 ** len(left))[:, None] >> np.arange(len(left))) & 1
    off = options - chances[left]
    chances[left] = options[np.lexsort((np.abs(off.sum(axis=1)), np.abs(off @ sizes[left])))[0]]
    return chances


def _decide(last: bool):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("order", "ascending"), ("row", "ascending")])
        sizes = cell["size"].to_numpy().astype(float)
        chances = _flight(cell["chance"].to_numpy(), sizes, LANDING_DOCUMENTS if last else 2)
        chances = np.round(_landing(chances, sizes) if last else chances, 12)
        chances = np.where(chances <= _NEAR, 0.0, np.where(chances >= 1 - _NEAR, 1.0, chances))
        return cell.set_column(cell.schema.get_field_index("chance"), "chance", pa.array(chances))

    return run


def mix(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source") -> DataFrame:
    """How often the mix takes each document: key, ``source``, ``size``, ``source_size``, ``target``, ``copies``.

    ``size`` is the column that counts a document's words. Whole documents are
    taken, at most ``MOST_COPIES`` times, and a source's words come as near to
    its target as its last dozen undecided documents allow. Reruns agree, as all
    choices follow from keys and sizes. Documents without words are taken or
    left like others; a null source is a source. Rows with equal keys are
    decided one by one.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.cast("long").alias("size")).checkpoint()
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(sizes).checkpoint()
    most = targets.agg(F.max("documents")).first()[0] or 0

    rows = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.least(F.floor(expected + _NEAR), F.lit(MOST_COPIES)).cast("int")
    rows = rows.select(
        "*",
        certain.alias("certain"),
        F.greatest(expected - certain, F.lit(0.0)).alias("chance"),
        F.xxhash64("key", "size").alias("order"),
        F.monotonically_increasing_id().alias("row"),
    )
    cells = F.greatest(F.ceil(F.col("documents") / CELL_DOCUMENTS), F.lit(1)).cast("int")
    rows = rows.withColumn("cell", F.pmod(F.col("order"), cells).cast("int"))
    # Cells of one source join as soon as their undecided documents fit together.
    count, decided = -(-most // CELL_DOCUMENTS), None
    while True:
        last = count <= 1
        done = rows.groupBy("source", "cell").applyInArrow(_decide(last), rows.schema).checkpoint()
        sure = (F.col("chance") == 0) | (F.col("chance") == 1)
        settled = done if last else done.where(sure)
        decided = settled if decided is None else decided.unionByName(settled)
        if last:
            break
        joined = CELL_DOCUMENTS // 2
        rows = done.where(~sure).withColumn("cell", (F.col("cell") / joined).cast("int"))
        count = -(-count // joined)
    copies = (F.col("certain") + F.col("chance")).cast("int")
    return decided.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, size: Column, key: str = "doc_id", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Rows with equal keys are taken as often as the one taken most."""
    copies = mix(docs, size, key, source).groupBy(F.col(key).alias("key")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"))
    taken = rows.join(copies.where(F.col("copies") > 0), F.col("doc")[key].eqNullSafe(F.col("key")))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
