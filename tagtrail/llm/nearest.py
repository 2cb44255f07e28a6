"""Exact top-k search by inner product over integer vectors.

Queries come in blocks of bounded size. Each block is sent to all tasks, which
multiply it with their own rows tile by tile and keep only the best few per
query; the short lists are then merged in a tree. Rows are never paired up as
table rows, and no task or driver holds more than one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.session import fresh_path

#: Queries handled by one pass over the candidates, in expectation.
BLOCK_QUERIES = 16_384

#: Queries and candidates in one matrix product: 32 MB of scores.
TILE_QUERIES, TILE_ROWS = 1_024, 4_096

#: Short lists merged by one row of the merge tree.
MERGED_AT_ONCE = 64

_LISTS = "query_id long, part int, best array<struct<loss:long,vec_id:long>>"
_LONG = np.iinfo(np.int64)


def quantized(vector: str | Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold a null, NaN or infinity."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def _matrices(ids: np.ndarray, vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order with their vectors as rows, for each vector length."""
    lengths = vectors.value_lengths().to_numpy()
    values, ends = vectors.flatten().to_numpy(), np.cumsum(lengths)
    for n in np.unique(lengths):
        own = np.flatnonzero(lengths == n)
        own = own[np.argsort(ids[own], kind="stable")]
        yield ids[own], values[(ends[own] - n)[:, None] + np.arange(n)]


def _best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Position in the tile and score of each query's ``k`` best rows; ties go to the earlier row.

    Scores are whole numbers, so score and position fit into one sortable
    number: a double while that is exact, else a Python integer.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * queries.shape[1]
    if largest * TILE_ROWS * 2 < 2**53:
        scores = queries @ rows.T
        worst = -np.inf
    else:
        whole = np.frompyfunc(int, 1, 1)
        scores = whole(queries).astype(object) @ whole(rows).astype(object).T
        worst = -(10**100)
    order = scores * TILE_ROWS - np.arange(len(ids))
    order[query_ids[:, None] == ids] = worst
    k = min(k, len(ids))
    if order.dtype == object:
        top = np.argsort(-order, axis=1, kind="stable")[:, :k]
    else:
        top = np.argpartition(-order, k - 1, axis=1)[:, :k]
    return top, np.take_along_axis(scores, top, 1), np.take_along_axis(order, top, 1) > worst


def _search(block, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = {m.shape[1]: (ids, m) for ids, m in block.value}
        best = {n: [[] for _ in ids] for n, (ids, _) in queries.items()}
        part = None
        for batch in batches:
            part = batch.column(2)[0].as_py() if len(batch) else part
            for ids, rows in _matrices(batch.column(0).to_numpy(), batch.column(1)):
                query_ids, vectors = queries.get(rows.shape[1], (ids[:0], rows[:0]))
                for c in range(0, len(ids), TILE_ROWS):
                    tile, tile_ids = rows[c : c + TILE_ROWS], ids[c : c + TILE_ROWS]
                    for q in range(0, len(query_ids), TILE_QUERIES):
                        own = slice(q, q + TILE_QUERIES)
                        top, scores, valid = _best_of_tile(vectors[own], query_ids[own], tile, tile_ids, k)
                        for i in range(len(top)):
                            found = zip(scores[i][valid[i]], tile_ids[top[i][valid[i]]], strict=True)
                            kept = best[rows.shape[1]][q + i]
                            kept += [(min(max(-int(s), _LONG.min + 1), _LONG.max), int(v)) for s, v in found]
                            kept.sort()
                            del kept[k:]
        out = [(int(q), part, b) for n, (ids, _) in queries.items() for q, b in zip(ids, best[n], strict=True) if b]
        for i in range(0, len(out), 4096):
            query_ids, parts, lists = zip(*out[i : i + 4096], strict=True)
            pairs = pa.struct([("loss", pa.int64()), ("vec_id", pa.int64())])
            lists = [[{"loss": s, "vec_id": v} for s, v in b] for b in lists]
            yield pa.RecordBatch.from_arrays(
                [pa.array(query_ids, pa.int64()), pa.array(parts, pa.int32()), pa.array(lists, pa.list_(pairs))],
                ["query_id", "part", "best"],
            )

    return run


def _merged(lists: DataFrame, k: int, parts: int) -> DataFrame:
    """Merge the tasks' short lists, at most ``MERGED_AT_ONCE`` of them in a row, until one per query is left."""
    while True:
        lists = (
            lists.withColumn("part", (F.col("part") / MERGED_AT_ONCE).cast("int"))
            .groupBy("query_id", "part")
            .agg(F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
        )
        parts = -(-parts // MERGED_AT_ONCE)
        if parts <= 1:
            return lists


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` candidates with the largest inner product.

    Both tables have ``vec_id`` and ``vector`` (array of whole-numbered
    doubles). A row is never its own match; equal scores go to the smaller id.
    Rows without an id or a vector take no part, and only vectors of equal
    length are compared. Scores beyond a long stay at its limit. A query with
    fewer candidates than ``k`` has fewer rows.
    """
    spark = queries.sparkSession
    present = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    columns = [F.col("vec_id").cast("long").alias("vec_id"), "vector"]
    queries = queries.where(present).select(*columns)
    candidates = candidates.where(present).select(*columns, F.spark_partition_id().alias("part"))
    n_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    path = fresh_path(spark, "top-k")
    for b in range(n_blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == b).toArrow().combine_chunks()
        vectors = own["vector"].combine_chunks() if len(own) else pa.array([], pa.list_(pa.float64()))
        block = spark.sparkContext.broadcast(list(_matrices(own["vec_id"].to_numpy(), vectors)))
        lists = candidates.mapInArrow(_search(block, k), _LISTS)
        best = _merged(lists, k, candidates.rdd.getNumPartitions())
        ranked = best.select("query_id", F.posexplode("best").alias("at", "hit"))
        ranked.select(
            "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.loss")).alias("score")
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)
