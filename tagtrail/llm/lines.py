"""Line deduplication: lines found in several documents stay in one of them.

Most lines occur once, so they should never be shuffled. A first pass over the
texts fills two Bloom filters, one with the lines seen once and one with those
seen twice or more. Only lines that the second filter knows are then grouped,
which confirms exactly how many documents hold them and which one keeps them.
The filters' size is bounded; beyond it they let more lines through to the
exact step, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.session import shared_dir

#: Shorter lines are never dropped.
MIN_CHARS = 20

#: Documents that must hold a line before it is dropped anywhere.
MIN_DOCUMENTS = 3

#: Bits of each filter for a line, and at most: 64 MB.
BITS_PER_LINE, MOST_BITS = 16, 1 << 29

#: Bits set for each line.
PROBES = 3

#: Lines that one task adds to its filters, on average. More data means more tasks, not longer ones.
LINES_IN_TASK = 2_000_000

#: Bytes of a filter that travel in one row.
CHUNK = 1 << 20


def line_keys(text: bytes) -> list[bytes | None]:
    """What each line of a text is compared by; None for lines that are too short.

    White space around a line and the case of A to Z don't count. Keys are
    128-bit digests.
    """
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        # A code point has at most four bytes.
        long = len(line) >= MIN_CHARS and (len(line) >= 4 * MIN_CHARS or len(line.decode()) >= MIN_CHARS)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _held(text: pa.Scalar) -> set[bytes]:
    """Keys of a document, each once."""
    return set(line_keys(text.as_py() or b"")) - {None}


def _bits_of(keys: list[bytes], bits: int) -> np.ndarray:
    """A row of filter positions for each key."""
    halves = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    return (halves[:, :1] + halves[:, 1:] * np.arange(PROBES, dtype=np.uint64)) & np.uint64(bits - 1)


def _knows(filter_: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((filter_[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)


def _add(filter_: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filter_, at.ravel() >> 3, np.uint8(1) << (at.ravel() & 7).astype(np.uint8))


def _fill(bits: int):
    """Both filters of a task's documents, in chunks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = sorted(k for text in batch.column(0) for k in _held(text))
            if keys:
                at = _bits_of(keys, bits)
                again = np.array([a == b for a, b in zip(keys, [None, *keys])])
                _add(twice, at[_knows(once, at) | again])
                _add(once, at)
        for i in range(0, len(once), CHUNK):
            if once[i : i + CHUNK].any():
                chunks = [once[i : i + CHUNK].tobytes()], [twice[i : i + CHUNK].tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([i // CHUNK], pa.int32()), *map(pa.array, chunks)], ["chunk", "once", "twice"])

    return run


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One second filter from those of all tasks; a line seen once by two tasks was seen twice.

    Chunks come in order, so only one of each filter is held.
    """
    chunk, once, twice = None, np.zeros(0, np.uint8), np.zeros(0, np.uint8)

    def merged() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([twice.tobytes()])], ["chunk", "twice"])

    for batch in batches:
        for row in range(batch.num_rows):
            own, *filters = (c[row].as_py() for c in batch.columns)
            more_once, more_twice = (np.frombuffer(f, np.uint8) for f in filters)
            if own != chunk:
                if chunk is not None:
                    yield merged()
                chunk, once, twice = own, more_once, more_twice
            else:
                twice = twice | more_twice | (once & more_once)
                once = once | more_once
    if chunk is not None:
        yield merged()


def _suspects(filter_, bits: int):
    """Key and document of every line that the second filter knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_held(text) for text in batch.column(1)]
            keys = [k for own in held for k in own]
            if keys:
                known = pa.array(_knows(filter_.value, _bits_of(keys, bits)))
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(held)), list(map(len, held)))))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], ["line", "id"]).filter(known)

    return run


def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines whose keys are listed, with the number of lines before and dropped."""
    out = []
    for text, keys in zip(texts, dropped, strict=True):
        text, keys = text.as_py() or b"", set(keys.as_py() or ())
        lines = text.split(b"\n")
        kept = [x for x, k in zip(lines, line_keys(text), strict=True) if k not in keys] if keys else lines
        out.append({"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])
    return pa.array(out, kind)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lines``: the keys of the lines that each document loses. Documents that lose none aren't listed.

    A line found in ``MIN_DOCUMENTS`` documents or more stays only in the one with the largest id.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    raw = F.col(text).cast("binary").alias("text")
    n_lines = docs.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1)).first()[0] or 1
    bits = min(MOST_BITS, 1 << max(23, (BITS_PER_LINE * n_lines - 1).bit_length()))
    # Fewer, longer tasks make fewer filters to merge.
    texts = docs.select(raw).coalesce(max(2 * spark.sparkContext.defaultParallelism, n_lines // LINES_IN_TASK))
    filters = texts.mapInArrow(_fill(bits), "chunk int, once binary, twice binary")
    merged = filters.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merge, "chunk int, twice binary")
    twice = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        twice[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.twice, np.uint8)

    id_type = docs.schema[key].dataType.simpleString()
    filter_ = spark.sparkContext.broadcast(twice)
    suspects = docs.select(F.col(key), raw).mapInArrow(_suspects(filter_, bits), f"line binary, id {id_type}").checkpoint()
    counted = suspects.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper"))
    # Stored first, so that the join may deal the documents of one line out to several tasks.
    repeated = counted.where(F.col("n") >= MIN_DOCUMENTS).checkpoint()
    lost = suspects.join(repeated, "line").where(~F.col("id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    The other lines stay, joined by line feeds; columns of these names are
    replaced. A null text counts as one empty line. Rows without a key, or
    with equal keys, are documents too; those without a key never keep a
    line that one with a key holds, and they all lose it together.
    """
    lost = repeated_lines(docs, key, text)
    both = docs.select(F.struct("*").alias("doc")).join(lost, F.col("doc")[key].eqNullSafe(F.col("id")), "left")
    cut = F.arrow_udf(_without, "struct<text:string,n_lines:long,n_dropped:long>")
    both = both.select("doc", cut(F.col("doc")[text].cast("binary"), F.col("lines")).alias("cut"))
    made = {text: "text", "n_lines": "n_lines", "n_dropped": "n_dropped"}
    columns = [*docs.columns, *(c for c in made if c not in docs.columns)]
    return both.select(*(F.col("cut")[made[c]].alias(c) if c in made else F.col("doc")[c].alias(c) for c in columns))
