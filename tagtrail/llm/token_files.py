"""Token files: documents as bit-packed token ids, in key order.

A dataset holds one row for each block of consecutive documents. Its payload
stores every id in the fewest bits that the vocabulary needs; the offsets
beside it say where each document's ids begin, so one document, or any span of
one, is read without unpacking the rest. Blocks are ordinary Parquet rows:
writing is atomic, works on any file system and survives lost executors.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtrail.llm.bpe import printable_bytes

#: A block is closed once it holds so many ids. A longer document has a block of its own.
BLOCK_IDS = 1 << 18

#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000

BLOCKS = pa.schema(
    [
        ("part", pa.int32()),
        ("part_start", pa.int64()),
        ("bits", pa.int32()),
        ("keys", pa.list_(pa.int64())),
        ("offsets", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids one after the other, ``bits`` bits each, most significant first."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(payload: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids at positions ``start`` to ``end`` (exclusive), reading only their bytes."""
    first = start * bits // 8
    held = np.frombuffer(payload, np.uint8)[first : -(-end * bits // 8)]
    own = np.unpackbits(held)[start * bits - first * 8 :][: (end - start) * bits].reshape(-1, bits)
    return np.packbits(np.pad(own, ((0, 0), (32 - bits, 0))), axis=1).view(">u4").ravel().astype(np.uint32)


class WordEncoder:
    """The tokenizers library for definitions that lower-case text, cut it into words and drop white space.

    Most words of a corpus come again and again, so each distinct word goes
    through the library's model once. Texts of ordinary Latin or Cyrillic
    characters are cut by the definition's own pattern; any other text, and
    one that holds an added token, takes the library's whole way.
    """

    #: Characters that no normalisation changes, whatever stands beside them, except by case.
    ORDINARY = regex.compile(r"[\x00-\u024F\u0400-\u045F\u2010-\u2027\u20AC]*+")

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        spec = json.loads(definition)
        split, to_bytes = spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"] or to_bytes["use_regex"]:
            raise ValueError("the tokenizer doesn't work word by word")
        pattern = split["pattern"]["Regex"]
        self._cut = regex.compile(pattern)
        # The same for lower-case ASCII, where the standard library is twice as fast.
        for kind, characters in ((r"\p{L}", "a-z"), (r"\p{N}", "0-9"), (r"\s", r" \t-\r")):
            pattern = pattern.replace(kind, characters)
        self._cut_ascii = re.compile(pattern)
        self._added = [t["content"] for t in spec["added_tokens"]]
        self._characters = {b: c for c, b in printable_bytes().items()}
        self._words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self._characters)
        ids = np.array([t.id for t in self._model.tokenize(written)], "<i4").tobytes()
        if len(word) <= 64:
            self._words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        ascii_ = text.isascii()
        if not (ascii_ or self.ORDINARY.fullmatch(text)) or any(t in text for t in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        words = (self._cut_ascii if ascii_ else self._cut).findall(text.lower())
        ids = list(map(self._words.get, words))
        if None in ids:
            ids = [self._word(w) if i is None else i for i, w in zip(ids, words, strict=True)]
        return b"".join(ids)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def encode_words(spark: SparkSession, text: str | Column, definition: str, end_id: int | None = None) -> Column:
    """Token ids (array of int) of whole texts by ``WordEncoder``, each followed by ``end_id``. Null texts count as empty."""
    shared = spark.sparkContext.broadcast(definition)
    end = b"" if end_id is None else np.int32(end_id).tobytes()

    def ids_of(texts: pa.Array) -> pa.Array:
        encoder = _encoder(shared.value)
        rows = [encoder.encode(t.as_py() or "") + end for t in texts]
        offsets = np.cumsum([0, *(len(r) // 4 for r in rows)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))

    return F.arrow_udf(ids_of, "array<int>")(text)


def _blocks(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        rows: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, rows)])
            values = [[part], [written], [bits], [keys], [offsets], [pack(np.concatenate(rows), bits)]]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, BLOCKS.types, strict=True)], schema=BLOCKS)

        for batch in batches:
            for key, ids in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(key.as_py())
                rows.append(ids.values.to_numpy().astype(np.uint32))
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    written, held, keys, rows = written + held, 0, [], []
        if rows:
            yield block()

    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write the ids to ``path`` in ascending key order.

    Null keys come first; rows with equal keys are ordered by text. The rows
    are put in order before they are encoded, so that sampling the keys for
    the ranges doesn't encode anything.
    """
    size = max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True), end_id + 1)
    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    ids = ordered.select("key", encode_words(docs.sparkSession, "text", definition, end_id).alias("ids"))
    schema = "part int, part_start long, bits int, keys array<long>, offsets array<long>, payload binary"
    ids.mapInArrow(_blocks(max(1, (size - 1).bit_length())), schema).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            offsets = np.array(row["offsets"])
            ids = unpack(row["payload"], row["bits"], 0, int(offsets[-1]))
            yield pa.RecordBatch.from_pydict(
                {
                    "key": pa.array(row["keys"], pa.int64()),
                    "start": pa.array(offsets[:-1] + row["part_start"] + row["before"], pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))),
                }
            )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: its key, ``start`` (ids of all documents before it) and ``ids``."""
    blocks = spark.read.parquet(path)
    parts = blocks.groupBy("part").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    # One short row for each written file, a few megabytes at any size of the corpus.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    docs = blocks.join(F.broadcast(parts), "part").mapInArrow(_documents, "key long, start long, ids array<int>")
    return docs.withColumnRenamed("key", key)
