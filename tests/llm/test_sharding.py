"""Shards against a brute-force search for the smallest capacity."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtrail.llm import sharding


def _needed(sizes, capacity):
    shards, fill = 1, 0
    for s in sizes:
        shards, fill = (shards, fill + s) if fill + s <= capacity else (shards + 1, s)
    return shards


@pytest.mark.parametrize("sizes", [[9, 7, 5, 5, 4, 4, 3, 3, 2, 2, 1, 1], [10**12] + [5] * 30, [3], [], [5] * 21, [8, 8, 8, 7, 7, 1, 1, 1], [100, 90, 3, 3, 3, 3, 2, 2]])
def test_smallest_capacity(spark, sizes):
    shards = 4
    row = spark.createDataFrame([(sizes,)], "s array<long>").select(sharding.minimax_cuts(F.col("s"), shards)).first()
    alone, rest = 0, sum(sizes)
    while alone < min(shards - 1, len(sizes)) and sizes[alone] * (shards - alone) > rest:
        rest -= sizes[alone]
        alone += 1
    left = sizes[alone:]
    best = next(c for c in range(max(left, default=0), sum(left) + 1) if _needed(left, c) <= shards - alone)
    cuts = [0, *row[0], len(sizes)]
    runs = [sizes[a:b] for a, b in zip(cuts, cuts[1:])]
    assert sorted(map(sum, runs[alone:]))[-1] == best
    assert sum(runs, []) == sizes and len(runs) <= shards


def test_random_sizes_keep_to_the_smallest_capacity(spark):
    rng = random.Random(4)
    cases = [(i, sorted((rng.randrange(1, 40) for _ in range(rng.randrange(1, 40))), reverse=True)) for i in range(300)]
    table = spark.createDataFrame(cases, "i int, s array<long>")
    for row in table.select("s", sharding.minimax_cuts(F.col("s"), 5).alias("cuts")).collect():
        alone, rest = 0, sum(row.s)
        while alone < min(4, len(row.s)) and row.s[alone] * (5 - alone) > rest:
            rest -= row.s[alone]
            alone += 1
        left = row.s[alone:]
        best = next(c for c in range(max(left, default=0), sum(left) + 1) if _needed(left, c) <= 5 - alone)
        cuts = [0, *row.cuts, len(row.s)]
        assert len(cuts) <= 6 and cuts == sorted(cuts)
        assert max([sum(row.s[a:b]) for a, b in zip(cuts, cuts[1:])][alone:], default=0) == best


@pytest.mark.parametrize("texts", [9, 20])
def test_few_equal_sizes_leave_no_shard_empty(spark, texts):
    docs = spark.createDataFrame([(i, f"text {i:03}") for i in range(texts)], "doc_id long, text string")
    counts = Counter(r.shard for r in sharding.shard_documents(docs, 8).collect())
    assert sorted(counts) == list(range(8))
    assert max(counts.values()) - min(counts.values()) <= 1


def test_documents(spark):
    rng = random.Random(1)
    texts = [None, "", "é" * 9] + ["copy " * 30] * 700 + ["".join(rng.choices("abc ", k=rng.randrange(200))) for _ in range(3000)]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(None, "x", 1, 2), (5, texts[5], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, size int").repartition(6)
    got = sharding.shard_documents(docs, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    by_text, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in got:
        text = ("x" if r.doc_id is None else texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by_text[text].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(slots) == list(range(8))
    others = sorted(sizes.values())[:-1]  # the copies alone exceed a fair share
    assert others[-1] - others[0] <= 0.02 * others[-1]


def test_no_documents(spark):
    assert sharding.shard_documents(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0
