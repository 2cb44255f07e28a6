"""Targets against repeated resharing, and the mix against its targets."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtrail.llm import mixing


def _targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), 1.5 * sum(sizes.values()), set(names)
    while left > 1e-9 and free:
        share = left / sum(weight[s] for s in free)
        for s in free:
            target[s] += share * weight[s]
        left = sum(max(0.0, target[s] - 2 * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full}
        free -= full
    return target


@pytest.mark.parametrize("cell", [4096, 64])
def test_mix(spark, monkeypatch, cell):
    monkeypatch.setattr(mixing, "CELL_DOCUMENTS", cell)
    rng = random.Random(8)
    rows = [(i, rng.choice(["hot"] * 9 + ["a", "b", "é", "Z", None]), int(rng.lognormvariate(4, 1.5)), "x") for i in range(6000)]
    rows += [(6000, "single", 50, "x"), (6001, "empty", 0, "x"), (None, "a", 7, None), (5, "b", 9, "x"), (5, "b", 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, target string")
    sizes, largest = defaultdict(int), defaultdict(int)
    for _, s, n, _ in rows:
        sizes[s] += n
        largest[s] = max(largest[s], n)
    got = mixing.mix(docs.repartition(7), F.col("n")).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), _targets(sizes)
    for r in got:
        assert 0 <= r.copies <= 2
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(target[r.source])
        taken[r.source] += r.copies * r.size
    for s in sizes:
        assert abs(taken[s] - target[s]) <= min(largest[s], 0.02 * target[s] + 60), s
    again = mixing.mix(docs.repartition(3), F.col("n")).collect()
    assert sorted((r.doc_id or -1, r.size, r.copies) for r in again) == sorted((r.doc_id or -1, r.size, r.copies) for r in got)


def test_flight_keeps_totals():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 500):
        chances, sizes = rng.random(n), rng.integers(0, 1000, n).astype(float)
        moved = mixing._flight(chances, sizes)
        assert ((moved > 1e-9) & (moved < 1 - 1e-9)).sum() <= 2
        assert moved.sum() == pytest.approx(chances.sum()) and moved @ sizes == pytest.approx(chances @ sizes)


@pytest.mark.parametrize("last", [False, True])
def test_nearly_decided_is_decided(last):
    chances = [5e-10, 1 - 5e-10, 0.0, 1.0]
    cell = pa.table({"order": range(4), "row": range(4), "size": [10] * 4, "chance": chances})
    assert mixing._decide(last)(cell)["chance"].to_pylist() == [0, 1, 0, 1]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, n int")
    assert mixing.mix(docs, F.col("n")).count() == 0


def test_small_sources_come_within_two_percent_where_some_choice_does():
    rng = np.random.default_rng(7)
    for _ in range(60):
        sizes = rng.integers(50, 900, 10).astype(float)
        chance = rng.uniform(0.1, 0.9)
        goal = chance * sizes.sum()
        cell = pa.table({"order": range(10), "row": range(10), "size": sizes.astype(int), "chance": [chance] * 10})
        taken = mixing._decide(True)(cell)["chance"].to_numpy() @ sizes
        choices = (np.arange(1024)[:, None] >> np.arange(10)) & 1
        assert abs(taken - goal) == pytest.approx(np.abs(choices @ sizes - goal).min())


def test_clashing_column_names(spark):
    rows = [(i, "s", 10, i, "x", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int, _key long, key string, copies long")
    taken = mixing.mixed_documents(docs, F.col("n"))
    assert taken.columns == docs.columns
    assert all(r._key == r.doc_id == r.copies for r in taken.collect()) and taken.count() == 30
