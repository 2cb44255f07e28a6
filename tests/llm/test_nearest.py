"""Top-k search against brute force in whole numbers."""

import math
import random

from pyspark.sql import functions as F

from tagtrail.llm import nearest


def _brute_force(rows, k):
    def usable(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v)

    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and usable(v)}
    out = []
    for q, a in whole.items():
        if q % 5:
            continue
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole.items() if i != q and len(a) == len(b))
        out += [(q, n + 1, i, max(min(-s, 2**63 - 1), -(2**63) + 1)) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def _run(spark, rows, k=5):
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>").repartition(7)
    table = table.withColumn("vector", nearest.quantized("vector")).withColumn("part", F.lit("extra"))
    return sorted(map(tuple, nearest.top_k(table.where("vec_id % 5 = 0"), table, k).collect()))


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 30)
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.0, -0.25, 0.0, 0.1, 0.5]) for _ in range(6)]) for i in range(400)]  # many ties
    assert _run(spark, rows) == _brute_force(rows, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, []), (6, []), (7, [3.0]),
        (None, [1.0, 1.0]), (10, [1.0, 2.0]), (11, [2.0**60, 0.0]), (12, [2.0**40, 2.0**30]), (13, [-(2.0**90), 1.0]), (15, [5.0]),
    ]
    rows = [(i, v) for i, v in rows]
    assert _run(spark, rows) == _brute_force(rows, 5)
    assert _run(spark, rows[:0]) == []
