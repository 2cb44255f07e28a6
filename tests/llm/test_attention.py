"""Slopes against finite differences, and accuracy on labels the model has not seen."""

import os

import numpy as np
from pyspark.sql import functions as F

from tagtrail.llm import attention


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    model = attention.PassageAttention(hidden=5, gates=3)
    model.weights["score"] = rng.normal(size=5)
    features = rng.integers(0, 256, (7, attention.PAIR_BUCKETS + 2)).astype(np.uint8)
    starts, labels, costs = np.array([0, 1, 4]), np.array([1, 0, 1]), np.array([0.5, 2.0, 1.0])

    def loss():
        p = model.predict(model.encode(features), starts)
        return -(costs * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum()

    found = model.gradients(features, starts, labels, costs)
    for name, value in model.weights.items():
        flat = value.reshape(-1)
        for i in rng.integers(0, len(flat), 4):
            before, losses = flat[i], []
            for change in (1e-5, -1e-5):
                flat[i] = before + change
                losses.append(loss())
            flat[i] = before
            assert np.isclose((losses[0] - losses[1]) / 2e-5, found[name].reshape(-1)[i], atol=1e-6), name


def test_features_do_not_depend_on_chunks(monkeypatch):
    text = ("Some words é " * 1000).encode()
    whole = np.concatenate(list(attention.passage_features(text)))
    monkeypatch.setattr(attention, "AT_ONCE", 2)
    assert np.array_equal(np.concatenate(list(attention.passage_features(text))), whole)
    assert len(whole) == 7
    assert len(next(attention.passage_features(b""))) == 1


def test_one_bad_passage_decides(spark):
    # Made-up texts: half of them hold one passage of symbols somewhere between plain ones.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(400):
        parts = [" ".join(rng.choice(["river", "stone", "walks", "under"], 350)) for _ in range(5)]
        if i % 2:
            parts[rng.integers(5)] = "#$% " * 500
        rows.append((i, "".join(p[:2000].ljust(2000) for p in parts), 1 - i % 2, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    model = attention.fit(docs.where("doc_id < 300"), docs.where("doc_id < 300"))
    held = docs.where("doc_id >= 300").select("quality", attention.score(docs, model).alias("p")).collect()
    assert all((r.p >= 0.5) == (r.quality == 1) for r in held)


def test_held_out_accuracy(spark, medium):
    docs, labels = (spark.read.parquet(os.path.join(medium, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = attention.fit(docs.where(~held), labels.where(~held))
    scored = docs.where(held).select("doc_id", attention.score(docs, model).alias("p")).join(labels, "doc_id")
    rows = scored.where("quality is not null").collect()
    assert np.mean([(r.p >= 0.3) == (r.quality == 1) for r in rows]) >= 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x"), (2, "y" * 3_000_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = attention.fit(docs, known)
        scores = [r[0] for r in docs.select(attention.score(docs, model)).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert docs.limit(0).select(attention.score(docs, model)).count() == 0
