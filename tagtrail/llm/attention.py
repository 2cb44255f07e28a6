"""A quality classifier that reads a document passage by passage.

Labels exist for whole documents only, while one bad passage may decide them.
Every passage is encoded on its own; a gated attention layer, learned from the
document labels alone, weighs the passages, and the weighted sum is scored.
The model is small, so it is fitted where it is called, on a bounded sample of
labelled documents, and then sent to the tasks that score all texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a passage at most; a text is cut into passages of equal length.
PASSAGE_BYTES = 2048

#: Hashed counts of byte pairs that describe a passage, beside its length and its share of repeated words.
PAIR_BUCKETS = 512

#: Passages encoded at a time, which bounds the memory for very long texts.
AT_ONCE = 256

#: Labelled documents of each label that the model is fitted on, and the most bytes of text each may have.
FITTED_PER_LABEL, FITTED_BYTES = 2_000, 1 << 16


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """Rows of features from 0 to 255, one for each passage. An empty text is one empty passage."""
    passages = max(1, -(-len(text) // PASSAGE_BYTES))
    size = max(1, -(-len(text) // passages))
    for begin in range(0, max(1, len(text)), size * AT_ONCE):
        part = text[begin : begin + size * AT_ONCE]
        count = max(1, -(-len(part) // size))
        raw = np.frombuffer(part, np.uint8)
        pairs = (raw[:-1] * np.uint32(257) + raw[1:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - 9)
        places = np.arange(len(pairs)) // size * PAIR_BUCKETS + pairs
        counts = np.bincount(places, minlength=count * PAIR_BUCKETS).reshape(count, PAIR_BUCKETS)
        words = [part[i : i + size].split() for i in range(0, count * size, size)]
        repeated = [1 - len(set(w)) / max(1, len(w)) for w in words]
        length = np.log1p([len(w) for w in words]) / np.log1p(PASSAGE_BYTES)
        shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
        yield np.rint(np.column_stack([shares, repeated, length]) * 255).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


class PassageAttention:
    """Encoder, gated attention and classifier over the passages of a document."""

    def __init__(self, hidden: int = 32, gates: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        features = PAIR_BUCKETS + 2
        self.weights = {
            "encode": rng.normal(0, features**-0.5, (features, hidden)),
            "encode_bias": np.zeros(hidden),
            "look": rng.normal(0, hidden**-0.5, (hidden, gates)),
            "gate": rng.normal(0, hidden**-0.5, (hidden, gates)),
            "weigh": rng.normal(0, gates**-0.5, gates),
            "score": np.zeros(hidden),
            "score_bias": np.zeros(1),
        }

    def encode(self, features: np.ndarray) -> np.ndarray:
        """One row for each passage."""
        return np.tanh(features / 255 @ self.weights["encode"] + self.weights["encode_bias"])

    def _attend(self, encoded: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Both halves of the gate, each passage's weight within its document, and the weighted sums."""
        look, gate = np.tanh(encoded @ self.weights["look"]), _sigmoid(encoded @ self.weights["gate"])
        attention = look * gate @ self.weights["weigh"]
        sizes = np.diff(starts, append=len(encoded))
        share = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        return look, gate, share, np.add.reduceat(share[:, None] * encoded, starts)

    def predict(self, encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Chance of label 1 for the documents whose passages begin at the rows ``starts``."""
        return _sigmoid(self._attend(encoded, starts)[-1] @ self.weights["score"] + self.weights["score_bias"])

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, costs: np.ndarray) -> dict:
        """Slopes of the weighted log loss."""
        w = self.weights
        encoded = self.encode(features)
        look, gate, share, summed = self._attend(encoded, starts)
        error = costs * (_sigmoid(summed @ w["score"] + w["score_bias"]) - labels)
        sizes = np.diff(starts, append=len(encoded))
        by_passage = np.repeat(error, sizes)[:, None] * w["score"]
        pull = share * (encoded * by_passage).sum(axis=1)
        pull -= share * np.repeat(np.add.reduceat(pull, starts), sizes)
        to_look = pull[:, None] * w["weigh"] * gate * (1 - look**2)
        to_gate = pull[:, None] * w["weigh"] * look * gate * (1 - gate)
        to_encoded = share[:, None] * by_passage + to_look @ w["look"].T + to_gate @ w["gate"].T
        inner = to_encoded * (1 - encoded**2)
        return {
            "encode": features.T / 255 @ inner,
            "encode_bias": inner.sum(axis=0),
            "look": encoded.T @ to_look,
            "gate": encoded.T @ to_gate,
            "weigh": (look * gate).T @ pull,
            "score": summed.T @ error,
            "score_bias": error.sum(keepdims=True),
        }

    def fit(self, documents: list[np.ndarray], labels: np.ndarray, costs: np.ndarray, steps: int = 1_500) -> None:
        """Adam over random batches of documents, given as one array of passages each."""
        rng = np.random.default_rng(1)
        slope = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            batch = rng.integers(len(documents), size=64)
            sizes = np.array([len(documents[i]) for i in batch])
            features = np.concatenate([documents[i] for i in batch])
            found = self.gradients(features, np.cumsum(sizes) - sizes, labels[batch], costs[batch] / len(batch))
            for name, value in self.weights.items():
                slope[name] += 0.1 * (found[name] - slope[name])
                spread[name] += 0.01 * (found[name] ** 2 - spread[name])
                size = np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8
                value -= 0.003 * slope[name] / (1 - 0.9**step) / size


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = FITTED_PER_LABEL) -> PassageAttention:
    """A model of ``label`` (0 or 1 for a ``doc_id``), fitted on at most ``per_label`` documents of each value.

    The documents are chosen by a hash of their id among those that have a
    label; texts over ``FITTED_BYTES`` are left out of the fit alone. Errors count
    by how common each value is. Null labels are ignored, and without any
    labelled document every text gets 0.5.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    common = known.agg(*(F.count_if(F.col("label") == v) for v in (0, 1))).first()
    ordered = F.xxhash64("doc_id"), "doc_id"
    bad, good = (known.where(F.col("label") == v).orderBy(*ordered).limit(per_label) for v in (0, 1))

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([b"".join(f.tobytes() for f in passage_features(t.as_py() or b"")) for t in texts.cast(pa.binary())])

    rows = (
        docs.select("doc_id", "text")
        .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= FITTED_BYTES)
        .join(F.broadcast(bad.unionByName(good)), "doc_id")
        .select("doc_id", "label", F.arrow_udf(encoded, "binary")("text").alias("features"))
        .collect()
    )
    model = PassageAttention()
    if not rows:
        return model
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["features"])))
    values = np.array([r["label"] for r in rows])
    costs = (np.array([common[0], common[1]]) / np.maximum(1, np.bincount(values, minlength=2)))[values]
    costs /= costs.mean()
    passages = [np.frombuffer(r["features"], np.uint8).reshape(-1, PAIR_BUCKETS + 2) for r in rows]
    model.fit(passages, values, costs)
    return model


def score(docs: DataFrame, model: PassageAttention, text: str | Column = "text") -> Column:
    """Chance from 0 to 1 that each text has label 1. Null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def chances(texts: pa.Array) -> pa.Array:
        own = shared.value
        rows = [np.concatenate([own.encode(f) for f in passage_features(t.as_py() or b"")]) for t in texts.cast(pa.binary())]
        if not rows:
            return pa.array([], pa.float64())
        sizes = np.array([len(r) for r in rows])
        return pa.array(own.predict(np.concatenate(rows), np.cumsum(sizes) - sizes), pa.float64())

    return F.arrow_udf(chances, "double")(text)
