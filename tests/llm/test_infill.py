"""Rearranged texts against a slow version over code points, and back again."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from tagtrail.llm import infill

TEXTS = [
    "",
    "a",
    "Hello, big wide world!\n",
    "naïve café Ωmega 中文字 👩‍👩‍👧 x",
    "é",
    "has <S> inside",
    "<<P <M ><",
    "word " * 5000 + "é" * 300,
    "\x00\x7f{[`@",
]


def slow(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slow_version_and_restores(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab é中😀<S>PM ", k=rng.randrange(40))) for _ in range(800)]
    rows = [(i, t, "kept") for i, t in enumerate([*texts, None])] + [(0, TEXTS[2], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    made = infill.fill_in_middle(docs).withColumn("back", infill.restored("output", "form"))
    got = sorted(tuple(r) for r in made.collect())
    assert [r[:6] for r in got] == sorted((i, *slow(i, t or "")) for i, t, _ in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    assert sorted((r[0], r[6]) for r in got) == sorted((i, t or "") for i, t, _ in rows)
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "some words here"), (None, None)], "doc_id long, text string")
    made = infill.fill_in_middle(docs).select(infill.restored(F.col("output"), F.col("form")))
    assert sorted(r[0] for r in made.collect()) == ["", "some words here"]


def test_offsets_convert_both_ways():
    text = "aé中😀b" * 3
    index = infill.MultibyteIndex(np.frombuffer(text.encode(), np.uint8))
    for chars in range(len(text) + 1):
        offset = len(text[:chars].encode())
        assert index.to_chars(offset) == chars
        assert index.to_bytes(chars) == offset
