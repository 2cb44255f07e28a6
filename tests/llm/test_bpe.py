"""The encoder against the tokenizers library, and decoding as its inverse."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtrail.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Invented texts: control characters, spaces in every place, scripts, added tokens, long runs.
TEXTS = [
    "",
    " ",
    "a  b   c \n\n d\n \ne  ",
    "It's they'll WE'RE 'tis",
    "x<|endoftext|>y <|endoftext|>  z",
    "<|endoftext|>",
    "naïve café Ω中文字 emoji 👩‍👩‍👧   x\x1cy\x85z\x00",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 30,
    "=" * 999 + "-" * 77,
    "the cat sat on the mat " * 200,
]


@pytest.fixture(scope="module")
def ours():
    return bpe.BytePairEncoder(bpe.read_definition(PATH))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def _random_texts(n):
    rng = random.Random(5)
    alphabets = ["ab ", "the anding ", "\n\t  x\x1c　", "éèßñ中а́1²'s ", "".join(map(chr, range(1, 0x250)))]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60))) for _ in range(n)]


def test_encoder_equals_library(ours, library):
    table = bpe.TokenBytes(bpe.read_definition(PATH))
    for text in TEXTS + _random_texts(3000):
        expected = library.encode(text, add_special_tokens=False).ids
        ids = np.frombuffer(ours.encode(text), "<i4")
        assert ids.tolist() == expected, repr(text)
        assert table.decode(ids).decode() == text


def test_columns(spark):
    definition = bpe.read_definition(PATH)
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, None, "again", "again"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    out = docs.withColumn("ids", bpe.encode(spark, "text", definition)).withColumn(
        "back", bpe.decode(spark, "ids", definition)
    )
    got = out.collect()
    assert len(got) == len(rows)
    assert all(r.back == (r.text or "") for r in got)
    both = docs.select(F.col("ids").alias("kept"), "doc_id", bpe.round_trip(spark, "text", definition).alias("b"))
    assert {(r.doc_id, *r.b.ids, r.b.decoded) for r in both.collect()} == {(r.doc_id, *r.ids, r.back) for r in got}
    assert docs.limit(0).withColumn("ids", bpe.encode(spark, "text", definition)).count() == 0


def test_decoding_of_odd_ids(spark):
    definition = bpe.read_definition(PATH)
    ids = spark.createDataFrame([(None,), ([],), ([None, -5, 999_999],), ([50256],)], "ids array<int>")
    got = [r[0] for r in ids.select(bpe.decode(spark, "ids", definition)).collect()]
    assert got == ["", "", "", "<|endoftext|>"]


def test_encoder_forgets(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 100)
    monkeypatch.setattr(bpe, "REMEMBERED_PAIRS", 100)
    small = bpe.BytePairEncoder(bpe.read_definition(PATH))
    text = " ".join(map(str, range(5_000)))
    first = small.encode(text)
    assert max(map(len, (small._known, small._known_before, small._compatible))) <= 100
    assert small.encode(text) == first
