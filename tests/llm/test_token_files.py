"""Bit packing as an exact round trip, and token files against the tokenizers library."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtrail.llm import token_files
from tagtrail.llm.bpe import read_definition

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 32), st.data())
def test_any_span_comes_back(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), max_size=50)), np.uint32)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert token_files.unpack(packed, bits, start, end).tolist() == ids[start:end].tolist()


def test_files_hold_what_the_library_gives(spark, tmp_path, monkeypatch):
    # Invented texts: odd white space, scripts, combining marks, control strings, repeats and nulls.
    texts = ["Hello  World's\n\tEND", "", None, "ΣΑΣ İstanbul é́ ̈x ﬁ", "x<|endoftext|>Y", "a\x1cb\x85c　d", "word " * 5000, "twice", "twice"]
    rows = [(100 - i, t, "extra") for i, t in enumerate(texts)] + [(7, "tie b", ""), (7, "tie a", ""), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4)
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, read_definition(PATH), end_id=1)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    library, at = Tokenizer.from_file(PATH), 0
    for row, (key, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.ids) == (key, at, expected)
        at += len(expected)


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, read_definition(PATH), end_id=1)
    assert token_files.read_token_files(spark, path).count() == 0


def test_encoder_equals_library():
    encoder, library = token_files.WordEncoder(read_definition(PATH)), Tokenizer.from_file(PATH)
    rng = random.Random(4)
    alphabets = ["ab ", "The Anding, ", "it's we'LL 12 don't\n", "\t\x1c\x00 　a", "éèßñ中а́1²'s ", "ÉèßñİЖй “it’s” 1²½ªǅ\xa0\x85\x00", "".join(map(chr, range(1, 0x250))), "<|endoftext|> x"]
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(50))) + rng.choice(["", "<|endoftext|>s"])
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
