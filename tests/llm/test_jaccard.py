"""Near-duplicate groups against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from tagtrail.llm import jaccard


def _set(text, words):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + words]) for i in range(len(own) - words + 1)} if len(own) >= words else {tuple(own)} - {()}


def _expected(rows, words, percent):
    sets = {i: _set(t, words) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for x, a in enumerate(ids):
        for b in ids[x + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                label[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def _corpus(seed):
    """Invented texts: copies, near copies of several distances, chains of them, and texts that share passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]

    def prose(n):
        return rng.choices(vocabulary, k=n)

    passage, texts = prose(60), [None, "", " \n", "one", "one two", "One  TWO", "a b c", "a b c d", "É x y", "é x y"]
    for size in (8, 12, 30, 100, 400):
        base = prose(size)
        texts += [" ".join(base)] * 4 + [" ".join(base).upper()]
        step = list(base)
        for _ in range(25):
            own = list(base)
            for _ in range(rng.randrange(1, 6)):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            step = [*step[1:], rng.choice(vocabulary)]
            texts += [" ".join(own), "\n".join(step)]
    texts += [" ".join([*prose(rng.randrange(1, 50)), *passage, *prose(5)]) for _ in range(60)]
    texts += [" ".join(prose(rng.randrange(1, 80))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (2, 70)])
def test_equals_all_pairs(spark, words, percent):
    rows = _corpus(words)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n int").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, words, percent).collect()}
    assert got == _expected(rows, words, percent)


def test_rows_without_key_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1), (2, 1), (2, 1), (None, None)]
    assert jaccard.near_duplicates(docs.limit(0)).count() == 0


def test_shingles():
    for text in ("", "x", "a b", "a b c a b c a b c", "A b\tC\x0bd", "a\x1cb c d"):
        assert len(jaccard.shingles(text.encode(), 3)) == len(_set(text, 3))
    assert np.array_equal(jaccard.shingles(b"A b C d", 3), jaccard.shingles(b"a  b\nc d ", 3))
