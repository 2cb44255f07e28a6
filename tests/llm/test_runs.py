"""Periodic runs against a search over all starts and periods."""

import random

import numpy as np

from tagtrail.llm import runs


def brute_force(words, min_words=runs.MIN_WORDS):
    found = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(min_words, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, p, n) for (s, n), p in found.items())


def _random_words(rng):
    words = rng.choices("abcdefgh"[: rng.randrange(1, 9)], k=rng.randrange(60))
    for _ in range(rng.randrange(4)):  # paste some part several times
        at = rng.randrange(len(words) + 1)
        words[at:at] = words[at : at + rng.randrange(1, 15)] * rng.randrange(1, 6)
    return [w.encode() for w in words]


def test_runs_equal_brute_force():
    rng = random.Random(3)
    for _ in range(3000):
        words = _random_words(rng)
        least = rng.choice([2, 5, 12, 12])
        got = [(s, p, n) for s, n, p in runs.find_runs(words, least).tolist()]
        assert got == brute_force(words, least), (words, least)


def test_long_run_of_one_word():
    words = [b"x"] * 50_000
    assert runs.find_runs([b"a", *words, b"b"]).tolist() == [[1, 50_000, 1]]


def test_collapse_keeps_one_period():
    words = "so on and on and on and on and on and on and on then".encode().split()
    found = runs.find_runs(words)
    assert found.tolist() == [[1, 13, 2]]
    assert runs.collapse(words, found) == b"so on and then".split()


def test_columns(spark):
    again = "one two three " * 5
    rows = [(1, again, "x"), (2, None, "x"), (3, "", "x"), (4, " \t\n", "x"), (5, "short text", "x"), (1, again, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.periodic_runs(docs).collect())
    assert got == [
        (1, [(0, 15, 3)], "one two three"),
        (1, [(0, 15, 3)], "one two three"),
        (2, [], ""),
        (3, [], ""),
        (4, [], ""),
        (5, [], "short text"),
    ]
    assert runs.periodic_runs(docs.limit(0)).count() == 0


def test_windows_mark_every_run():
    words = [w.encode() for w in "a b c d e f g h i j k l".split()] * 2
    assert runs._repeating(words, 6).all()
    assert not np.any(runs._repeating(words[:12], 6))
