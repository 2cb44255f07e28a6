"""Line deduplication against plain Python."""

import random
import re
from collections import defaultdict

from tagtrail.llm import lines


def _key(line):
    return re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))


def _expected(rows):
    holders = defaultdict(list)
    for doc, text in rows:
        for key in {_key(x) for x in (text or "").split("\n")}:
            if len(key) >= 20:
                holders[key].append(doc)
    out = {}
    for doc, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(holders[_key(x)]) < 3 or max(holders[_key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(own), len(own) - len(kept))
    return out


def _run(spark, rows):
    docs = spark.createDataFrame([(*r, "kept", 0) for r in rows], "doc_id long, text string, lang string, n_lines int")
    out = lines.drop_repeated_lines(docs.repartition(5))
    assert out.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
    return out.collect()


def test_equals_plain_python(spark):
    rng = random.Random(6)
    common = [f"A Common line number {i} in many texts" for i in range(40)] + ["é" * 19, "é" * 20, "ÀB" * 10, "x" * 20, "x" * 19]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "long line " * 9000), (4, "Three times in one text, this line.\n" * 3)]
    for i in range(5, 600):
        own = [rng.choice(["", " ", "\t", "\x1c"]) + rng.choice([str.upper, str.lower, str])(rng.choice(common)) + rng.choice(["", "\r", " "]) for _ in range(rng.randrange(5))]
        own += [f"only in document {i} as its line {k}" for k in range(rng.randrange(4))]
        rng.shuffle(own)
        rows.append((i, "\n".join(own)))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in _run(spark, rows)}
    assert got == _expected(rows)
    assert sum(r[2] for r in got.values()) > 500


def test_rows_without_or_with_equal_keys(spark):
    line = "the same long line in every row"
    got = _run(spark, [(None, line), (7, line), (7, line), (3, line)])
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, ""), (3, ""), (7, line), (7, line)]
    assert [r.text for r in _run(spark, [(None, line)] * 3)] == [line] * 3
    assert _run(spark, []) == []


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    rows = [(i, f"line that two others hold {i // 3}\nand a line of its own {i}") for i in range(900)]
    monkeypatch.setattr(lines, "MOST_BITS", 1 << 10)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in _run(spark, rows)} == _expected(rows)


def test_clashing_column_names(spark):
    line = "a line that several documents hold"
    docs = spark.createDataFrame([(i, line, 7, "a") for i in range(4)], "doc_id long, text string, _id int, lines string")
    out = lines.drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in out.collect()) == [*((i, "", 7, "a", 1, 1) for i in range(3)), (3, line, 7, "a", 1, 0)]
