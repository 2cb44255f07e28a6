"""Quality measures against plain Python, and the cascade's independence of its order."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tagtrail.llm import quality


def _expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def _texts():
    rng = random.Random(2)
    texts = [None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "é👩 #*|\x1c x\x85y", "same line\nsame line\n same line\n\n\n"]
    texts += ["word " * 20_000, "x" * 100_000]
    for _ in range(300):
        vocabulary = rng.choice(["ab", "abcdefgh", "the of and in that it was for".split()])
        texts.append("".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(80))))
    return texts


def test_measures(spark):
    texts = _texts()
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(4)
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == _expected(text), repr(text)[:200]
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)
    kept = {r.doc_id for r in quality.keep_good(docs).collect()}
    assert kept == {i for i, r in got.items() if r.kept}


def test_order_changes_no_verdict(spark):
    docs = spark.createDataFrame([(t or "",) for t in _texts()], "text string")
    found = quality.measures(F.col("text"), quality.words(F.col("text")))
    both = docs.select(*(quality.verdict(found, o) for o in (list(quality.RULES), list(quality.RULES)[::-1])))
    assert all(a == b for a, b in both.collect())


def test_clean_prose_stays(spark):
    prose = (
        "The harbour was quiet when the first boats came back. Nobody had expected them before noon, "
        "yet there they were, low in the water and heavy with fish.\nMartha counted seven masts and went to tell the others."
    )
    docs = spark.createDataFrame([(1, prose), (2, None)], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [1]
    assert quality.keep_good(docs.limit(0)).count() == 0
