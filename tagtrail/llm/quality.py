"""Quality rules as a cascade that stops at the first rule a document breaks.

Rules differ in price: counting words is cheap, finding repeated passages is
not. Each rule is timed on a sample, which also shows how many documents it
rejects, and those that reject most for their cost come first. The order
changes only how much work is done, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.session import shared_dir

#: Characters between words.
SPACES = " \t\n\x0b\f\r"

#: Words in a repeated passage.
WINDOW = 5

#: Documents, in expectation, on which cost and selectivity of the rules are estimated.
SAMPLE_DOCUMENTS = 2_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")


def _repeat_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Sorted by hash, repeats are
    neighbours; in text order each repeated window then adds the words that
    the one before it didn't cover.
    """

    def hashes(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(own) - WINDOW + 1)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(own, i + (k - 1)) for k in range(WINDOW))))

    def covered(repeated: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            repeated,
            none,
            lambda a, at: F.struct((a["n"] + F.least(F.lit(WINDOW), at - a["last"])).alias("n"), at.alias("last")),
            lambda a: a["n"],
        )

    def repeated(ordered: Column) -> Column:
        def twice(own: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(ordered, j)["hash"] == own["hash"], F.lit(False)) for j in (i - 1, i + 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda own: own["at"]))

    def count(own: Column) -> Column:
        pairs = F.sort_array(F.transform(own, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(own)) == F.size(own), F.lit(0)).otherwise(
            covered(_let(pairs, repeated))
        )

    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(_let(words, hashes), count))


def measures(text: Column, words: Column) -> dict[str, Column]:
    """What the rules look at, for a text without nulls and its ``words``."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dup_lines": _let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeat_words(words).cast("long"),
    }


#: A document that breaks any of these is rejected.
RULES: dict[str, Callable[[Mapping[str, Column]], Column]] = {
    "too few words": lambda m: m["n_words"] < 10,
    "repeated passages": lambda m: m["n_repeat_words"] * 100 > m["n_words"] * 20,
    "repeated lines": lambda m: m["n_dup_lines"] * 100 > m["n_lines"] * 30,
    "mostly symbols": lambda m: m["n_symbols"] * 100 > m["word_chars"] * 10,
    "no ordinary words": lambda m: (m["word_chars"] < m["n_words"] * 2) | (m["word_chars"] > m["n_words"] * 30),
}

#: Rules that hold for every corpus; the others are the cascade's own judgement.
BASE_RULES = ("too few words", "repeated passages")


def rule_order(docs: DataFrame, text: str = "text") -> list[str]:
    """Rules by rejected documents per second, highest first, measured on a sample of ``docs``."""
    shared_dir(docs.sparkSession)
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    whole = F.coalesce(F.col(text), F.lit("")).alias("text")
    sample = docs.select(whole).sample(share, seed=7).checkpoint()
    found = measures(F.col("text"), words(F.col("text")))

    def timed(broken: Column) -> tuple[int, float]:
        began = time.monotonic()
        return sample.agg(F.count_if(broken)).first()[0], time.monotonic() - began

    timed(F.lit(False))
    idle = timed(F.lit(False))[1]
    worth = {}
    for name, rule in RULES.items():
        rejected, seconds = timed(rule(found))
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(RULES, key=worth.get, reverse=True)


def verdict(found: Mapping[str, Column], order: list[str]) -> Column:
    """Whether a document is kept: the rules in ``order``, none evaluated after one that is broken."""
    broken = F
    for name in order:
        broken = broken.when(RULES[name](found), F.lit(False))
    return broken.otherwise(F.lit(True))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, unchanged. Null texts have no words and go."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.where(verdict(measures(whole, words(whole)), rule_order(docs, text)))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key, measures, ``base_failed`` (breaks a base rule) and ``kept``."""
    order = rule_order(docs, text)
    whole = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    whole = whole.withColumn("_words", words(F.col("_text")))
    found = measures(F.col("_text"), F.col("_words"))
    measured = whole.select(key, *(c.alias(n) for n, c in found.items()))
    columns = {n: F.col(n) for n in found}
    failed = RULES[BASE_RULES[0]](columns) | RULES[BASE_RULES[1]](columns)
    return measured.withColumn("base_failed", failed).withColumn("kept", verdict(columns, order))
