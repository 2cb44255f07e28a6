"""Periodic runs: stretches of words that repeat with one period, such as a phrase pasted over and over.

Every run ends in a square, two equal blocks side by side, that cannot move one
word further to the right. Such a square shows in the enhanced suffix array:
its two halves begin suffixes that share exactly one block, so they lie on the
two sides of a border of that depth. At each border the suffixes of the smaller
side look up, in the inverse suffix array, whether the suffix one block before
or behind them lies on the other side. No tree is built, and small sides keep
the number of lookups near the number of words. Each square is then moved left
as far as it goes, which gives its run.

A run of twelve words holds some six words twice, so only stretches whose
six-word windows repeat within the text enter the suffix array. In most texts
there are none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of the shortest run. A run also holds its period twice at least.
MIN_WORDS = 12

_RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"

_NONE = np.empty((0, 3), np.int64)


def _repeating(words: list[bytes], window: int) -> np.ndarray:
    """Marks the words inside windows whose words occur again, in order, elsewhere in the text."""
    inside = np.zeros(len(words) + 1, np.int64)
    if len(words) <= window:
        return inside[:-1] > 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(rolled) + i]
    ordered = np.sort(rolled)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if len(twice):
        begin = np.flatnonzero(np.isin(rolled, twice))
        np.add.at(inside, begin, 1)
        np.add.at(inside, begin + window, -1)
    return np.cumsum(inside[:-1]) > 0


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank of the 1, 2, 4, ... symbols from each place on, until no two are equal; the last symbol must be unique."""
    levels = [np.unique(symbols, return_inverse=True)[1]]
    n, step = len(symbols), 1
    while levels[-1].max() < n - 1:
        behind = np.zeros(n, np.int64)
        behind[: n - step] = levels[-1][step:] + 1
        levels.append(np.unique(levels[-1] * (n + 1) + behind, return_inverse=True)[1])
        step *= 2
    return levels


def _borders(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the last one before it with a smaller value and the first one behind it that is not larger."""
    before, behind, open_ = [0] * len(shared), [len(shared)] * len(shared), [0]
    values = shared.tolist()
    for j in range(1, len(values)):
        value = values[j]
        equal = None
        while values[open_[-1]] >= value:
            equal = open_.pop()
            behind[equal] = j
        before[j] = before[equal] if equal is not None and values[equal] == value else open_[-1]
        open_.append(j)
    return np.array(before), np.array(behind)


def _last_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that does not go on to the right."""
    place = levels[-1]
    n = len(place)
    order = np.empty(n, np.int64)
    order[place] = np.arange(n)

    shared = np.zeros(n, np.int64)  # by neighbouring suffixes
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(levels) - 2, -1, -1):
        step = (levels[k][a] == levels[k][b]) << np.int64(k)
        a, b = a + step, b + step
    shared[1:] = a - order[:-1]
    shared[0] = -1

    before, behind = _borders(shared)
    border = np.flatnonzero(shared > 0)
    depth, left, right = shared[border], before[border], behind[border]
    on_left = border - left < right - border
    begin, end = np.where(on_left, left, border), np.where(on_left, border, right)
    other, other_end = np.where(on_left, border, left), np.where(on_left, right, border)

    sizes = end - begin
    which = np.repeat(np.arange(len(border)), sizes)
    suffix = order[np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[which]]
    starts, halves = [], []
    for way in (1, -1):
        there = suffix + way * depth[which]
        valid = (there >= 0) & (there < n)
        at = place[np.where(valid, there, 0)]
        found = valid & (at >= other[which]) & (at < other_end[which])
        starts.append(np.minimum(suffix, there)[found])
        halves.append(depth[which][found])
    return np.concatenate(starts), np.concatenate(halves)


def find_runs(words: list[bytes], min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run, in this order and sorted by it.

    A run has at least ``min_words`` words and twice its period, and no word
    beside it goes on with the period.
    """
    kept = np.flatnonzero(_repeating(words, (min_words + 1) // 2))
    if not len(kept):
        return _NONE
    ids: dict[bytes, int] = {}
    stretch = np.cumsum(np.diff(kept, prepend=kept[0]) != 1) - 1
    at = np.arange(len(kept)) + stretch  # a symbol of its own follows each stretch
    symbols = np.arange(len(kept) + stretch[-1] + 1) + len(kept)
    symbols[at] = [ids.setdefault(words[i], len(ids)) for i in kept.tolist()]
    origin = np.zeros(len(symbols), np.int64)
    origin[at] = kept

    levels = _ranks(symbols)
    square, period = _last_squares(levels)
    start = square.copy()
    for k in range(len(levels) - 2, -1, -1):
        step = np.int64(1) << k
        enough = start >= step
        same = levels[k][np.where(enough, start - step, 0)] == levels[k][np.where(enough, start + period - step, 0)]
        start -= np.where(enough & same, step, 0)
    length = square + 2 * period - start
    long = length >= min_words
    found = np.stack([origin[start[long]], length[long], period[long]], axis=1)
    found = np.unique(found, axis=0)  # also sorts
    first = np.ones(len(found), bool)  # squares of several periods give the same run
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that lie in a run behind its first period."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's ``doc_id`` with its runs and its text with every run cut to one period.

    Words are what ASCII white space separates; ``collapsed`` joins the kept
    ones by single spaces. ``runs`` is sorted by start, then period. Null and
    empty texts have no runs and an empty ``collapsed``. Repeated rows give
    repeated results; other columns of ``docs`` are not returned.
    """

    def found(texts: pa.Array) -> pa.Array:
        counts, runs, texts_left = [0], [_NONE], []
        for text in texts.cast(pa.binary()):
            words = (text.as_py() or b"").split()
            own = find_runs(words)
            runs.append(own)
            counts.append(len(own))
            texts_left.append(b" ".join(collapse(words, own)))
        columns = np.concatenate(runs).T
        rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), rows)
        return pa.StructArray.from_arrays([lists, pa.array(texts_left, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return docs.select("doc_id", F.arrow_udf(found, _RESULT)("text").alias("found")).select("doc_id", "found.*")


def run_digests(found: DataFrame) -> DataFrame:
    """The number of runs of each document, its longest one, and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digests = found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    longest = digests.select(
        *("doc_id", "n_runs"),
        (-F.col("best.col2")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"),
        *("runs_sha256", "collapsed_sha256"),
    )
    exponent = F.expr("1000 * length div period").alias("exponent_milli")
    return longest.select("doc_id", "n_runs", "start", "length", "period", exponent, "runs_sha256", "collapsed_sha256")
