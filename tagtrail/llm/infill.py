"""Fill-in-the-middle examples: a text is cut in three and its middle part moved to the end.

A model that reads prefix and suffix first learns to write what lies between
them. Cuts fall between units, which are words of the letters A to Z and all
other single characters. Everything is cut in UTF-8 bytes. A sparse index of
the characters that take several bytes turns a byte offset into a count of code
points by one binary search, so plain ASCII needs no table at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle. Texts that hold one of them stay as they are.
MARKS = PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Percentage of texts that are rearranged, and of those the percentage that begins with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20

_RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


class MultibyteIndex:
    """Where a text's characters of several bytes begin, and how many bytes they have beyond one each."""

    def __init__(self, raw: np.ndarray):
        self._begin = np.flatnonzero(raw >= 0xC0)
        first = raw[self._begin]
        excess = 1 + (first >= 0xE0) + (first >= 0xF0)
        self._excess = np.concatenate([[0], np.cumsum(excess)])
        self._begin_chars = self._begin - self._excess[:-1]

    def to_chars(self, offset: int) -> int:
        """Code points before a byte offset that lies between two characters."""
        return int(offset - self._excess[np.searchsorted(self._begin, offset)])

    def to_bytes(self, chars: int) -> int:
        """Byte offset after so many code points."""
        return int(chars + self._excess[np.searchsorted(self._begin_chars, chars)])


def unit_starts(raw: np.ndarray) -> np.ndarray:
    """Byte offsets at which units begin."""
    letter = (raw | 32) - np.uint8(97) < 26
    inside = raw & 0xC0 == 0x80
    inside[1:] |= letter[1:] & letter[:-1]
    return np.flatnonzero(~inside)


def rearrange(text: bytes, first: int, second: int, form: str) -> tuple[int, str, int | None, int | None, bytes]:
    """Units of a text, its form, code points of its prefix and middle, and the rearranged text.

    ``first`` and ``second`` are any two numbers; the cuts lie after their
    remainders by the number of units plus one, the smaller one first.
    """
    raw = np.frombuffer(text, np.uint8)
    starts = unit_starts(raw)
    n = len(starts)
    prefix, suffix, middle = (m.encode() for m in MARKS)
    if form == "plain" or not text or any(m in text for m in (prefix, suffix, middle)):
        return n, "plain", None, None, text
    a, b = sorted(int(starts[k]) if k < n else len(text) for k in (first % (n + 1), second % (n + 1)))
    index = MultibyteIndex(raw)
    before = index.to_chars(a)
    parts = [prefix, text[:a], suffix, text[b:]] if form == "psm" else [suffix, text[b:], prefix, text[:a]]
    return n, form, before, index.to_chars(b) - before, b"".join([*parts, middle, text[a:b]])


def _draw(key: Column, seed: int, nth: int) -> Column:
    """The nth of eight 32-bit numbers that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * nth + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Each document's ``doc_id`` with the units of its text, the form drawn for it and the rearranged text.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain`` for texts left as they are: one in ten, empty ones and those that
    hold a mark. Plain texts have no ``prefix_chars`` and ``middle_chars``. A
    null text counts as empty. Draws depend on ``doc_id`` and ``seed``, so rows
    that repeat an id are cut at like places; rows without one share their
    draws. Other columns of ``docs`` are not returned.
    """
    key = F.col("doc_id")
    form = (
        F.when(_draw(key, seed, 2) % 100 >= REARRANGED, "plain")
        .when(_draw(key, seed, 3) % 100 < SUFFIX_FIRST, "spm")
        .otherwise("psm")
    )

    def examples(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        columns = texts.cast(pa.binary()), first, second, forms
        rows = [rearrange(t.as_py() or b"", a.as_py(), b.as_py(), f.as_py()) for t, a, b, f in zip(*columns, strict=True)]
        n, form, prefix_chars, middle_chars, output = zip(*rows, strict=True) if rows else [()] * 5
        return pa.StructArray.from_arrays(
            [
                pa.array(n, pa.int64()),
                pa.array(form, pa.string()),
                pa.array(prefix_chars, pa.int64()),
                pa.array(middle_chars, pa.int64()),
                pa.array(output, pa.binary()).cast(pa.string()),
            ],
            ["n", "form", "prefix_chars", "middle_chars", "output"],
        )

    made = F.arrow_udf(examples, _RESULT)("text", _draw(key, seed, 0), _draw(key, seed, 1), form)
    return docs.select("doc_id", made.alias("example")).select("doc_id", "example.*")


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that a rearranged text was made from."""
    output = F.col(output) if isinstance(output, str) else output
    form = F.col(form) if isinstance(form, str) else form
    parts = F.split(output, "|".join(MARKS), -1)
    in_order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = F.when(form == "plain", output)
    for name, order in in_order.items():
        whole = whole.when(form == name, F.concat(*(parts[i] for i in order)))
    return whole
