"""Byte-level BPE encoding and decoding of whole text columns.

The encoder never replays merges over a text. An Aho-Corasick automaton lists
the vocabulary's tokens that start at each byte; the longest one that may
follow the token before it is taken, and the last choice is given back when
nothing fits. Whether two tokens may stand side by side is a property of the
pair alone, so the answers are kept in a table. A row of pairwise compatible
tokens is the merge result itself, so the ids are exact, in linear time.

Decoding gathers bytes from one table of all token bytes by token offsets.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut text into the pieces that merges stay inside.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces of texts that a task remembers: so many new ones, and as many from before that.
REMEMBERED_PIECES = 125_000

#: Pairs of tokens that a task remembers before it starts afresh.
REMEMBERED_PAIRS = 250_000

#: Token ids decoded at a time, which bounds the index arrays.
DECODED_AT_ONCE = 1 << 20

_NEVER = float("inf")


def printable_bytes() -> dict[str, int]:
    """Byte of each character in a byte-level vocabulary file: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def _vocabulary(spec: dict) -> dict[str, int]:
    """Id of each token, given with one character for each byte."""
    to_byte = printable_bytes()
    return {bytes(map(to_byte.__getitem__, t)).decode("latin-1"): i for t, i in spec["model"]["vocab"].items()}


class BytePairEncoder:
    """Encoder for a ``tokenizers`` JSON definition of a byte-level BPE."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = printable_bytes()
        vocabulary = _vocabulary(spec)
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self._pieces = regex.compile(PIECES)

        self._merge: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            a, b = (bytes(map(to_byte.__getitem__, t)).decode("latin-1") for t in (left, right))
            self._merge[vocabulary[a], vocabulary[b]] = rank
            self._parts.setdefault(vocabulary[a + b], (rank, vocabulary[a], vocabulary[b]))

        self._automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self._automaton.add_word(token, (len(token) - 1, i))
        self._automaton.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._vocabulary = vocabulary
        self._texts = {i: t for t, i in vocabulary.items()}
        self._sizes = {i: len(t) for t, i in vocabulary.items()}
        self._shortened: dict[int, int | None] = {}
        self.forget()

    def forget(self) -> None:
        """Free what was remembered of earlier texts. Python workers outlive their tasks, and later jobs need the memory."""
        self._compatible.clear()
        self._known: dict[str, bytes] = {}
        self._known_before: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that were at one edge of ``token`` while it was merged, with the rank that ended each."""
        edge = [(token, _NEVER)]
        while token in self._parts:
            rank, *parts = self._parts[token]
            token = parts[side]
            edge.append((token, rank))
        return edge

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joint bytes leaves exactly these two.

        It does unless some merge across the border comes before the merges
        that use up either neighbour. Equal merges run from left to right.
        """
        known = not any(
            (rank := self._merge.get((a, b), _NEVER)) < a_end and rank <= b_end and rank < _NEVER
            for a, a_end in self._edge(left, 1)
            for b, b_end in self._edge(right, 0)
        )
        if len(self._compatible) >= REMEMBERED_PAIRS:
            self._compatible.clear()
        self._compatible[left, right] = known
        return known

    def _shorter(self, token: int) -> int | None:
        """The longest token that ``token`` begins with, other than itself."""
        if token not in self._shortened:
            text = self._texts[token]
            cuts = (self._vocabulary.get(text[:n]) for n in range(len(text) - 1, 0, -1))
            self._shortened[token] = next((t for t in cuts if t is not None), None)
        return self._shortened[token]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, which merges do not leave, given with one character for each byte."""
        size, lengths, compatible, shortened = len(piece), self._sizes, self._compatible, self._shortened
        longest = [0] * size
        for last, (before, token) in self._automaton.iter(piece):  # by last byte, so longer ones come later
            longest[last - before] = token
        longest.append(None)
        dead: set[int] = set()
        taken = [-1]  # nothing before the first token
        at, token = 0, longest[0]
        while at < size:
            if token is None:
                dead.add(at)
                token = taken.pop()
                at -= lengths[token]
            else:
                end = at + lengths[token]
                if end not in dead:
                    pair = taken[-1], token
                    fits = compatible.get(pair)
                    if fits is None:
                        fits = self._may_follow(*pair)
                    if fits:
                        taken.append(token)
                        at, token = end, longest[end]
                        continue
            token = shortened[token] if token in shortened else self._shorter(token)
        return taken[1:]

    def _piece(self, piece: str) -> bytes:
        ids = self._known_before.get(piece)
        if ids is None:
            ids = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        if len(piece) <= 64:
            if len(self._known) >= REMEMBERED_PIECES:
                self._known, self._known_before = {}, self._known
            self._known[piece] = ids
        return ids

    def _encode_span(self, text: str) -> bytes:
        pieces = self._pieces.findall(text)
        ids = list(map(self._known.get, pieces))
        if None in ids:
            ids = [self._piece(p) if i is None else i for i, p in zip(ids, pieces, strict=True)]
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers; added tokens' strings give their ids."""
        if not any(t in text for t in self.added):
            return self._encode_span(text)
        out, at = [], 0
        for found in self._added.finditer(text):
            out += [self._encode_span(text[at : found.start()]), np.int32(self.added[found[0]]).tobytes()]
            at = found.end()
        return b"".join([*out, self._encode_span(text[at:])])


class TokenBytes:
    """Decoder: the bytes of all tokens in one array, found by offsets."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        texts = {i: t.encode("latin-1") for t, i in _vocabulary(spec).items()}
        texts |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        table = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
        self._bytes = np.frombuffer(b"".join(table), np.uint8)
        self._lengths = np.array([len(t) for t in table], np.int64)
        self._offsets = np.cumsum(self._lengths) - self._lengths

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the tokens, one after the other. Ids outside the vocabulary have none."""
        out = []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[i : i + DECODED_AT_ONCE]
            part = part[(part >= 0) & (part < len(self._lengths))]
            lengths = self._lengths[part]
            ends = np.cumsum(lengths)
            shift = np.repeat(self._offsets[part] - ends + lengths, lengths)
            out.append(self._bytes[shift + np.arange(len(shift))].tobytes())
        return b"".join(out)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


@lru_cache(maxsize=2)
def _decoder(definition: str) -> TokenBytes:
    return TokenBytes(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's text. It goes to the executors with the job, so only the caller needs the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _id_lists(rows: list[bytes]) -> pa.Array:
    """A list array of the encoder's results."""
    offsets = np.cumsum([0, *(len(r) // 4 for r in rows)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "<i4")))


def encode(spark: SparkSession, text: str | Column, definition: str) -> Column:
    """Token ids (array of int) of each whole text; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(definition)

    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        try:
            for texts in batches:
                yield _id_lists([encoder.encode(t.as_py() or "") for t in texts])
        finally:
            encoder.forget()

    return F.arrow_udf(ids_of, "array<int>")(text)


def decode(spark: SparkSession, ids: str | Column, definition: str) -> Column:
    """Text of each array of token ids; null ids give an empty text, broken UTF-8 gives U+FFFD."""
    shared = spark.sparkContext.broadcast(definition)

    def texts_of(rows: pa.Array) -> pa.Array:
        decoder = _decoder(shared.value)
        empty = np.array([], np.int32)
        arrays = (empty if r.values is None else r.values.drop_null().to_numpy() for r in rows)
        return pa.array([decoder.decode(a).decode("utf-8", "replace") for a in arrays], pa.string())

    return F.arrow_udf(texts_of, "string")(ids)


def round_trip(spark: SparkSession, text: str | Column, definition: str) -> Column:
    """``ids`` of each whole text and the text ``decoded`` from them, by one Python process for both ways."""
    shared = spark.sparkContext.broadcast(definition)

    def both_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _encoder(shared.value), _decoder(shared.value)
        try:
            for texts in batches:
                rows = [encoder.encode(t.as_py() or "") for t in texts]
                decoded = [decoder.decode(np.frombuffer(r, "<i4")).decode("utf-8", "replace") for r in rows]
                yield pa.StructArray.from_arrays([_id_lists(rows), pa.array(decoded, pa.string())], ["ids", "decoded"])
        finally:
            encoder.forget()

    return F.arrow_udf(both_of, "ids array<int>, decoded string")(text)
