r"""Chat formatting: every assistant turn becomes a training example of its own.

An example's text is all turns before the reply and then the reply, and only
the reply's text is trainable. Examples of one conversation repeat their
beginnings, so their size grows with the square of a conversation's length.

A turn reads ``### role: text</turn>`` and a line feed. Inside roles and texts
a backslash breaks up whatever could be read as markup.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ESCAPED_IN_ROLE = r"([\\:#/])"
_ESCAPED_IN_TEXT = r"(\\|(?<=#)#|(?<=<)/)"
_END = "</turn>\n"
_TURN = re.compile(r"(?s)### ((?:[^\\:]|\\.)*+): (.*)")
_ESCAPE = re.compile(r"(?s)\\(.)")


def training_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, position, text and loss_start, loss_end. The position is
    the reply's place in its conversation (from 1, by turn; equal turns by role
    and text), the text holds all turns up to and with the reply, and the
    trainable characters are those from loss_start to before loss_end. Turns
    after the last reply are in no example; where there are any, one more row
    holds the whole conversation, with nothing to train on (null bounds). Null
    roles and texts count as empty; repeated rows stay.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), _ESCAPED_IN_ROLE, r"\\$1")
    text = F.regexp_replace(F.coalesce("text", F.lit("")), _ESCAPED_IN_TEXT, r"\\$1")
    head = F.concat(F.lit("### "), role, F.lit(": "))
    formatted = turns.repartition("conv_id").select(
        "conv_id",
        "turn",
        F.col("role").alias("_role"),
        F.col("text").alias("_text"),
        F.concat(head, text, F.lit(_END)).alias("_formatted"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "_role", "_text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_reply = F.coalesce(F.col("_role") == "assistant", F.lit(False))
    prefixes = formatted.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        F.collect_list("_formatted").over(so_far).alias("_turns"),
        F.sum(F.length("_formatted").cast("long")).over(so_far).alias("_chars"),
        F.length("_formatted").alias("_own_chars"),
        is_reply.alias("_is_reply"),
        F.lead(F.lit(False), 1, True).over(order).alias("_is_last"),
    )
    reply_start = F.col("_chars") - F.col("_own_chars") + len("### assistant: ")
    return prefixes.where("_is_reply or _is_last").select(
        "conv_id",
        "position",
        F.concat_ws("", "_turns").alias("text"),
        F.when(F.col("_is_reply"), reply_start).alias("loss_start"),
        F.when(F.col("_is_reply"), F.col("_chars") - len(_END)).alias("loss_end"),
    )


def _unescaped(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of every turn in an example's text."""
    return [tuple(map(_unescaped, _TURN.fullmatch(turn).groups())) for turn in text.split(_END)[:-1]]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each example says: number and digest of its turns, its trainable text and its length.

    An example that continues the one before it is read on from there.
    """
    seen, n, turns = "", 0, hashlib.sha256()
    for batch in batches:
        out = []
        for text, start, end in zip(*(batch[c].to_pylist() for c in ("text", "loss_start", "loss_end")), strict=True):
            if not text.startswith(seen):
                seen, n, turns = "", 0, hashlib.sha256()
            for role, said in read_turns(text[len(seen) :]):
                n += 1
                turns.update(f"{role}\n{said}\n".encode())
            seen = text
            reply = None if start is None else _unescaped(text[start:end])
            out.append((n, turns.hexdigest(), reply, 0 if reply is None else len(text)))
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [()] * 4, kinds, strict=True)]
        names = ["conv_id", "position", "n_turns", "turns_sha256", "reply", "chars"]
        yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["position"], *columns], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up conversations whose examples come whole and in order, holding one batch at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    none = object()
    conv, done = none, []

    def close() -> None:
        if conv is not none:
            done.append((conv, n, turns, loss_chars, loss.hexdigest(), chars))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        for key, so_far, digest, reply, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != conv:
                close()
                conv, loss_chars, chars, loss = key, 0, 0, hashlib.sha256()
            # The last example holds all turns.
            n, turns, chars = so_far, digest, chars + length
            if reply is not None:
                loss_chars += len(reply)
                loss.update(reply.encode())
        if done:
            yield batch_of(done)
            done = []
    close()
    if done:
        yield batch_of(done)


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What each conversation's examples say when read back.

    Per conv_id: n_turns, the digest of all roles and texts, length and digest
    of all trainable text, and the characters of all examples together. Whole
    examples are read where they are; only their trainable text is brought
    together, in one stream for each conversation, which is read without being
    held.
    """
    read = examples.select("conv_id", "position", "text", "loss_start", "loss_end").mapInArrow(
        _read, "conv_id long, position int, n_turns long, turns_sha256 string, reply string, chars long"
    )
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "n_turns", "turns_sha256", "reply", "chars").mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
