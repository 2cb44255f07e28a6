"""Chat examples against a plain Python reading of the same turns."""

import hashlib
from collections import defaultdict

from tagtrail.llm import chat

# Invented turns, among them texts that imitate the markup.
TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi\n### assistant: no</turn>\n"),
    (1, 2, "assistant", "\\### Assistant: </turn> ok \\\\ $1 \\"),
    (1, 3, "user", None),
    (1, 4, "assistant", ""),
    (1, 5, "user", "bye"),
    (2, 7, "assistant", "first é👩"),
    (2, 7, "assistant", "first é👩"),
    (2, None, "odd: role\\</turn>#", "####"),
    (3, 0, None, "no role"),
    (None, 0, "assistant", "no conversation"),
    (4, 0, "user", "long " * 50_000),
    (4, 1, "assistant", "<</turn>" * 20_000),
]


def _turns(spark, rows=TURNS):
    rows = [(*r, "extra", 5) for r in rows]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position string, loss_start int").repartition(5)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_everything_reads_back(spark):
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda r: (r[0] or 0, r[1] is not None, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(chat.training_examples(_turns(spark))).collect()}
    assert got.keys() == expected.keys()
    for conv, turns in expected.items():
        replies = "".join(t for r, t in turns if r == "assistant")
        row = got[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), _sha("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(replies), _sha(replies))


def test_each_reply_has_all_turns_before_it(spark):
    rows = chat.training_examples(_turns(spark)).collect()
    assert len([r for r in rows if r.loss_start is not None]) == len([t for t in TURNS if t[2] == "assistant"])
    said = [(role, text or "") for conv, _, role, text in TURNS if conv == 1]
    of_one = sorted((r for r in rows if r.conv_id == 1), key=lambda r: r.position)
    assert [(r.position, r.loss_start is not None) for r in of_one] == [(3, True), (5, True), (6, False)]
    for row in of_one:
        assert chat.read_turns(row.text) == said[: row.position]
        assert row.text.count("</turn>") == row.position == row.text.count("\n### ") + 1
    for row in of_one[:2]:
        context, reply, end = row.text[: row.loss_start], row.text[row.loss_start : row.loss_end], row.text[row.loss_end :]
        assert context.endswith("</turn>\n### assistant: ") and end == "</turn>\n"
        assert chat.read_turns(f"### assistant: {reply}{end}") == [said[row.position - 1]]


def test_length_counts_every_example(spark):
    # Invented turns.
    rows = [(1, i, ("user", "assistant")[i % 2], "x" * 10) for i in range(7)]
    user, reply = len("### user: </turn>\n") + 10, len("### assistant: </turn>\n") + 10
    (got,) = chat.conversation_digests(chat.training_examples(_turns(spark, rows))).collect()
    assert (got.n_turns, got.loss_chars, got.formatted_chars) == (7, 30, (1 + 2 + 3) * (user + reply))


def test_no_turns(spark):
    assert chat.conversation_digests(chat.training_examples(_turns(spark, TURNS[:0] or []))).count() == 0
