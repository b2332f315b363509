"""Counts after edits against whole new encodings, and roles recovered from made-up transcripts."""

from __future__ import annotations

import random

from tests.llm.rows import documents
from trendflow.llm.edited_counts import edited_token_counts
from trendflow.llm.encoding import Encoder, read_tokenizer
from trendflow.llm.transcripts import chat_turns, fit_speakers

EDITS = "doc_id long, edit_no int, start int, length int, replacement string"


def test_counts_after_edits_equal_new_encodings(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["the", "cat's", "e\n", "", "12,5", "naïve"], k=rng.choice((0, 1, 9, 200)))) for i in range(60)} | {90: None, 91: ""}
    edits, after = [], {i: t or "" for i, t in texts.items()}
    for n in range(400):
        i, length, new = rng.choice([*texts]), rng.choice((0, 1, 8, 60)), rng.choice(("", " ", "x", " new words ", "\n\n", "é"))
        start = rng.randint(0, len(after[i]) + 2)
        edits.append((i, n, start, length, new))
        start = min(start, len(after[i]))
        after[i] = after[i][:start] + new + after[i][start + length:]
    counts = {i: len(x) for i, x in zip(after, Encoder(read_tokenizer()).encode([*after.values()]))}
    found = edited_token_counts(documents(spark, texts), spark.createDataFrame([*edits, (777, 1, 0, 0, "x")], EDITS))
    assert {r.doc_id: r.n_tokens for r in found.collect()} == counts
    assert edited_token_counts(documents(spark, {}), spark.createDataFrame([], EDITS)).count() == 0


def test_roles_are_recovered(spark, monkeypatch):
    monkeypatch.setattr("trendflow.llm.transcripts.BLOCK_LINES", 7)
    rng = random.Random(1)
    rows, truth = [], {}
    for conv in range(60):
        line_no = 0
        for turn in range(rng.choice((2, 4, 9))):
            role = ("user", "assistant")[turn % 2]
            mark = "" if turn and rng.random() < 0.1 else f"{role.title()}: "
            said = [mark + ("Why so?" if role == "user" else "Because. " * 20)] + ["It goes on " * 12] * (rng.choice((0, 3)) if role == "assistant" else 0)
            for k, line in enumerate(said):
                rows.append((conv, turn, k, role, line, line_no))
                truth[conv, line_no] = role
                line_no += 1
    lines = spark.createDataFrame(rows, "conv_id long, turn int, line_in_turn int, role string, line string, line_no int")
    model = fit_speakers(lines)
    turns = chat_turns(lines.selectExpr("conv_id", "line_no", "line", "1 as block", "2 as seen"), model).collect()
    right = sum(truth[t.conv_id, t.first_line] == t.role for t in turns)
    assert right >= 0.95 * len(turns) and abs(len(turns) - len({(r[0], r[1]) for r in rows})) <= 0.05 * len(turns)
    assert all(t.rendered == f"<|{t.role}|>\n{t.text}\n<|end|>\n" and not t.text.startswith(("User:", "Assistant:")) for t in turns)
    odd = spark.createDataFrame([(1, 0, None), (None, 1, "x"), (2, None, "y")], "conv_id long, line_no int, line string")
    assert [(t.conv_id, t.text) for t in chat_turns(odd, model).collect()] == [(1, "")]
    assert chat_turns(odd.limit(0), model).count() == 0
