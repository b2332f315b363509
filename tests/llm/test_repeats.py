"""Removal of repeated text against a brute-force search of all 400-byte strings."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from tests.llm.rows import documents
from trendflow.llm.repeats import without_repeats


def brute(rows):
    raw = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[i:i + 400] for _, t in raw for i in range(len(t) - 399))
    out = []
    for d, t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, bytes(c for c, g in zip(t, gone) if not g), sum(gone), spans))
    return sorted(out)


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_against_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr("trendflow.llm.repeats.CROWD", crowd)
    rng = random.Random(4)
    say = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [say(n) for n in (350, 400, 420, 900)]
    texts = [say(rng.choice((10, 300, 900))) + rng.choice(passages) + say(rng.choice((0, 5, 700))) + rng.choice(passages) for _ in range(40)]
    near = say(1500)
    texts += [near[:k] + "X" + near[k + 1:] for k in range(0, 1500, 130)] + [near, near, "ab" * 600, "c" * 399, "c" * 400, "d" * 401, "", None]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, texts[5])]
    found = sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(documents(spark, rows)).collect())
    assert found == brute(rows)


def test_empty_table(spark):
    assert without_repeats(documents(spark, {})).count() == 0


def test_room_for_shuffles(spark):
    """Texts pass through one shuffle, though their stretches and what is removed are both joined to them."""
    def shuffled():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {f: f.stat().st_size for d in folders for f in Path(d.getPath()).rglob("shuffle_*.data")}

    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passages = [say(150) for _ in range(50)]
    texts = [f"{say(200)} {rng.choice(passages)} {say(200)}" for _ in range(1500)]
    docs = documents(spark, dict(enumerate(texts)))
    before = shuffled()
    assert without_repeats(docs).filter("n_removed > 0").count() == len(texts)
    size = sum(n for f, n in shuffled().items() if f not in before)
    assert 0 < size < 1.5 * sum(map(len, texts)), size / sum(map(len, texts))
