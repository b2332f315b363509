"""Containment search against brute-force shingle sets."""

from __future__ import annotations

import random

from tests.llm.rows import documents
from trendflow.llm.decontamination import contained_items, without_benchmark


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_against_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = {i: say(rng.randint(8, 50)) for i in range(40)} | {90: None, 91: "too short", 92: ""}
    docs = {}
    for i in range(160):
        words = items[i % 40].split()
        if i % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        if i % 5 == 0:
            words = words[:len(words) // 2]
        docs[i] = f"{say(rng.choice((0, 30, 3000)))}. {' '.join(words).upper()}, {say(20)}"
    docs |= {500: None, 501: "", 502: "one two"}
    table = documents(spark, docs)
    benchmark = spark.createDataFrame([*items.items(), (0, items[0])], "item_id long, text string").selectExpr("*", "1 as doc_id", "2 as shingles")
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(table, benchmark).collect()}
    expected = {}
    for d, text in docs.items():
        for i, item in items.items():
            if shingles(item) and (share := len(shingles(item) & shingles(text)) / len(shingles(item))) >= 0.8:
                expected[d, i] = share
    assert found == expected and len(found) > 80
    kept = without_benchmark(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {*docs} - {d for d, _ in expected}


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contained_items(documents(spark, {}), items).count() == 0
    assert contained_items(documents(spark, {1: "a b c d e f"}), items.limit(0)).count() == 0


def test_rows_without_an_id_are_searched_too(spark):
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    docs = documents(spark, [(None, "so a b c d e f"), (None, "a clean text"), (2, "a b c d e f")], extra=False)
    assert [r.text for r in without_benchmark(docs, items).collect()] == ["a clean text"]
