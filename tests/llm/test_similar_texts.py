"""The similarity join against all pairs compared by brute force, and components against a plain search."""

from __future__ import annotations

import random

import pytest

from tests.llm.rows import documents
from trendflow.llm.components import components
from trendflow.llm.similar_texts import one_of_each_class, similar_documents


def brute(docs):
    def shingle_set(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingle_set(t) for i, t in docs.items()}
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in classes:
                classes[x] = i
                todo += links[x]
    return {(i, classes[i], len(links[i])) for i in sets}


@pytest.mark.parametrize("block", [512, 7])
def test_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("trendflow.llm.similar_texts.BLOCK_TEXTS", block)
    rng = random.Random(2)
    docs = {}
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice((6, 60, 300)))]
        for _ in range(rng.choice((1, 3, 20))):
            words = [*base]
            for _ in range(rng.choice((0, 0, 1, 2, 6))):
                words[rng.randrange(len(words))] = "edit"
            docs[len(docs) * 3 + 1] = " ".join(words)
    docs |= {1000: None, 1001: "", 1002: "one two", 1003: "One  two", 1004: " ", 1005: "word " * 20000}
    table = documents(spark, docs)
    assert {tuple(r) for r in similar_documents(table).collect()} == brute(docs)
    if block == 7:
        kept = one_of_each_class(table)
        assert kept.columns == table.columns
        assert {r.doc_id for r in kept.collect()} == {c for _, c, _ in brute(docs)}


def test_empty_table(spark):
    assert similar_documents(documents(spark, {})).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(300, 300), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {200: 200, 201: 200}


def test_repeated_rows_are_kept_once(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text + " more", "b"), (3, "another text", "c")], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.source) for r in one_of_each_class(docs).collect()) == [(1, "a"), (3, "c")]


def test_rows_without_an_id_are_compared_too(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = documents(spark, [(1, text), (None, text + " more"), (None, "a text of its own"), (None, "a text of its own"), (None, "another one")], extra=False)
    assert sorted((r.doc_id or 0, r.text) for r in one_of_each_class(docs).collect()) == [(0, "a text of its own"), (0, "another one"), (1, text)]
