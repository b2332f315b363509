"""The permutation index against brute force."""

from __future__ import annotations

import numpy as np

from trendflow.llm.neighbours import nearest_neighbours


def brute(rows, k):
    rows = [(i, np.array(v, float)) for i, v in rows]
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            near = sorted((-(v * w).sum(), j) for j, w in rows if j != i)[:k]
            out[i] = [j for _, j in near]
    return out


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr("trendflow.llm.neighbours.INDEX_BLOCK", 1500)
    monkeypatch.setattr("trendflow.llm.neighbours.QUERY_BLOCK", 60)
    rng = np.random.default_rng(3)
    made = rng.normal(size=(4000, 16)).astype(np.float32)
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    made[100:160] = made[100]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").selectExpr("*", "1 as rank", "2 as class_id", "3 as v")
    found = {}
    for r in nearest_neighbours(table, k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = brute(rows, 20)
    assert found.keys() == expected.keys()
    assert all(len(x) == 20 for x in found.values())
    assert found[100] == expected[100] == [*range(101, 121)]
    assert found[120] == expected[120] == [*range(100, 120)]
    assert np.mean([len({*found[q]} & {*expected[q]}) / 20 for q in expected]) >= 0.9


def test_few_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert nearest_neighbours(spark.createDataFrame([], schema)).count() == 0
    few = nearest_neighbours(spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], schema)).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in few] == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
