"""Sketch estimates stay within their error bounds against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from trendflow.plans import approx as A
from trendflow.plans import rsvp_trends as R


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_count_estimates_within_bounds(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    exact = R.tumbling_topic_counts(spark, folder).select("window_start", "urlkey", "n")
    totals = exact.groupBy("window_start").agg(F.sum("n").alias("W"))
    est = A.approx_topic_counts_per_minute(spark, folder)
    e = est.select(F.col("window_start").alias("w2"), F.col("urlkey").alias("k2"), "n_est")
    cond = (exact["window_start"] == e["w2"]) & exact["urlkey"].eqNullSafe(e["k2"])
    both = exact.join(e, cond, "full_outer").join(totals, "window_start")
    rows = both.collect()
    assert all(r.n is not None and r.n_est is not None for r in rows)
    assert all(r.n_est >= r.n for r in rows)
    within = sum(r.n_est <= r.n + 0.001 * r.W for r in rows)
    assert within >= 0.99 * len(rows)


def test_heavy_hitters_within_bounds(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    exact = {(r.window_start, r.urlkey): r.n for r in R.tumbling_topic_counts(spark, folder).collect()}
    per_window = {}
    for (w, k), n in exact.items():
        per_window.setdefault(w, []).append((k, n))
    got = {}
    for r in A.approx_top10_topics_per_minute(spark, folder).collect():
        got.setdefault(r.window_start, []).append((r.urlkey, r.n_est))
    assert set(got) == set(per_window)
    for w, rows in per_window.items():
        total = sum(n for _, n in rows)
        counts = sorted((n for _, n in rows), reverse=True)
        n10 = counts[9] if len(counts) >= 10 else 0
        reported = dict(got[w])
        assert len(reported) == min(10, len(rows))
        for k, n_est in reported.items():
            n = exact[(w, k)]
            assert n >= n10 - 0.001 * total and n <= n_est <= n + 0.001 * total
        for k, n in rows:
            if n > n10 + 0.001 * total:
                assert k in reported
