"""Approximate per-window counts with a count-min sketch, built from DataFrame operations.

Each window gets a sketch of ``depth`` rows by ``width`` counters. A mention
adds one to one counter per row, chosen by a seeded hash of its key. A key's
estimate is the smallest of its counters: never below the true count, and
above it by more than ``eps * W`` (``W`` = the window's mentions) with
probability at most ``exp(-depth)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sketch_shape(eps: float, confidence: float) -> tuple[int, int]:
    """(width, depth) giving error ``eps * W`` with probability ``confidence``."""
    return math.ceil(math.e / eps), max(1, math.ceil(math.log(1.0 / (1.0 - confidence))))


def _bucketed(counts: DataFrame, key: str, width: int, depth: int, seed: int) -> DataFrame:
    rows = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row"))
    return rows.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key), F.col("_row"), F.lit(seed)), F.lit(width)))


def estimate_counts(mentions: DataFrame, window_col: str = "window_start", key: str = "urlkey",
                    eps: float = 0.001, confidence: float = 0.99, seed: int = 17) -> DataFrame:
    """One row per window and key seen, with the sketch estimate ``n_est``.

    Mentions are counted per window and key once; both the sketch and the keys to look up in it
    come from those counts, so the mentions are neither copied nor read twice.
    """
    width, depth = sketch_shape(eps, confidence)
    counts = mentions.groupBy(window_col, key).agg(F.count(F.lit(1)).alias("_n"))
    cells = _bucketed(counts, key, width, depth, seed)
    sketch = cells.groupBy(window_col, "_row", "_bucket").agg(F.sum("_n").alias("_c"))
    joined = cells.drop("_n").join(sketch, [window_col, "_row", "_bucket"])
    return joined.groupBy(window_col, key).agg(F.min("_c").alias("n_est"))


def heavy_hitters(mentions: DataFrame, k: int = 10, window_col: str = "window_start", key: str = "urlkey",
                  tracked: int = 10_000) -> DataFrame:
    """About the ``k`` most frequent keys of each window with their estimated counts ``n_est``.

    Each window has a frequent-items sketch of at most ``tracked`` keys. An estimate is never
    below the true count, and above it by less than 4 / ``tracked`` of the window's mentions.
    """
    top = mentions.groupBy(window_col).agg(F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(tracked)).alias("_top"))
    return top.select(window_col, F.explode("_top").alias("_t")).select(
        window_col, F.col("_t.item").alias(key), F.col("_t.count").alias("n_est"))
