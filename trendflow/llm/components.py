"""Connected components of large graphs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendflow.session import materialize


def _least(edges: DataFrame) -> DataFrame:
    """Each node ``a`` with the least node among itself and its partners."""
    return edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (a, b: long) as node and component, the component's least node.

    Every round replaces each node's edges by edges to its least partner (first towards
    greater nodes, then towards smaller ones), so the graph becomes a set of stars in a
    number of rounds that grows with the logarithm of its size. Edges are counted and
    joined, never gathered; each round's edges are stored.
    """
    edges = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least(both), "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
        edges = materialize(small.filter("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
