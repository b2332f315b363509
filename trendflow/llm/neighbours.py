"""Approximate nearest neighbours by a permutation index."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendflow.session import materialize
from trendflow.sources.tables import read_table

#: Pivots, drawn from the indexed vectors by hash, and how many of them, nearest first, stand for a vector.
PIVOTS, PREFIX = 128, 32
#: The share of each index block that is reranked exactly, nearest by footrule first, and the least number.
RERANKED, LEAST_RERANKED = 0.3, 500
#: Distinct vectors of one index block, and query vectors of one query block.
INDEX_BLOCK, QUERY_BLOCK = 8192, 4096


class PermutationIndex:
    """One block of vectors, posted in the inverted files of their nearest pivots."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int):
        self._vectors, self._pivots, self._prefix = vectors, pivots, min(prefix, len(pivots))
        nearest = self._nearest(vectors)
        owner = np.repeat(np.arange(len(vectors)), self._prefix)
        rank = np.tile(np.arange(self._prefix), len(vectors))
        order = np.argsort(nearest.ravel(), kind="stable")
        ends = np.searchsorted(nearest.ravel()[order], np.arange(len(pivots) + 1))
        self._postings = [(owner[order[a:b]], rank[order[a:b]]) for a, b in zip(ends[:-1], ends[1:])]

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self._pivots.T), 1, kind="stable")[:, :self._prefix]

    def search(self, queries: np.ndarray, k: int, reranked: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the positions and inner products of the ``k`` nearest among the ``reranked`` best by footrule."""
        found = []
        for query, pivots in zip(queries, self._nearest(queries)):
            # Footrule distance with absent pivots at rank ``prefix``, less what is the same for all vectors.
            near = np.zeros(len(self._vectors), np.int32)
            for own, pivot in enumerate(pivots):
                at, rank = self._postings[pivot]
                near[at] += 2 * (self._prefix - np.maximum(own, rank))
            best = np.argpartition(-near, reranked - 1)[:reranked] if reranked < len(near) else np.arange(len(near))
            score = (self._vectors[best] * query).sum(1)
            top = np.lexsort((best, -score))[:k]
            found.append((best[top], score[top]))
        return found


def nearest_neighbours(vectors: DataFrame, is_query: str = "vec_id % 20 = 0", k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows of ``vectors`` (vec_id, embedding) for each row that ``is_query`` selects.

    Nearness is the inner product in double precision; ties go to the smaller vec_id.
    Returns query_id, rank (from 1), vec_id and score; fewer rows if there are fewer
    candidates. Vectors that are null, zero, hold null or non-finite parts or differ in
    length from most take no part. Equal vectors are indexed once, with the k + 1 smallest
    ids, which are all that any query can need. Query blocks meet index blocks, and each
    meeting returns k + 1 vectors for a query at most.
    """
    spark = vectors.sparkSession
    parts = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("v")).filter(~bad & F.exists("v", lambda x: x != 0))
    usual = usable.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], schema)
    usable = usable.filter(F.size("v") == usual.d).withColumn("v", F.transform("v", lambda x: x + F.lit(0.0)))

    smallest = usable.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))).filter(F.col("n") <= k + 1)
    classes = materialize(smallest.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("class_id", F.col("ids")[0]))
    asked = materialize(usable.filter(is_query).join(classes.select("v", "class_id"), "v").select(F.col("vec_id").alias("query_id"), "class_id"))
    pivots = np.array([r.v for r in classes.select("v").orderBy(F.xxhash64("v"), "class_id").limit(PIVOTS).collect()])

    index_blocks = classes.count() // INDEX_BLOCK + 1
    query_classes = classes.join(asked.select("class_id").distinct(), "class_id", "left_semi")
    query_blocks = query_classes.count() // QUERY_BLOCK + 1
    
    def block(n: int, salt: str) -> Column:
        return F.pmod(F.xxhash64("class_id", F.lit(salt)), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = classes.select("class_id", "v", block(index_blocks, "index").alias("i"), each(query_blocks).alias("q"))
    queries = query_classes.select(F.col("class_id").alias("query_class"), F.col("v").alias("w"), block(query_blocks, "query").alias("qb"), each(index_blocks).alias("ib"))

    def search(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_class", "class_id", "score"]
        if own.empty or asking.empty:
            return pd.DataFrame({c: [] for c in columns})
        own = own.sort_values("class_id")
        index = PermutationIndex(np.stack(own["v"]), pivots, PREFIX)
        found = index.search(np.stack(asking["w"]), k + 1, max(LEAST_RERANKED, int(RERANKED * len(own))))
        ids = own["class_id"].to_numpy()
        return pd.DataFrame({"query_class": np.repeat(asking["query_class"].to_numpy(), [len(at) for at, _ in found]),
                             "class_id": ids[np.concatenate([at for at, _ in found])], "score": np.concatenate([s for _, s in found])})

    found = indexed.groupBy("i", "q").cogroup(queries.groupBy("ib", "qb")).applyInPandas(search, "query_class long, class_id long, score double")
    rows = found.join(classes.select("class_id", "ids"), "class_id").select("query_class", "score", F.explode("ids").alias("vec_id"))
    first = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    best = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    lists = best.groupBy("query_class").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    answered = asked.join(lists, F.col("class_id") == F.col("query_class")).select("query_id", F.posexplode(others).alias("at", "x"))
    return answered.select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
