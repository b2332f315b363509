"""Find benchmark items inside documents: size-partitioned MinHash containment search, verified exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.llm.row_ids import texts_by_row_id, with_row_id
from trendflow.session import materialize
from trendflow.sources.tables import read_table

#: Words of a shingle, and the share of an item's shingles that a document must hold.
SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Partitions of documents by their number of shingles: upper bound, bands, minima in a band.
SIZE_PARTITIONS = ((1024, 10, 1), (None, 16, 2))
#: A table of more rows than this is joined by a shuffle, not sent to every executor.
BROADCAST_MAX_ROWS = 1_000_000


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> Column:
    """The hashes of a text's word shingles, in order; none for null and for fewer than ``words`` words.

    Words are runs of letters and digits, in lower case.
    """
    runs = F.split(F.lower(text), r"[^\p{L}\p{N}]+")

    def hashes(found: Column) -> Column:
        made = F.transform(F.sequence(F.lit(1), F.size(found) - words + 1), lambda i: F.xxhash64(F.slice(found, i, F.lit(words))))
        return F.when(F.size(found) >= words, made)

    # The words are an element of an array, so that they are split once and not again for each shingle.
    made = F.transform(F.array(F.filter(runs, lambda w: w != "")), hashes)[0]
    return F.coalesce(made, F.array().cast("array<bigint>"))


def _small(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it is known to be small."""
    return F.broadcast(table) if table.count() <= BROADCAST_MAX_ROWS else table


def item_minima(items: DataFrame) -> DataFrame:
    """For each item of ``items`` (item_id, shingles) the shingle that is least under each permutation."""
    permutations = max(bands * rows for _, bands, rows in SIZE_PARTITIONS)
    each = items.select("item_id", F.explode("shingles").alias("shingle")).withColumn("permutation", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))))
    least = F.min_by("shingle", F.xxhash64("shingle", "permutation"))
    return each.groupBy("item_id", "permutation").agg(least.alias("shingle"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (item_id, text) that ``docs`` (doc_id, text) hold: doc_id, item_id, containment.

    Under a random order of shingles an item's least one lies in a document with a
    probability equal to the share of the item that the document holds, however long the
    document is. Chance hits do grow with length, so documents are partitioned by size
    and long ones must hold both minima of some band. An item of which the threshold's
    share is present is missed less than once in 100,000 times. Candidates are then
    verified on all their shingles. Null texts and texts under five words hold nothing and
    are found nowhere; rows that share a doc_id count together; rows without one are left out.
    """
    items = materialize(benchmark.dropna(subset=["item_id"]).select("item_id", F.array_distinct(shingle_hashes("text")).alias("shingles")).filter(F.size("shingles") > 0))
    minima = _small(materialize(item_minima(items)))
    shingles = docs.select("doc_id", shingle_hashes("text").alias("all"))
    hits = shingles.select("doc_id", F.size("all").alias("n"), F.explode("all").alias("shingle")).join(minima, "shingle")
    # Each hit sets one bit, so partial sums of a pair's hits stay one row.
    pairs = hits.groupBy("doc_id", "item_id").agg(F.max("n").alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("permutation"))).alias("held"))
    lower, agrees = 0, F.lit(False)
    for upper, bands, rows in SIZE_PARTITIONS:
        inside = (F.col("n") > lower) & (F.col("n") <= upper if upper else F.lit(True))
        masks = [((1 << rows) - 1) << (band * rows) for band in range(bands)]
        some = F.lit(False)
        for mask in masks:
            some = some | (F.col("held").bitwiseAND(F.lit(mask).cast("long")) == mask)
        agrees = agrees | inside & some
        lower = upper
    candidates = materialize(pairs.filter(agrees).join(F.broadcast(items) if items.count() <= 10_000 else items, "item_id").select("doc_id", "item_id", "shingles"))
    asked = candidates.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shingles")).alias("items"))
    texts = docs.select("doc_id", "text").join(asked, "doc_id").withColumn("own", F.array_distinct(shingle_hashes("text")))
    held = texts.select("doc_id", F.explode(F.transform("items", lambda x: F.struct(x["item_id"].alias("item_id"), (F.size(F.array_intersect(x["shingles"], "own")) / F.size(x["shingles"])).alias("containment")))).alias("x"))
    return held.groupBy("doc_id", "x.item_id").agg(F.max("x.containment").alias("containment")).filter(F.col("containment") >= CONTAINMENT)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``."""
    rows = with_row_id(docs)
    holding = contained_items(texts_by_row_id(rows), benchmark).select(F.col("doc_id").alias("_id")).distinct()
    return rows.join(holding, "_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
