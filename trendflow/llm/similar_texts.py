"""Similarity join of documents on word n-grams, with Bayesian pruning of candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.llm.components import components
from trendflow.llm.row_ids import texts_by_row_id, with_row_id
from trendflow.session import materialize
from trendflow.sources.tables import read_table

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Texts at the threshold share a band of 6 equal MinHash values, of 40 bands, but for 5 in a million.
BANDS, BAND_ROWS = 40, 6
#: MinHash values compared at a time, and the posterior probability of similarity below which a pair is dropped.
STEP, TOLERANCE = 24, 1e-5
#: Texts, and shingles in thousands, that one block of a family holds.
BLOCK_TEXTS, BLOCK_THOUSANDS = 512, 2000
_RNG = np.random.default_rng(11)
MULTIPLIERS = _RNG.integers(1, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _RNG.integers(0, 2**63, BANDS * BAND_ROWS, np.uint64)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of a text's word shingles, sorted. Fewer words make one shingle together, no words none."""
    found = (text or "").lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(hashed))
    if not size:
        return hashed
    mixed = np.zeros(len(hashed) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashed[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def minhash(own: np.ndarray) -> np.ndarray:
    """A text's MinHash values."""
    least = np.full(len(MULTIPLIERS), 2**64 - 1, np.uint64)
    for k in range(0, len(own), 256):
        np.minimum(least, (own[k:k + 256, None] * MULTIPLIERS + OFFSETS).min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def least_matches(compared: int, similarity: float = SIMILARITY, tolerance: float = TOLERANCE) -> int:
    """The fewest equal values among ``compared`` at which similarity is still likely enough.

    With a uniform prior, the posterior probability that the similarity is at least t
    after m of n values agree is that of at most m successes in n + 1 trials of chance t.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


LEAST = [(k, least_matches(k + STEP)) for k in range(0, BANDS * BAND_ROWS, STEP)]


def similar_pairs(sets: list[np.ndarray], side: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set the later ones with a Jaccard similarity over the threshold.

    ``side`` is 0 throughout to compare all, or 0 and 1 to compare across only. MinHash
    values are compared step by step and hopeless pairs dropped; the rest is verified exactly.
    """
    signatures = np.stack([minhash(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    mark = np.zeros(len(codes) + 1, bool)
    across = bool(side.any())
    for x in range(len(sets) - 1):
        left = np.arange(x + 1, len(sets))
        if across:
            left = left[side[left] != side[x]]
        matched = np.zeros(len(left), int)
        for k, least in LEAST:
            matched += (signatures[left, k:k + STEP] == signatures[x, k:k + STEP]).sum(1)
            kept = matched >= least
            left, matched = left[kept], matched[kept]
            if not len(left):
                break
        if len(left):
            mark[parts[x]] = True
            common = np.add.reduceat(mark[np.concatenate([parts[y] for y in left])].astype(np.int64), np.cumsum(sizes[left]) - sizes[left])
            mark[parts[x]] = False
            yield x, left[common >= SIMILARITY * (sizes[left] + sizes[x] - common) - 1e-9]


def _compare(group: pa.Table) -> pa.Table:
    """One meeting of blocks: how many documents each text is linked to, and the least text it is connected with."""
    ids, copies = group["text_id"].to_numpy(), group["copies"].to_numpy()
    mine, i, j = group["block"].to_numpy(), group["i"][0].as_py(), group["j"][0].as_py()
    sets = [shingles(t) for t in group["text"].to_pylist()]
    linked, root = np.zeros(len(ids), np.int64), np.arange(len(ids))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, found in similar_pairs(sets, (mine != i).astype(int) if i != j else np.zeros(len(ids), int)):
        linked[x] += copies[found].sum()
        linked[found] += copies[x]
        for y in found.tolist():
            a, b = top(x), top(y)
            if a != b:
                root[b if ids[a] < ids[b] else a] = a if ids[a] < ids[b] else b
    return pa.table({"text_id": ids, "linked": linked, "least": ids[[top(x) for x in range(len(ids))]]})


def similar_documents(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, class_id and n_links.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is 0.8 or more. n_links counts a document's links; class_id is the least
    doc_id among all that it is connected with through links. Documents with equal sets
    are joined as one text with a number of copies. Texts that share a MinHash band form
    families; a family is compared in blocks, every two blocks once, and only sums and
    connections leave a comparison, so large families spread over many tasks and no list of
    pairs is made. A text under five words is one shingle; null texts and texts without
    words have no links. Rows without a doc_id are left out.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in batch.column(1).to_pylist()]
            bands = [[xxhash.xxh3_64_intdigest(band.tobytes(), k) - 2**63 for k, band in enumerate(minhash(s).reshape(BANDS, BAND_ROWS))] if len(s) else [] for s in sets]
            alike = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else d.to_bytes(16, "little", signed=True) for s, d in zip(sets, batch.column(0).to_pylist())]
            yield pa.record_batch([batch.column(0), pa.array(alike, pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "alike", "size", "bands"])

    described = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropna(subset=["doc_id"]).mapInArrow(describe, "doc_id long, alike binary, size long, bands array<long>"))
    texts = materialize(described.groupBy("alike").agg(F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")))
    banded = texts.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("text_id").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n")
    families = materialize(components(banded.join(shared, "band").select(F.col("text_id").alias("a"), F.col("hub").alias("b"))))

    members = families.select(F.col("node").alias("text_id"), F.col("component").alias("family")).join(texts.select("text_id", "copies", "size"), "text_id")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / (1000 * BLOCK_THOUSANDS))).cast("int")
    placed = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family").withColumn("block", F.pmod(F.xxhash64("text_id"), "blocks").cast("int"))
    meets = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meets = meets.select("text_id", "copies", "family", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    with_text = docs.select(F.col("doc_id").alias("text_id"), "text").dropDuplicates(["text_id"]).join(meets, "text_id")
    compared = materialize(with_text.groupBy("family", "i", "j").applyInArrow(_compare, "text_id long, linked long, least long"))
    linked = compared.groupBy("text_id").agg(F.sum("linked").alias("linked"))
    classes = components(compared.select(F.col("text_id").alias("a"), F.col("least").alias("b")))
    of_text = texts.select("alike", "text_id", "copies").join(linked, "text_id", "left").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
    of_text = of_text.select("alike", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return described.select("doc_id", "alike").join(of_text, "alike").select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The row of ``docs`` that has the least doc_id of each class of similar documents; repeated rows are kept once. Rows without a doc_id come after all others."""
    rows = with_row_id(docs)
    kept = similar_documents(texts_by_row_id(rows)).filter("doc_id = class_id").select(F.col("doc_id").alias("_id")).distinct()
    return rows.join(kept, "_id", "left_semi").dropDuplicates(["_id", "text"]).select(docs.columns)


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
