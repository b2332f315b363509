"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendflow.session import materialize
from trendflow.sources.tables import read_table

#: Labelled rows that a model is fitted on at most, chosen by a hash of their doc_id.
MAX_TRAINING_ROWS = 20_000
#: Word beginnings of these lengths make up the lexicon, so that inflected forms count.
STEM_LENGTHS = (4, 6)
MAX_STEMS = 1000
#: Pronouns and forms that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine deinen ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Words on either side in which a second-person form counts as near.
NEAR = 5
#: Signs that stand in for letters in disguised words.
DISGUISES = str.maketrans("013457@$!*", "oieastasii")
WORD = re.compile(r"\w+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[013457@$!*]+[^\W\d_]+)+")


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted lexicon (word beginning to weight), trees and calibration; no trees if the labels had one class."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """Lexicon, address, capital, punctuation and disguise figures of one whole text."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    four, six = STEM_LENGTHS
    hits = [i for i, w in enumerate(words) if w[:four] in lexicon or w[:six] in lexicon]
    disguised = DISGUISED.findall(lower)
    uncovered = sum(w.translate(DISGUISES)[:four] in lexicon for w in disguised)
    weights = [max(lexicon.get(words[i][:four], 0.0), lexicon.get(words[i][:six], 0.0)) for i in hits]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, chars = len(words) or 1, len(text) or 1
    capitals = sum(map(str.isupper, text)) if not text.isascii() else len(text.translate(_NOT_CAPITALS))
    return [log1p(len(words)), log1p(len(hits)), len(hits) / n, max(weights, default=0.0), sum(weights) / n, near / n, float(near > 0),
            capitals / chars, text.count("!") / chars, text.count("?") / chars, (text.count(",") + text.count(".")) / chars, len(disguised) / n, log1p(uncovered)]


_NOT_CAPITALS = {c: None for c in range(128) if not 65 <= c <= 90}


def with_features(docs: DataFrame, lexicon: dict[str, float], *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and its texts' features as a vector."""
    fields = docs.select(*columns).schema

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [features(x.as_py(), lexicon) for x in batch.column("text")]
            yield pa.record_batch([*(batch.column(c) for c in columns), pa.array(made, pa.list_(pa.float64()))], [*columns, "dense"])

    schema = fields.add("dense", T.ArrayType(T.DoubleType()))
    return docs.select(*columns, "text").mapInArrow(compute, schema).withColumn("features", array_to_vector("dense")).drop("dense")


def fit_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that toxic texts of ``labelled`` (text, label) hold far more often than others, with their log odds."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = labelled.select("label", F.explode(F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(*(F.substring(w, 1, n) for n in STEM_LENGTHS)))))).alias("stem"))
    totals = labelled.agg(F.sum("label").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = totals.t or 0, totals.n - (totals.t or 0)
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1))
    counted = stems.filter(F.length("stem") >= min(STEM_LENGTHS)).groupBy("stem").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    best = counted.filter("t >= 3").withColumn("odds", odds).filter("odds > 2").orderBy(F.desc(F.col("odds") * F.sqrt("t")), "stem").limit(MAX_STEMS)
    return {r.stem: r.odds for r in best.collect()}


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on ``labelled`` (doc_id, text, label 0 or 1), on ``max_rows`` of them at most.

    Three quarters of the rows give the lexicon and the trees, the rest the calibration.
    Rows with a null text or label are left out.
    """
    rows = labelled.select("doc_id", "text", F.col("label").cast("double").alias("label")).dropna()
    return _fit(rows.join(F.broadcast(_sample(rows, max_rows)), "doc_id", "left_semi"))


def _sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` doc_ids, chosen by their hash without moving any text."""
    return rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def _fit(rows: DataFrame) -> ToxicityModel:
    rows = materialize(rows.repartition(8, "doc_id"))
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0
    lexicon = fit_lexicon(rows.filter(~held))
    data = materialize(with_features(rows, lexicon, "doc_id", "label"))
    if data.select("label").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None)
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, minInstancesPerNode=5, seed=1, checkpointInterval=-1).fit(data.filter(~held))
    calibration = IsotonicRegression(featuresCol="raw").fit(_raw(trees, data.filter(held)))
    return ToxicityModel(lexicon, trees, calibration)


def _raw(trees: GBTClassificationModel, data: DataFrame) -> DataFrame:
    return trees.transform(data).withColumn("raw", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) as doc_id, score (0 to 1) and predicted (1 from 0.5 up).

    Whole texts are read. Null and empty texts score like a text without words; a model
    without trees scores 0. Repeated rows and equal texts get equal scores.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    scored = _raw(model.trees, with_features(docs, model.lexicon, "doc_id"))
    # The uncalibrated score breaks ties on the calibration's steps without crossing 0.5.
    calibrated = model.calibration.transform(scored).select("doc_id", "raw", F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias("step"))
    score = F.when(F.col("step") >= 0.5, F.greatest(F.lit(0.5), 0.999 * F.col("step") + 0.001 * F.col("raw"))).otherwise(0.999 * F.col("step") + 0.0009 * F.col("raw"))
    return calibrated.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def fit_on_table(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks, without the held-out fifth."""
    known = labels.filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    known = known.dropna().withColumn("label", F.col("label").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS)
    return _fit(docs.select("doc_id", "text").dropna().join(F.broadcast(known), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity by a model fitted on the labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_on_table(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
