"""Prepare the documents table for training: filter, deduplicate, decontaminate, redact and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result is stored
and read again as the next stage's documents. All but the last keep the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.llm import decontamination, packing, personal_data, similar_texts, toxicity
from trendflow.llm.row_ids import texts_by_row_id, with_row_id
from trendflow.session import run_folder
from trendflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity model, fitted on the labels, does not reject."""
    model = toxicity.fit_on_table(docs, read_table(spark, data_dir, "labels"))
    rows = with_row_id(docs)
    rejected = toxicity.score_toxicity(texts_by_row_id(rows), model).filter("predicted = 1").select(F.col("doc_id").alias("_id")).distinct()
    return rows.join(rejected, "_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return similar_texts.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their personal data replaced and their lengths brought up to date."""
    redacted = personal_data.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns) if "n_chars" in docs.columns else redacted


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequences' pieces with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is stored under the shared work folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
