"""Small made-up document tables for the tests of this folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string"


def documents(spark: SparkSession, texts: dict[int, str | None] | list[tuple], extra: bool = True) -> DataFrame:
    """Rows (doc_id, text), with further columns whose names operators may use themselves."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    docs = spark.createDataFrame(rows, DOCS)
    if not extra:
        return docs
    return docs.selectExpr("*", "doc_id as start", "'x' as id", "text as ids", "doc_id as class_id", "1 as n", "cast(null as string) as source", "doc_id % 2 as score")
