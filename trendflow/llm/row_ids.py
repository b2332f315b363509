"""Ids for documents that come without one, so that a result can point at their rows too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_id(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``_id``: the doc_id or, where it is null, a number over 2**62 made from the text."""
    stand_in = F.lit(2**62) + F.pmod(F.xxhash64("text"), F.lit(2**61))
    return docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), stand_in))


def texts_by_row_id(rows: DataFrame) -> DataFrame:
    """The result of ``with_row_id`` as (doc_id, text), with ``_id`` as the doc_id."""
    return rows.select(F.col("_id").alias("doc_id"), "text")
