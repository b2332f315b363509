"""JSON-lines files: one object per line, whatever the file extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendflow.operators.decode import CORRUPT, JSON_OPTIONS, with_corrupt_field
from trendflow.operators.json_paths import inferred_paths, schema_from_paths
from trendflow.schemas import RSVP_SCHEMA


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType = RSVP_SCHEMA) -> DataFrame:
    """Read JSON lines with a declared schema; lines that do not fit keep their text in ``_corrupt_record``.

    This is Spark's file reader: unlike the payload scan (``from_json`` per
    line), it reads a line holding an array of objects as one record per
    element and skips a leading byte-order mark.
    """
    reader = spark.read.schema(with_corrupt_field(schema))
    for k, v in JSON_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.json(path)


def infer_json_lines_schema(spark: SparkSession, path: str) -> T.StructType:
    """The merged schema of every line in the files at ``path`` (fields sorted, all nullable).

    A ``_corrupt_record`` string field is included when some line is not one
    JSON object. Only the merged field list reaches the driver.
    """
    lines = spark.read.text(path).select(F.col("value").alias("line")).where(F.col("line") != "")
    return schema_from_paths(inferred_paths(lines).collect())


__all__ = ["read_json_lines", "infer_json_lines_schema", "CORRUPT"]
