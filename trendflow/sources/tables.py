"""Stored Parquet tables, read in batch or as a file stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    """The path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_location(path: str) -> tuple[str, str | None]:
    """Where a file stream should look for ``path``: ``(folder, file-name filter)``.

    A stream source watches a folder. A table stored as one local file is
    watched through its folder with a filter on its name; a folder (the usual
    layout on a cluster) is watched as it is.
    """
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return os.path.dirname(local) or ".", os.path.basename(local)
    return path, None


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (one file or a folder of files) as a stream with a declared schema."""
    folder, name = stream_location(path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with a declared schema.

    The table may be one Parquet file or a folder of them; new files added to
    a folder arrive as new micro-batches.
    """
    return read_parquet_stream(spark, table_path(folder, name), schema, max_files_per_trigger)
