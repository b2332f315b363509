"""Running streaming queries and writing their micro-batches exactly once.

Sinks written from ``foreachBatch`` put each micro-batch in its own folder
``batch_id=<id>`` with overwrite, so a batch replayed after a restart (the
checkpoint re-runs an unfinished batch) replaces its own output instead of
adding to it.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# What tasks run travels with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def run_available(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_some(writer: DataStreamWriter, batches: int, poll_seconds: float = 0.2) -> StreamingQuery:
    """Start a query over the available input and stop it after ``batches`` micro-batches.

    The stop may interrupt a batch in progress; its offsets are already
    logged, so a restart on the same checkpoint runs it again.
    """
    query = writer.trigger(availableNow=True).start()
    while query.isActive and len(query.recentProgress) < batches:
        time.sleep(poll_seconds)
    query.stop()
    return query


def start_console(df: DataFrame, checkpoint: str, mode: str = "complete",
                  trigger_seconds: int | None = None) -> StreamingQuery:
    """Print every row of each micro-batch's result to the console, returning the running query."""
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: print_rows(batch, f"batch {batch_id}")))
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType, keep_batch_id: bool = False) -> DataFrame:
    """Everything written by ``write_batch`` under ``path`` (empty with ``schema`` if nothing was)."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    return df if keep_batch_id else df.drop("batch_id")


def print_rows(df: DataFrame, title: str) -> None:
    """Print every row where its task runs; the driver prints only the title and the column names.

    On a cluster the rows are in the executors' output, and none pass through the driver.
    """
    print(f"-------- {title} --------\n{' | '.join(df.columns)}", flush=True)
    shown = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("null")) for c in df.columns)
    df.select(F.concat_ws(" | ", *shown).alias("line")).foreachPartition(_print_lines)


def _print_lines(rows: Iterable[Row]) -> None:
    for row in rows:
        print(row.line)
    sys.stdout.flush()


def print_few(df: DataFrame, title: str) -> None:
    """Print a result of a few rows, in order, on the driver."""
    print(f"-------- {title} --------\n{' | '.join(df.columns)}")
    for row in df.collect():
        print(" | ".join("null" if x is None else str(x) for x in row))


def foreach_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Wrap a batch function so each micro-batch is computed once even when ``fn`` reads it twice."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run
