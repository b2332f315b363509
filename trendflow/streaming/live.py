"""The rolling top ten on live processing time.

Every micro-batch (one per ``batch_seconds`` of processing time) counts its strictly decoded
US mentions per topic. Every ``slide_seconds`` since the job's start, whether or not messages
arrive, the counts of the micro-batches that ended in the last ``window_seconds`` are
gathered, unsummed, and the ``k`` largest are printed as ``word, count``. Each window reads
only the saved counts of its own batches, so a long-running job does not slow down.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendflow.operators import mentions as M
from trendflow.operators import validate as V
from trendflow.streaming.runner import print_few, read_batches, write_batch

COUNT_SCHEMA = T.StructType([T.StructField("urlkey", T.StringType()), T.StructField("n", T.LongType()),
                             T.StructField("batch_id", T.LongType())])
WINDOW_SCHEMA = T.StructType([T.StructField("window_end", T.TimestampType()),
                              T.StructField("position", T.IntegerType()),
                              T.StructField("word", T.StringType()), T.StructField("count", T.LongType()),
                              T.StructField("batch", T.LongType())])


def window_rows(batch_counts: DataFrame, k: int, window_end: dt.datetime) -> DataFrame:
    """The ``k`` largest of one window's per-batch counts, numbered from 1."""
    order = [F.col("n").desc(), F.col("urlkey").asc_nulls_last(), F.col("batch_id").asc()]
    top = batch_counts.orderBy(*order).limit(k)
    return top.select(F.lit(window_end).cast("timestamp").alias("window_end"),
                      F.row_number().over(Window.orderBy(*order)).alias("position"),
                      F.col("urlkey").alias("word"), F.col("n").alias("count"),
                      F.col("batch_id").cast("long").alias("batch"))


def run_rolling_top10(messages: DataFrame, checkpoint: str, out: str, live: bool = True, batch_seconds: int = 1,
                      window_seconds: int = 10, slide_seconds: int = 5, k: int = 10, country: str = "us",
                      stop_after: int | None = None) -> DataFrame:
    """Run the job until it is stopped, or until it has printed ``stop_after`` windows.

    With ``live=False`` it processes what is available now and ends with the window under way.
    Returns every window's rows printed so far.
    """
    spark = messages.sparkSession
    batches_path, windows_path = f"{out}/batches", f"{out}/windows"
    ended: dict[int, float] = {}  # micro-batches of the last window, and when they ended

    def emit(end: float) -> None:
        for batch_id in [b for b, at in ended.items() if at <= end - window_seconds]:
            del ended[batch_id]
        own = [f"{batches_path}/batch_id={b}" for b, at in [*ended.items()] if at <= end]
        counts = spark.read.option("basePath", batches_path).parquet(*own) if own else spark.createDataFrame([], COUNT_SCHEMA)
        moment = dt.datetime.fromtimestamp(end, dt.timezone.utc)
        rows = window_rows(counts, k, moment)
        write_batch(rows, windows_path, int(1000 * end))
        print_few(rows.select("word", "count"), f"window ending {moment.isoformat()}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = V.strict_check(batch, ["partition", "offset"])
        mentions = M.in_country(V.strict_mentions(checked, ["partition", "offset"]), country)
        write_batch(mentions.groupBy("urlkey").agg(F.count(F.lit(1)).alias("n")), batches_path, batch_id)
        ended[batch_id] = time.time()

    writer = (messages.writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    end, printed, over = time.time(), 0, False
    query = (writer.trigger(processingTime=f"{batch_seconds} seconds") if live else writer.trigger(availableNow=True)).start()
    while not over and printed != stop_after:
        end += slide_seconds
        over = query.awaitTermination(max(0.001, end - time.time()))
        emit(end)
        printed += 1
    query.stop()
    return read_batches(spark, windows_path, WINDOW_SCHEMA)
