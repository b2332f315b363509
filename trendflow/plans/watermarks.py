"""Watermarked counts of US topics over the message stream, with the watermark moved on after every second of arrival.

Each job runs as a stream over what the feed holds and returns what its sink stored. Offsets,
open windows and results are kept under ``folder`` (a fresh one by default); a later run on
the same folder takes up new messages only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.operators import watermark as WM
from trendflow.plans.streams import message_stream
from trendflow.session import materialize, run_folder
from trendflow.sources.tables import read_table
from trendflow.streaming import jobs as J
from trendflow.streaming.runner import read_batches, write_batch
from trendflow.streaming.window_counts import COUNTS, run_window_counts

DELAY_SECONDS = 300


def watermarked_minute_counts_update(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-minute US counts without late mentions: the last value that the stream emits for each window and topic."""
    return upsert_minute_counts(spark, data_dir, folder=folder)


def upsert_minute_counts(spark: SparkSession, data_dir: str, table: str | None = None,
                         folder: str | None = None) -> DataFrame:
    """Merge each micro-batch's changed per-minute counts into a counts table by window and topic; return the table.

    An existing ``table`` keeps its other rows, also those that another feed has written.
    """
    folder = folder or run_folder(spark, "minute-counts")
    table = table or f"{folder}/table"

    def sink(changed: DataFrame, closed: DataFrame, batch_id: int) -> None:
        J.save_changes(changed, table, folder, batch_id)

    run_window_counts(J.us_timed_mentions(message_stream(spark, data_dir)), folder, sink, delay_seconds=DELAY_SECONDS)
    return J.read_merged(spark, table, ["window_start", "urlkey"], spark.createDataFrame([], COUNTS).schema)


def _closed_windows(spark: SparkSession, data_dir: str, folder: str | None, logic: Callable[[DataFrame], DataFrame],
                    size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Hand each closed window's counts to ``logic``, once, and return all rows that it gave."""
    folder = folder or run_folder(spark, "closed-windows")

    def sink(changed: DataFrame, closed: DataFrame, batch_id: int) -> None:
        write_batch(logic(closed), f"{folder}/closed", batch_id)

    run_window_counts(J.us_timed_mentions(message_stream(spark, data_dir)), folder, sink, size, slide, DELAY_SECONDS)
    return read_batches(spark, f"{folder}/closed", logic(spark.createDataFrame([], COUNTS)).schema)


def watermarked_minute_counts_append(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-minute US counts of the windows that the watermark has closed, each emitted once."""
    return _closed_windows(spark, data_dir, folder, lambda closed: closed)


def closed_window_top10(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ten most mentioned topics of each window, ranked once as the window closes."""
    return _closed_windows(spark, data_dir, folder, J.rank_closed_windows)


def streaming_minute_ranks(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each topic's percent rank by count within its window, computed as the window closes."""
    return _closed_windows(spark, data_dir, folder, J.percent_rank_closed_windows)


def streaming_sliding_top10(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Top ten of 10-second windows sliding every 5 s, ranked as each window closes."""
    return _closed_windows(spark, data_dir, folder, J.rank_closed_windows, "10 seconds", "5 seconds")


def late_mentions_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose US mentions the watermark drops, with the watermark in force for their arrival second."""
    mentions = J.us_timed_mentions(read_table(spark, data_dir, "rsvp_messages"))
    w = F.window("event_time", "1 minute")
    mentions = mentions.select("partition", "offset", "event_time", F.date_trunc("second", "timestamp").alias("batch"), w.end.alias("window_end"))
    per_message = materialize(mentions.groupBy("partition", "offset", "batch", "window_end", "event_time")
                              .agg(F.count(F.lit(1)).alias("_c")))
    late = WM.judge_lateness(per_message, delay_seconds=DELAY_SECONDS).where(F.col("late"))
    return (late.groupBy("partition", "offset")
            .agg(F.first("event_time").alias("event_time"), F.first("batch").alias("arrival_second"),
                 F.first("watermark").alias("watermark"), F.sum("_c").alias("dropped")))
