"""Event-time watermarks over micro-batches, computed exactly in batch.

A stream taken in micro-batches advances its watermark between batches: the
watermark in force for batch ``b`` is the latest event time seen in all
earlier batches minus the allowed delay (none before the first batch). A row
is late, and left out of a windowed count, when its window ends at or before
that watermark; windows are emitted in append mode once the watermark
reaches their end.

``batch_watermarks`` turns this rule into a prefix maximum over batches. The
prefix runs in two levels (within each day of batches, then over days), so
no single task sorts every batch of a long stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_watermarks(rows: DataFrame, batch: str = "batch", ts: str = "event_time",
                     delay_seconds: int = 300, block: str = "day", since_micros: int | None = None) -> DataFrame:
    """One row per batch holding rows: ``batch, watermark`` (null before any earlier data).

    ``since_micros`` is the latest event time, in microseconds since the epoch, of batches that came before ``rows``.
    """
    per_batch = rows.groupBy(batch).agg(F.max(ts).alias("_max"))
    per_batch = per_batch.withColumn("_block", F.date_trunc(block, batch))
    before = Window.partitionBy("_block").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    within = per_batch.withColumn("_prev_in_block", F.max("_max").over(before))
    blocks = per_batch.groupBy("_block").agg(F.max("_max").alias("_block_max"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.max("_block_max").over(earlier).alias("_prev_blocks"))
    joined = within.join(F.broadcast(blocks), "_block")
    since = F.timestamp_micros(F.lit(since_micros).cast("long"))
    latest = F.greatest(F.col("_prev_in_block"), F.col("_prev_blocks"), since)
    return joined.select(batch, (latest - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"))


def judge_lateness(rows: DataFrame, window_end: str = "window_end", batch: str = "batch",
                   ts: str = "event_time", delay_seconds: int = 300,
                   marks: DataFrame | None = None) -> DataFrame:
    """Add ``watermark`` and ``late`` (window end at or before the watermark in force).

    ``marks`` (from ``batch_watermarks``) defaults to the watermarks of
    ``rows`` themselves; pass them when ``rows`` are already aggregated.
    """
    if marks is None:
        marks = batch_watermarks(rows, batch, ts, delay_seconds)
    judged = rows.join(marks, batch, "left")
    return judged.withColumn("late", F.coalesce(F.col(window_end) <= F.col("watermark"), F.lit(False)))


def final_watermark(rows: DataFrame, ts: str = "event_time", delay_seconds: int = 300) -> DataFrame:
    """A one-row table: the latest event time of all rows minus the delay."""
    return rows.agg((F.max(ts) - F.make_interval(secs=F.lit(delay_seconds))).alias("final_watermark"))
