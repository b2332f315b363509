"""Watermarked window counts on a stream whose watermark moves on with every second of arrival.

Spark moves a query's watermark once per micro-batch, so which rows are late depends on how
a feed happens to be cut into micro-batches. Here each micro-batch is judged second by
second, so a feed gives the same counts however it is cut, stopped and restarted.

Between micro-batches three small tables are kept beside the checkpoint: the counts of open
windows, the counts of the last second (more of it may still arrive) and the latest event
time. A micro-batch reads what its predecessor left and writes to the other of two places, so
one that runs again starts from the same state and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.operators import watermark as WM
from trendflow.session import materialize
from trendflow.streaming.runner import read_batches, run_available, run_some

KEYS = ["window_start", "window_end", "urlkey"]
COUNTS = "window_start timestamp, window_end timestamp, urlkey string, n long"
SECONDS = f"second timestamp, {COUNTS}, latest timestamp"
PROGRESS = "batch long, latest_micros long"

#: Takes the changed counts, the closed windows' counts and the batch number.
Sink = Callable[[DataFrame, DataFrame, int], None]


def counts_per_second(mentions: DataFrame, size: str = "1 minute", slide: str | None = None) -> DataFrame:
    """Mentions per arrival second, window of event time and topic, with the latest event time among them."""
    w = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    rows = mentions.select(F.date_trunc("second", "timestamp").alias("second"), "event_time", "urlkey",
                           w.start.alias("window_start"), w.end.alias("window_end"))
    return rows.groupBy("second", *KEYS).agg(F.count(F.lit(1)).alias("n"), F.max("event_time").alias("latest"))


def _advance(counted: DataFrame, state: str, batch_id: int, sink: Sink, delay_seconds: int, ended: bool) -> None:
    """Judge one micro-batch's seconds, hand on what changed and what closed, and save the state.

    With ``ended`` the last second counts as complete and the state stays as it was, so that a
    later start takes up where the stream, and not this early look, left off.
    """
    spark, before = counted.sparkSession, None
    held, still_open = spark.createDataFrame([], SECONDS), spark.createDataFrame([], COUNTS)
    if batch_id:
        saved = f"{state}/%s/place={(batch_id - 1) % 2}"
        held, still_open = spark.read.parquet(saved % "held"), spark.read.parquet(saved % "open")
        before = spark.read.parquet(saved % "progress").first()["latest_micros"]

    rows = materialize(counted.unionByName(held))
    last = rows.agg(F.max("second").alias("second")).select(F.unix_micros("second")).first()[0]
    last_second = F.unix_micros("second") == F.lit(last).cast("long")
    complete = rows if ended else rows.where(~last_second)
    marks = WM.batch_watermarks(complete, "second", "latest", delay_seconds, since_micros=before)
    judged = WM.judge_lateness(complete, batch="second", marks=marks)
    kept = judged.where(~F.col("late")).select(*KEYS, "n", F.lit(True).alias("changed"))
    totals = materialize(still_open.withColumn("changed", F.lit(False)).unionByName(kept)
                         .groupBy(*KEYS).agg(F.sum("n").alias("n"), F.max("changed").alias("changed")))

    newest = complete.agg(F.max("latest").alias("latest")).select(F.unix_micros("latest")).first()[0]
    latest = max((x for x in (before, newest) if x is not None), default=None)
    final = None if latest is None else latest - delay_seconds * 1_000_000
    closes = F.coalesce(F.unix_micros("window_end") <= F.lit(final).cast("long"), F.lit(False))
    sink(totals.where("changed").drop("changed"), totals.where(closes).drop("changed"), batch_id)
    if not ended:
        place = f"place={batch_id % 2}"
        totals.where(~closes).drop("changed").write.mode("overwrite").parquet(f"{state}/open/{place}")
        rows.where(last_second).write.mode("overwrite").parquet(f"{state}/held/{place}")
        progress = spark.createDataFrame([(batch_id, latest)], PROGRESS)
        progress.write.mode("overwrite").parquet(f"{state}/progress/{place}")


def _batches_done(spark: SparkSession, state: str) -> int:
    """How many micro-batches have saved their state."""
    progress = read_batches(spark, f"{state}/progress", spark.createDataFrame([], PROGRESS).schema)
    last = progress.agg(F.max("batch")).first()[0]
    return 0 if last is None else last + 1


def run_window_counts(mentions: DataFrame, folder: str, sink: Sink, size: str = "1 minute",
                      slide: str | None = None, delay_seconds: int = 300, stop_after: int | None = None) -> None:
    """Count a stream of ``mentions`` (timestamp, event_time, urlkey) per event-time window and topic.

    The watermark in force for an arrival second is the latest event time of all earlier
    seconds minus ``delay_seconds``. A mention is dropped from a window that ends at or before
    it; a window closes, once, when the watermark reaches its end, and leaves the state.
    ``sink`` gets each micro-batch's changed totals and closed windows; it must replace what it
    stored under the same batch number before. Offsets and state are kept under ``folder``; a
    later run on it resumes there. With ``stop_after`` the stream stops after that many
    micro-batches; else it runs over all that is available, and the last second is then taken
    as complete and its results handed on under the next batch number.
    """
    state = f"{folder}/windows"

    def step(batch: DataFrame, batch_id: int) -> None:
        _advance(counts_per_second(batch, size, slide), state, batch_id, sink, delay_seconds, ended=False)

    writer = mentions.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(step)
    if stop_after is not None:
        run_some(writer, stop_after)
        return
    run_available(writer)
    spark = mentions.sparkSession
    done = _batches_done(spark, state)
    if done:
        _advance(spark.createDataFrame([], SECONDS), state, done, sink, delay_seconds, ended=True)
