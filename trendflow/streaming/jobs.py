"""Streaming versions of the trend, landing and lookup jobs.

Each job takes a streaming DataFrame of message envelopes (from
``read_topic`` or ``read_message_log``) and a checkpoint path; counts,
offsets and sink progress are saved there, so a restarted job resumes where
it stopped and writes every micro-batch once.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendflow.functions import event_time, payload_text
from trendflow.operators import decode as D
from trendflow.operators import mentions as M
from trendflow.operators import trends as TR
from trendflow.operators import validate as V
from trendflow.session import materialize
from trendflow.streaming.runner import foreach_batch, print_rows, read_batches, run_available, run_some, write_batch

DELAY = "5 minutes"


def us_timed_mentions(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp"),
                      country: str = "us") -> DataFrame:
    """Leniently decoded US mentions with a whole-second ``event_time`` (rows without one dropped)."""
    decoded = D.decode_lenient(messages, keep=list(keep))
    rec = F.col("rec")
    m = decoded.select(*keep, rec["mtime"].alias("mtime"), rec["group"]["group_country"].alias("country"),
                       F.explode(rec["group"]["group_topics"]).alias("t"))
    m = M.in_country(m, country).select(*keep, event_time("mtime").alias("event_time"),
                                        F.col("t.urlkey").alias("urlkey"))
    return m.where(F.col("event_time").isNotNull())


def with_lateness(df: DataFrame, delay: str = DELAY, ts: str = "event_time") -> DataFrame:
    """Declare how late rows may arrive on ``ts``; windows behind the watermark leave state."""
    return df.withWatermark(ts, delay)


def with_arrival_time(df: DataFrame, name: str = "arrival") -> DataFrame:
    """Stamp each row with the processing time of its micro-batch, for arrival-time windows."""
    return df.withColumn(name, F.current_timestamp())


def windowed_counts(mentions: DataFrame, size: str = "1 minute", slide: str | None = None,
                    delay: str | None = DELAY, ts: str = "event_time",
                    per_second: bool = False) -> DataFrame:
    """Mentions per window of ``ts`` and topic, with a watermark of ``delay`` on ``ts``.

    With ``per_second`` the counts are kept per one-second batch inside each
    window (``batch_start``), unsummed, as a windowed stream of per-batch
    reductions gives them.
    """
    if delay:
        mentions = with_lateness(mentions, delay, ts)
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    keys = [w.alias("window")]
    if per_second:
        keys.append(F.date_trunc("second", ts).alias("batch_start"))
    counts = mentions.groupBy(*keys, "urlkey").agg(F.count(F.lit(1)).alias("n"))
    extra = ["batch_start"] if per_second else []
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         *extra, "urlkey", "n")


def start_counts(counts: DataFrame, checkpoint: str, out: str, mode: str = "complete",
                 console: bool = True, stop_after: int | None = None) -> StreamingQuery:
    """Run a counts stream to the end of its input, printing and saving each micro-batch's result.

    In complete mode every batch holds the whole result; in update mode only
    the rows that changed; in append mode the windows that closed. With
    ``stop_after``, the query is stopped once that many micro-batches have
    run, leaving the rest for a restart on the same checkpoint.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if console:
            print_rows(batch, f"batch {batch_id}")
        write_batch(batch, out, batch_id)

    writer = (counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch(sink)))
    if stop_after is None:
        return run_available(writer)
    return run_some(writer, stop_after)


def without_redeliveries(messages: DataFrame, within: str = "1 hour") -> DataFrame:
    """The stream without messages whose exact payload arrived before, in this or an earlier micro-batch.

    Payloads are remembered by digest until the latest arrival is ``within`` later than theirs, so the state stays bounded.
    """
    known = messages.withColumn("_digest", F.sha2("value", 256)).withWatermark("timestamp", within)
    return known.dropDuplicatesWithinWatermark(["_digest"]).drop("_digest")


def start_partial_counts(mentions: DataFrame, checkpoint: str, out: str, size: str = "1 minute") -> StreamingQuery:
    """Store each micro-batch's own counts per window and topic; their sums are the counts so far.

    Needs no state for the counts, and works behind operators that keep state themselves.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(TR.tumbling_counts(batch, size=size), out, batch_id)

    return run_available(mentions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))


def rank_closed_windows(closed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` topics of each closed window (one batch may close several), numbered from 1."""
    return TR.top_k_per_window(closed, k).select("window_start", "position", "urlkey", "n")


def percent_rank_closed_windows(closed: DataFrame) -> DataFrame:
    """Percent rank by count within each closed window.

    The ranks read their input twice, and a micro-batch must be computed once, so it is stored first.
    """
    return TR.percent_rank_per_window(materialize(closed)).select("window_start", "urlkey", "n", "pct_rank")


def start_closed_window_logic(counts: DataFrame, logic: Callable[[DataFrame], DataFrame], checkpoint: str,
                              out: str) -> StreamingQuery:
    """Hand each micro-batch's newly closed windows (append mode) to batch ``logic``; save its rows.

    A window is closed once, so each window's rows are produced by exactly
    one micro-batch; a replayed batch overwrites its own output.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(logic(batch), out, batch_id)

    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch(sink)))
    return run_available(writer)


def strict_us_arrivals(messages: DataFrame, country: str = "us") -> DataFrame:
    """Mentions of strictly accepted messages of one country, timed by arrival (``timestamp``)."""
    checked = V.strict_check(messages, ["timestamp"])
    return M.in_country(V.strict_mentions(checked, ["timestamp"]), country).drop("country")


def start_arrival_top10(messages: DataFrame, checkpoint: str, out: str, delay: str = "0 seconds",
                        k: int = 10) -> StreamingQuery:
    """Every 5 s of arrival time, the ``k`` topics with most mentions over the last 10 s, as windows close.

    Windows are 10 s long and start every 5 s since the epoch; a window is
    ranked once, when the arrival-time watermark (latest arrival minus
    ``delay``) passes its end, and its rows are printed as ``word, count``.
    """
    counts = windowed_counts(strict_us_arrivals(messages), size="10 seconds", slide="5 seconds",
                             delay=delay, ts="timestamp")

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = TR.top_k_per_window(batch, k).select(
            "window_start", "position", F.col("urlkey").alias("word"), F.col("n").alias("count")).persist()
        try:
            print_rows(rows, f"closed windows, batch {batch_id}")
            write_batch(rows, out, batch_id)
        finally:
            rows.unpersist()

    writer = (counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch(sink)))
    return run_available(writer)


def save_changes(changes: DataFrame, table: str, feed: str, batch_id: int) -> None:
    """Merge a micro-batch's changed rows into a table by key: the newest change of each key wins.

    Changes are stored per ``feed`` (any name that stays the same across restarts) and batch. A
    batch that runs again replaces its own changes; those of other batches and feeds stay.
    """
    own = uuid.uuid5(uuid.NAMESPACE_URL, feed).hex
    write_batch(changes.withColumn("version", F.lit(time.time_ns() // 1000)), f"{table}/feed=f{own}", batch_id)


def start_upserts(counts: DataFrame, checkpoint: str, table: str, stop_after: int | None = None) -> StreamingQuery:
    """Keep a table current: each micro-batch's changed rows are merged in by key (see ``save_changes``).

    With ``stop_after`` the query stops after that many micro-batches.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        save_changes(batch, table, checkpoint, batch_id)

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(foreach_batch(sink)))
    return run_available(writer) if stop_after is None else run_some(writer, stop_after)


def merged_table(changes: DataFrame, keys: list[str], version: str = "version") -> DataFrame:
    """Merge change rows by key: the row of each key with the highest ``version`` wins."""
    latest = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return changes.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn", version)


def read_merged(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The present rows of a table that ``save_changes`` keeps (none, with ``schema``, if nothing was saved)."""
    changes = read_batches(spark, table, T.StructType([*schema.fields, T.StructField("version", T.LongType())]))
    return merged_table(changes, keys).select(*schema.names)


def compact_upserts(spark: SparkSession, changes: str, keys: list[str], out: str) -> DataFrame:
    """Write the merged counts table (newest change per key) as one table at ``out``, a new folder, and return it.

    Readers can then use ``out`` instead of merging every change; the change
    folders are left in place for the running stream.
    """
    merged_table(spark.read.parquet(changes).drop("feed", "batch_id"), keys).write.parquet(out)
    return spark.read.parquet(out)


def start_landing(messages: DataFrame, checkpoint: str, landed: str, quarantine: str,
                  stop_after: int | None = None) -> StreamingQuery:
    """Land decoded RSVP records with their stream position; quarantine what does not decode.

    With ``stop_after`` the query stops after that many micro-batches; a
    restart on the same checkpoint lands the rest, each message once. Both
    tables decode the stored messages anew, since decoded ones take about
    ten times the room of the files that they come from.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parsed_once(D.with_payload(batch), "payload",
                               ["partition", "offset", "timestamp", "payload"])
        parsed = parsed.withColumn("_ok", F.coalesce(
            (F.col("payload") != "") & D.is_clean_record(F.col("rec")), F.lit(False)))
        write_batch(parsed.where(F.col("_ok")).select(
            "partition", "offset", F.col("timestamp").alias("arrival"), *D.flat_rsvp_columns("rec")),
            landed, batch_id)
        write_batch(parsed.where(~F.col("_ok")).select("partition", "offset", F.col("payload").alias("text")),
                    quarantine, batch_id)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return run_available(writer) if stop_after is None else run_some(writer, stop_after)


def start_file_sink(df: DataFrame, checkpoint: str, path: str, fmt: str = "parquet",
                    stop_after: int | None = None, **options: str) -> StreamingQuery:
    """Append a stream to files; the sink's commit log makes each row land once across restarts."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint).options(**options)
    if stop_after is None:
        return run_available(writer, path)
    return run_some(writer.option("path", path), stop_after)


def start_tail(messages: DataFrame, checkpoint: str, out: str, console: bool = True) -> StreamingQuery:
    """Show topic, partition, offset and text of each message; also save what was shown.

    The messages are read once for each, and not kept in memory in between.
    """
    rows = messages.select("topic", "partition", "offset", payload_text("value").alias("text"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if console:
            print_rows(batch, f"batch {batch_id}")
        write_batch(batch, out, batch_id)

    return run_available(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink))
