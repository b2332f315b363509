"""Streaming jobs over the stored feed, run as Structured Streaming queries.

Each job reads the message table as a stream (the same envelope a Kafka
topic delivers), runs until it has processed everything available, and
returns what its sink holds. Checkpoints and outputs go to a fresh folder
under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.functions import payload_text
from trendflow.operators import segments as S
from trendflow.plans.segments import build_index
from trendflow.schemas import PROBE_SCHEMA
from trendflow.session import run_folder
from trendflow.sources.messages import publish_lines_to_log, read_message_log
from trendflow.sources.tables import read_parquet_stream, read_table, table_path
from trendflow.streaming import jobs as J
from trendflow.streaming import live as L
from trendflow.streaming.runner import read_batches

TOPIC = "rsvp-events"
COPY_TOPIC = "rsvp-events-copy"
#: Ends an archived payload: a record separator and a line break, so payloads may hold line breaks.
ARCHIVE_END = "\x1e\n"


def message_stream(spark: SparkSession, data_dir: str, starting: str | dict = "earliest",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored feed as a stream subscribed to the RSVP topic."""
    return read_message_log(spark, table_path(data_dir, "rsvp_messages"), TOPIC, starting=starting,
                            max_files_per_trigger=max_files_per_trigger)


def read_rsvp_messages(spark: SparkSession, data_dir: str, starting: str | dict = "earliest") -> DataFrame:
    """Every message of the topic from the starting position, envelope columns as stored."""
    run = run_folder(spark, "read-rsvp-messages")
    stream = message_stream(spark, data_dir, starting).select(
        "key", "value", "topic", "partition", "offset", "timestamp")
    J.start_file_sink(stream, f"{run}/checkpoint", f"{run}/out")
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def tail_rsvp_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print topic, partition, offset and text of every message on the topic (and return them)."""
    run = run_folder(spark, "tail-rsvp-topic")
    stream = message_stream(spark, data_dir)
    J.start_tail(stream, f"{run}/checkpoint", f"{run}/out")
    schema = stream.select("topic", "partition", "offset", payload_text("value").alias("text")).schema
    return read_batches(spark, f"{run}/out", schema)


def archive_rsvp_lines(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                       archive: str | None = None) -> DataFrame:
    """Append each non-null payload to text files, once across restarts; return the lines read back.

    Rerunning with the same ``checkpoint`` and ``archive`` appends only new messages.
    """
    run = run_folder(spark, "archive-rsvp-lines")
    checkpoint, archive = checkpoint or f"{run}/checkpoint", archive or f"{run}/archive"
    lines = message_stream(spark, data_dir).where(F.col("value").isNotNull()).select(
        payload_text("value").alias("value"))
    J.start_file_sink(lines, checkpoint, archive, fmt="text", lineSep=ARCHIVE_END)
    return spark.read.text(archive, lineSep=ARCHIVE_END).select(F.col("value").alias("line"))


def land_rsvp_messages(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                       landed: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Land decoded RSVP records with their position and arrival; undecodable messages quarantined.

    Rerunning with the same paths lands only new messages, each once.
    """
    run = run_folder(spark, "land-rsvp-messages")
    checkpoint = checkpoint or f"{run}/checkpoint"
    landed, quarantine = landed or f"{run}/landed", quarantine or f"{run}/quarantine"
    stream = message_stream(spark, data_dir)
    J.start_landing(stream, checkpoint, landed, quarantine)
    return spark.read.parquet(landed).drop("batch_id")


def latest_complete_result(spark: SparkSession, out: str, schema) -> DataFrame:
    """The result of the last micro-batch of a complete-mode query."""
    batches = read_batches(spark, out, schema, keep_batch_id=True)
    last = batches.agg(F.max("batch_id").alias("_last"))
    return batches.join(F.broadcast(last), F.col("batch_id") == F.col("_last")).drop("batch_id", "_last")


def us_topic_counts_stream(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Running US mentions per topic and one-minute window, complete result printed each trigger.

    Offsets and counts are checkpointed at ``checkpoint`` (a fresh folder by
    default); a later run on the same path resumes from them.
    """
    run = run_folder(spark, "us-topic-counts")
    checkpoint, out = checkpoint or f"{run}/checkpoint", out or f"{run}/out"
    counts = J.windowed_counts(J.us_timed_mentions(message_stream(spark, data_dir)))
    J.start_counts(counts, checkpoint, out, mode="complete")
    return latest_complete_result(spark, out, counts.schema)


def deduplicated_counts_stream(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Per-minute US topic counts from the stream, a redelivered payload counting once whichever micro-batch brings it.

    Copies more than an hour of arrival apart count again. A later run on the same ``folder`` adds new messages.
    """
    folder = folder or run_folder(spark, "deduplicated-counts")
    messages = J.without_redeliveries(message_stream(spark, data_dir, max_files_per_trigger=files_per_batch))
    J.start_partial_counts(J.us_timed_mentions(messages), f"{folder}/checkpoint", f"{folder}/counts")
    parts = spark.read.parquet(f"{folder}/counts")
    return parts.groupBy("window_start", "window_end", "urlkey").agg(F.sum("n").alias("n"))


def closed_minute_leaders(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The ten most mentioned US topics of each minute, ranked once when Spark's watermark closes the minute.

    The watermark moves with every micro-batch, 5 minutes behind the latest event time; minutes that it has not passed give no rows yet.
    """
    folder = folder or run_folder(spark, "closed-minutes")
    counts = J.windowed_counts(J.us_timed_mentions(message_stream(spark, data_dir, max_files_per_trigger=files_per_batch)))
    J.start_closed_window_logic(counts, J.rank_closed_windows, f"{folder}/checkpoint", f"{folder}/leaders")
    return read_batches(spark, f"{folder}/leaders", J.rank_closed_windows(spark.createDataFrame([], counts.schema)).schema)


def rolling_top10_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The ten most mentioned US topics of the last 10 seconds of arrival, every 5 seconds, as the stream closes each window."""
    folder = folder or run_folder(spark, "rolling-top10")
    J.start_arrival_top10(message_stream(spark, data_dir), f"{folder}/checkpoint", f"{folder}/windows")
    return spark.read.parquet(f"{folder}/windows").select("window_start", "position", "word", "count")


def restartable_minute_counts_from(spark: SparkSession, log_path: str, stop_after: int = 2,
                                   files_per_batch: int = 1, checkpoint: str | None = None) -> DataFrame:
    """Per-minute counts over a message log of several files, stopped mid-stream and restarted.

    The first run is stopped after ``stop_after`` micro-batches; the second
    resumes from the saved offsets and counts on the same checkpoint path
    (``checkpoint``, or a fresh folder).
    """
    run = run_folder(spark, "restartable-minute-counts")

    def counts() -> DataFrame:
        stream = read_message_log(spark, log_path, TOPIC, max_files_per_trigger=files_per_batch)
        return J.windowed_counts(J.us_timed_mentions(stream))

    checkpoint = checkpoint or f"{run}/checkpoint"
    first = counts()
    J.start_counts(first, checkpoint, f"{run}/out", mode="complete", console=False, stop_after=stop_after)
    J.start_counts(counts(), checkpoint, f"{run}/out", mode="complete", console=False)
    return latest_complete_result(spark, f"{run}/out", first.schema)


def stage_in_files(spark: SparkSession, data_dir: str, files: int = 6) -> tuple[str, int]:
    """Write the stored feed again with about ``files`` files for each partition that reads it, without a shuffle.

    Returns the folder and the number of reading partitions.
    """
    feed, path = read_table(spark, data_dir, "rsvp_messages"), run_folder(spark, "staged-feed")
    parts = feed.groupBy(F.spark_partition_id().alias("part")).count().agg(F.count("*").alias("n"), F.max("count").alias("rows")).first()
    feed.write.option("maxRecordsPerFile", (parts["rows"] or 0) // files + 1).parquet(path)
    return path, max(1, parts["n"])


def restartable_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts over the stored feed in several micro-batches, stopped after two and restarted."""
    path, parts = stage_in_files(spark, data_dir)
    return restartable_minute_counts_from(spark, path, stop_after=2, files_per_batch=parts)


def streaming_segment_lookup(spark: SparkSession, data_dir: str, checkpoint: str | None = None,
                             out: str | None = None) -> DataFrame:
    """Tag probes arriving as a stream with their segments from an index loaded once.

    Rerunning with the same ``checkpoint`` and ``out`` tags only new probes.
    """
    run = run_folder(spark, "streaming-segment-lookup")
    checkpoint, out = checkpoint or f"{run}/checkpoint", out or f"{run}/out"
    index = build_index(spark, data_dir)
    probes = read_parquet_stream(spark, table_path(data_dir, "segment_probes"), PROBE_SCHEMA)
    tagged = S.tag_probes(probes, index).select("probe_id", "org", "param", "param_value", "segment_ids")
    J.start_file_sink(tagged, checkpoint, out)
    return spark.read.schema(tagged.schema).parquet(out)


def publish_rsvp_feed(spark: SparkSession, data_dir: str, topic: str = COPY_TOPIC) -> DataFrame:
    """Publish every non-null feed line unchanged as one keyless message on ``topic``."""
    run = run_folder(spark, "publish-rsvp-feed")
    lines = spark.read.parquet(table_path(data_dir, "rsvp_messages")).where(F.col("value").isNotNull())
    written = publish_lines_to_log(lines.select("value"), f"{run}/topic", topic)
    return written.select("topic", "key", "value")


def live_rolling_top10_processing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling top ten on processing time, sliding from the job's start (run over what is stored)."""
    run = run_folder(spark, "live-rolling-top10")
    return L.run_rolling_top10(message_stream(spark, data_dir), f"{run}/checkpoint", f"{run}/out", live=False)
