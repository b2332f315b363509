"""Jobs over the message stream that follow how people answer: headcounts per event, and changed answers.

Offsets, state and results are kept under ``folder`` (a fresh one by default); a later run on
the same folder takes up new messages only. With ``stop_after`` a run ends after that many micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendflow.plans.streams import message_stream
from trendflow.session import run_folder
from trendflow.streaming import answers as A
from trendflow.streaming import jobs as J
from trendflow.streaming.runner import read_batches, run_available, run_some, write_batch


def event_headcounts(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None,
                     stop_after: int | None = None) -> DataFrame:
    """Expected guests of every event, by the newest version of each RSVP.

    Spark's state holds each RSVP's versions. Every micro-batch stores what it changes per event, once
    however often it runs; the sums of these changes are the headcounts.
    """
    folder = folder or run_folder(spark, "headcounts")

    def sink(changed: DataFrame, batch_id: int) -> None:
        write_batch(A.headcount_changes(changed), f"{folder}/changes", batch_id)

    versions = A.versions_so_far(message_stream(spark, data_dir, max_files_per_trigger=files_per_batch))
    writer = versions.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/versions").foreachBatch(sink)
    run_available(writer) if stop_after is None else run_some(writer, stop_after)
    rows = A.headcounts(read_batches(spark, f"{folder}/changes", A.headcount_changes(spark.createDataFrame([], versions.schema)).schema))
    return rows.select("event_id", F.col("yes").alias("yes_rsvps"), F.col("no").alias("no_rsvps"), F.col("people").alias("headcount"))


def answer_changes(spark: SparkSession, data_dir: str, folder: str | None = None, files_per_batch: int | None = None,
                   stop_after: int | None = None) -> DataFrame:
    """Every RSVP whose answer changed within an hour, each change once."""
    folder = folder or run_folder(spark, "answer-changes")
    changes = A.answer_changes(message_stream(spark, data_dir, max_files_per_trigger=files_per_batch))
    J.start_upserts(changes, f"{folder}/checkpoint", f"{folder}/table", stop_after=stop_after)
    return J.read_merged(spark, f"{folder}/table", ["rsvp_id", "mtime"], T.StructType(changes.schema.fields)).filter("response is not null")
