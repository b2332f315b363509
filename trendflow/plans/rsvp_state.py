"""RSVP state jobs: the newest version of each RSVP, counts without redeliveries, attendance.

The feed re-sends an RSVP when a member changes their answer (same
``rsvp_id``, another ``response``, a newer ``mtime``) and sometimes delivers
the same message twice. Mention counts count every copy; these jobs show
the feed without repeats or weighted by who actually comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.functions import event_time
from trendflow.operators import decode as D
from trendflow.operators import trends as TR
from trendflow.plans.messages import POSITION, _messages
from trendflow.sources.tables import read_table

STATE_COLUMNS = ["rsvp_id", "mtime", "response", "guests", "group_country", "partition", "offset"]


def latest_rsvp_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each RSVP (by mtime, then stream position), with its version count.

    ``max_by`` is an ordinary aggregate, so versions are reduced before the
    shuffle and no per-id sort is needed. RSVPs without an id cannot be
    matched to other versions: each is its own group (keyed by its stream
    position) and passes through.
    """
    rec = F.col("rec")
    decoded = D.decode_lenient(_messages(spark, data_dir), keep=POSITION).select(
        rec["rsvp_id"].alias("rsvp_id"), rec["mtime"].alias("mtime"), rec["response"].alias("response"),
        rec["guests"].alias("guests"), rec["group"]["group_country"].alias("group_country"), *POSITION)
    order = F.struct(F.coalesce("mtime", F.lit(-(2 ** 63))).alias("m"), "partition", "offset")
    no_id = F.col("rsvp_id").isNull()
    key = F.struct("rsvp_id", F.when(no_id, F.col("partition")).alias("p"), F.when(no_id, F.col("offset")).alias("o"))
    latest = (decoded.groupBy(key.alias("_key"))
              .agg(F.max_by(F.struct(*STATE_COLUMNS), order).alias("s"), F.count(F.lit(1)).alias("versions")))
    return latest.select(*[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS], "versions")


def deduplicated_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute US topic counts over distinct payloads: a redelivered message counts once.

    Payloads are decoded first and reduced to a digest plus what they
    mention, so removing repeats shuffles small rows rather than the payloads.
    """
    msgs = _messages(spark, data_dir).withColumn("_digest", F.sha2(F.col("value"), 256))
    rec = F.col("rec")
    decoded = D.decode_lenient(msgs, keep=["_digest"]).select(
        "_digest", rec["mtime"].alias("mtime"), rec["group"]["group_country"].alias("country"),
        rec["group"]["group_topics"]["urlkey"].alias("urlkeys"))
    distinct = decoded.where(F.col("country") == "us").dropDuplicates(["_digest"])
    mentions = distinct.select(event_time("mtime").alias("event_time"), F.explode("urlkeys").alias("urlkey"))
    return TR.tumbling_counts(mentions.where(F.col("event_time").isNotNull()))


def response_weighted_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute US topic attendance from the stored RSVPs: "yes" answers weighted by 1 + guests.

    Unlike mention counts, a "no" adds nothing and a member bringing guests
    adds one per person; a missing guest count adds no guests.
    """
    rsvps = read_table(spark, data_dir, "rsvps").where(F.col("response") == "yes")
    rows = rsvps.select(event_time("mtime").alias("event_time"),
                        (F.lit(1) + F.coalesce(F.greatest("guests", F.lit(0)), F.lit(0))).alias("people"),
                        F.col("group.group_country").alias("country"),
                        F.explode("group.group_topics.urlkey").alias("urlkey"))
    rows = rows.where((F.col("country") == "us") & F.col("event_time").isNotNull())
    return (rows.groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "urlkey")
            .agg(F.count(F.lit(1)).alias("yes_mentions"), F.sum("people").alias("attendance")))


# Reference SQL (DuckDB dialect) for the attendance job, over a view ``rsvps``.
RESPONSE_WEIGHTED_TOPIC_COUNTS_DUCKDB = """
WITH m AS (
  SELECT mtime, response, guests, "group".group_country AS country,
         unnest("group".group_topics).urlkey AS urlkey
  FROM rsvps)
SELECT to_timestamp(mtime // 1000 // 60 * 60) AS window_start, urlkey,
       count(*) AS yes_mentions, sum(1 + CASE WHEN guests > 0 THEN guests ELSE 0 END) AS attendance
FROM m
WHERE response = 'yes' AND country = 'us' AND mtime >= 0 AND mtime < 253402300800000
GROUP BY ALL
"""
