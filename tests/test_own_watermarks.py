"""Streams whose state and watermark Spark keeps equal batch jobs over the same feed."""

from __future__ import annotations

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from trendflow.operators import trends as TR
from trendflow.plans import messages as MS
from trendflow.plans import rsvp_state as RS
from trendflow.plans import streams as ST
from trendflow.streaming import jobs as J


def _rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def thirds(spark, data_root, tmp_path_factory):
    """The feed in three files, in order of arrival."""
    folder = str(tmp_path_factory.mktemp("thirds"))
    feed = spark.read.parquet(f"{sf_dir(data_root, 'sf0.01')}/rsvp_messages.parquet")
    cuts = [0, *feed.approxQuantile("offset", [0.33, 0.66], 0.0), 2**62]
    for low, high in zip(cuts, cuts[1:]):
        feed.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(f"{folder}/rsvp_messages.parquet")
        time.sleep(0.05)
    return folder


def test_redeliveries_in_later_micro_batches_count_once(spark, thirds, tmp_path):
    # The feed redelivers some payloads hours later; a whole day is remembered here.
    messages = J.without_redeliveries(ST.message_stream(spark, thirds, max_files_per_trigger=1), "1 day")
    J.start_partial_counts(J.us_timed_mentions(messages), f"{tmp_path}/ck", f"{tmp_path}/out")
    got = spark.read.parquet(f"{tmp_path}/out").groupBy("window_start", "urlkey").agg(F.sum("n").alias("n"))
    assert _rows(got, "window_start", "urlkey", "n") == _rows(RS.deduplicated_minute_counts(spark, thirds), "window_start", "urlkey", "n")


def test_leaders_of_the_minutes_that_spark_closes(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    mentions = J.us_timed_mentions(spark.read.parquet(f"{folder}/rsvp_messages.parquet"))
    last = mentions.agg(F.max("event_time") - F.expr("interval 5 minutes")).first()[0]
    closed = TR.tumbling_counts(mentions).where(F.col("window_end") <= F.lit(last))
    columns = ["window_start", "position", "urlkey", "n"]
    got = _rows(ST.closed_minute_leaders(spark, folder), *columns)
    assert got == _rows(TR.top_k_per_window(closed), *columns) and max(got.values()) == 1


def test_rolling_top10_of_closed_windows(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    columns = ["window_start", "position", "word", "count"]
    stream, batch = ST.rolling_top10_stream(spark, folder), MS.rolling_top10_topic_totals(spark, folder)
    last = stream.agg(F.max("window_start")).first()[0]
    assert _rows(stream, *columns) == _rows(batch.where(F.col("window_start") <= F.lit(last)), *columns)
    # Only windows that later arrivals may still reach are left open.
    assert batch.where(F.col("window_start") > F.lit(last)).select("window_start").distinct().count() <= 2
