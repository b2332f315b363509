"""Approximate trend jobs: per-minute topic counts and heavy hitters from sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.operators import sketches as SK
from trendflow.plans.rsvp_trends import _us_timed_mentions

ERROR = 0.001


def _minute_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _us_timed_mentions(spark, data_dir)
    return m.select(F.window("event_time", "1 minute").start.alias("window_start"), "urlkey")


def approx_topic_counts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated US mentions per topic and minute, never below the true count."""
    est = SK.estimate_counts(_minute_mentions(spark, data_dir), eps=ERROR, confidence=0.99)
    return est.select("window_start", "urlkey", F.col("n_est").cast("bigint").alias("n_est"))


def approx_top10_topics_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten heavy-hitter US topics per minute, with their sketch estimates."""
    return SK.heavy_hitters(_minute_mentions(spark, data_dir), 10)
