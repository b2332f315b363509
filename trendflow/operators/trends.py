"""Windowed topic counts, per-window leaders and ranks.

Counting is a ``groupBy(...).count()``, so Spark combines partial counts
before the shuffle and a hot topic costs one row per task, not one row per
mention. Windows are epoch-aligned ``[start, end)`` intervals; sliding windows
use Spark's ``window`` expression, which copies each row once per window that
holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendflow.functions import floor_to_seconds
from trendflow.session import checkpoint_root


def _window(ts: str, size: str, slide: str | None) -> Column:
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def tumbling_counts(mentions: DataFrame, ts: str = "event_time", size: str = "1 minute",
                    keys: tuple[str, ...] = ("urlkey",)) -> DataFrame:
    """Count mentions per window and key: ``window_start, window_end, *keys, n``."""
    return (mentions
            .groupBy(_window(ts, size, None).alias("w"), *keys)
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *keys, "n"))


def batch_counts(mentions: DataFrame, ts: str = "event_time", batch_seconds: int = 1,
                 key: str = "urlkey") -> DataFrame:
    """Count mentions per key within each batch of ``batch_seconds``: ``batch_start, key, n``."""
    return (mentions
            .groupBy(floor_to_seconds(ts, batch_seconds).alias("batch_start"), key)
            .agg(F.count(F.lit(1)).alias("n")))


def sliding_batch_counts(batch_counted: DataFrame, size: str = "10 seconds",
                         slide: str = "5 seconds", key: str = "urlkey") -> DataFrame:
    """Place each batch count in every sliding window that holds its batch, unsummed.

    Returns ``window_start, batch_start, key, n``; a key can appear once per
    batch in a window, as the per-batch counts of a windowed stream of
    reduced batches do.
    """
    return (batch_counted
            .select(F.window("batch_start", size, slide).start.alias("window_start"),
                    "batch_start", key, "n"))


def sliding_counts(mentions: DataFrame, ts: str = "event_time", size: str = "10 seconds",
                   slide: str = "5 seconds", key: str = "urlkey") -> DataFrame:
    """Total mentions per sliding window and key: ``window_start, key, n``."""
    return (mentions
            .groupBy(_window(ts, size, slide).start.alias("window_start"), key)
            .agg(F.count(F.lit(1)).alias("n")))


def leader_order(n: str = "n", key: str = "urlkey", *extra: str) -> list[Column]:
    """The ranking order: count descending, key ascending with null last, then ``extra``."""
    return [F.col(n).desc(), F.col(key).asc_nulls_last(), *[F.col(c).asc() for c in extra]]


def top_k_per_window(counts: DataFrame, k: int = 10, window_col: str = "window_start",
                     order: list[Column] | None = None, position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each window under ``order``, numbered from 1.

    Spark plans ``row_number() <= k`` as a per-window group limit, applied
    partially before the shuffle, so each task ships at most ``k`` rows per
    window.
    """
    w = Window.partitionBy(window_col).orderBy(*(order or leader_order()))
    return (counts.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= k))


def percent_rank_per_window(counts: DataFrame, window_col: str = "window_start",
                            n: str = "n", name: str = "pct_rank") -> DataFrame:
    """Percent rank by ascending count within each window; ties share a value.

    Only the distinct counts of a window are sorted, with how many rows share each, so a
    window with very many keys is not ranked row by row in one task.
    """
    same = counts.groupBy(window_col, n).agg(F.count(F.lit(1)).alias("_same"))
    window = Window.partitionBy(window_col)
    below = F.coalesce(F.sum("_same").over(window.orderBy(n).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("_same").over(window) - 1
    ranks = same.select(window_col, n, F.when(others > 0, below / others).otherwise(F.lit(0.0)).alias(name))
    return counts.join(ranks, [window_col, n]).select(*counts.columns, name)


def order_by_rank(ranked: DataFrame, rank: str = "pct_rank", window_col: str = "window_start",
                  seq: str = "seq") -> DataFrame:
    """Number rows 1.. in one total order: rank descending, then window ascending.

    The numbering is a global sort (range-partitioned by Spark) followed by
    a distributed index: partition sizes are counted and turned into offsets,
    so no single task holds all rows.
    """
    ordered = ranked.orderBy(F.col(rank).desc(), F.col(window_col).asc())
    return with_sequence(ordered, seq)


def with_sequence(ordered: DataFrame, seq: str = "seq") -> DataFrame:
    """Attach 1-based consecutive positions to a sorted DataFrame without one-task windows.

    The sorted rows are checkpointed first, so the per-partition sizes and the
    row ids come from one fixed materialization; the partition offsets (one
    row per partition, a proven small table) are then broadcast back.
    """
    checkpoint_root(ordered.sparkSession)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(seq, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_pid", "_idx", "_off"))


def as_word_counts(counts: DataFrame, key: str = "urlkey", n: str = "n") -> DataFrame:
    """Rename key and count pairs to ``word, count``."""
    return counts.withColumnRenamed(key, "word").withColumnRenamed(n, "count")


def query_view(df: DataFrame, sql: str, name: str = "words") -> DataFrame:
    """Register ``df`` as a temporary view ``name`` and run ``sql`` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
