"""What topics tell about groups, places and people: related topics, local favourites, bursts and attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendflow.functions import floor_to_seconds
from trendflow.operators.trends import top_k_per_window
from trendflow.session import materialize

#: Log2 of a distinct-count sketch's registers: a standard error of about 1.6 % in at most 4 KB.
SKETCH_LOG_SIZE = 12


def shared_groups(topics: DataFrame) -> DataFrame:
    """The pairs of different topics that share a group, each once: ``a, b, shared_groups, similarity``.

    ``topics`` has one row for each ``group_id`` and ``urlkey`` of it; repeated rows add nothing.
    Similarity is the share of groups with both among those with either. Pairs are made within each
    group's list and counted per pair before any shuffle, so a topic of most groups is
    spread over its pairs.
    """
    lists = topics.groupBy("group_id").agg(F.sort_array(F.collect_set("urlkey")).alias("keys"))
    first = lists.select("keys", F.posexplode("keys").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_groups"))
    sizes = topics.distinct().groupBy("urlkey").agg(F.count(F.lit(1)).alias("groups"))
    both = counted.join(sizes.select(F.col("urlkey").alias("a"), F.col("groups").alias("_a")), "a")
    both = both.join(sizes.select(F.col("urlkey").alias("b"), F.col("groups").alias("_b")), "b")
    return both.select("a", "b", "shared_groups", (F.col("shared_groups") / (F.col("_a") + F.col("_b") - F.col("shared_groups"))).alias("similarity"))


def closest_topics(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most similar topics of each, from ``shared_groups``: ``urlkey, position, related_urlkey, shared_groups, similarity``."""
    # Each pair is counted once and read from both sides.
    sides = F.explode(F.array(F.struct(F.col("a").alias("urlkey"), F.col("b").alias("related_urlkey")), F.struct(F.col("b").alias("urlkey"), F.col("a").alias("related_urlkey"))))
    both = pairs.select(sides.alias("side"), "shared_groups", "similarity").select("side.*", "shared_groups", "similarity")
    best = top_k_per_window(both, k, "urlkey", [F.desc("similarity"), F.asc("related_urlkey")])
    return best.select("urlkey", "position", "related_urlkey", "shared_groups", "similarity")


def signature_topics(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` topics of each city whose share of its mentions most exceeds their share of all.

    ``counts`` has the mentions ``n`` of each ``state``, ``city`` and ``urlkey``, in one row, and is read three times.
    Mentions without a city count only in the overall shares. Differences are compared as whole
    numbers over a common denominator, so that no rounding decides the order.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    placed = counts.withColumn("_topic", F.sum("n").over(Window.partitionBy("urlkey"))).where(F.trim("city") != "")
    placed = placed.withColumn("_city", F.sum("n").over(Window.partitionBy("state", "city")))

    def exact(c):
        return (c if not isinstance(c, str) else F.col(c)).cast("decimal(19,0)")

    excess = exact("n") * exact(F.lit(total)) - exact("_topic") * exact("_city")
    above = placed.withColumn("_excess", excess).where(F.col("_excess") > 0)
    order = Window.partitionBy("state", "city").orderBy(F.desc("_excess"), F.asc_nulls_last("urlkey"))
    best = above.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.select("state", "city", "position", "urlkey", "n", (F.col("n") / F.col("_city")).alias("city_share"), (F.col("_topic") / F.lit(total)).alias("us_share"))


def bursts(mentions: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """Runs of a topic's ``mentions`` (urlkey, event_time in whole seconds) with no longer pause than ``quiet_seconds``.

    Mentions are counted per second first, so a topic that is mentioned all the time is no more than a row a second.
    """
    seconds = mentions.groupBy("urlkey", "event_time").agg(F.count(F.lit(1)).alias("n"))
    # Half a second more, so that a pause of exactly ``quiet_seconds`` does not end a burst.
    session = F.session_window("event_time", f"{quiet_seconds * 1000 + 500} milliseconds")
    found = seconds.groupBy("urlkey", session).agg(F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.sum("n").alias("n"))
    return found.select("urlkey", "burst_start", "burst_end", "n")


def hourly_attendees(mentions: DataFrame) -> DataFrame:
    """One mergeable summary of the different ``member_id`` per hour and topic: ``hour, urlkey, members`` (a sketch)."""
    return mentions.groupBy(floor_to_seconds("event_time", 3600).alias("hour"), "urlkey").agg(F.hll_sketch_agg("member_id", SKETCH_LOG_SIZE).alias("members"))


def attendees_by_period(hours: DataFrame) -> DataFrame:
    """Estimated attendees per hour and per day, both from the hourly summaries alone."""
    by_hour = hours.select(F.lit("hour").alias("period"), F.col("hour").alias("period_start"), "urlkey", F.hll_sketch_estimate("members").alias("members"))
    by_day = hours.groupBy(floor_to_seconds("hour", 86400).alias("period_start"), "urlkey").agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("members"))
    return by_hour.unionByName(by_day.select(F.lit("day").alias("period"), "period_start", "urlkey", "members"))


def topic_families(topics: DataFrame, closest: DataFrame) -> DataFrame:
    """Topics joined by chains of links from each to its closest one: ``urlkey, family, topics``.

    ``closest`` has one ``related_urlkey`` for each ``urlkey`` that has any, as ``closest_topics`` with k = 1 gives
    it; ``topics`` lists all. A family is named after its first topic in code-point order. Every
    chain ends in two topics that are each other's closest, since similarity never falls along it. Each round
    doubles how far a topic looks ahead, so a few rounds reach the end of every chain.
    """
    links = materialize(closest.select("urlkey", F.col("related_urlkey").alias("next")))
    ahead = links
    while True:
        further = ahead.select("urlkey", F.col("next").alias("_at")).join(ahead.select(F.col("urlkey").alias("_at"), F.col("next").alias("_then")), "_at")
        further = materialize(further.select("urlkey", F.col("_then").alias("next"), (F.col("_then") != F.col("_at")).alias("_moved")))
        ahead = further.drop("_moved")
        if not further.where("_moved").take(1):
            break
    # Either of the two at the end may have been reached.
    ends = ahead.join(links.select(F.col("urlkey").alias("next"), F.col("next").alias("_other")), "next").select("urlkey", F.least("next", "_other").alias("_end"))
    placed = topics.select("urlkey").distinct().join(ends, "urlkey", "left").withColumn("_end", F.coalesce("_end", "urlkey"))
    named = placed.groupBy("_end").agg(F.min("urlkey").alias("family"), F.count(F.lit(1)).alias("topics"))
    return placed.join(named, "_end").select("urlkey", "family", "topics")
