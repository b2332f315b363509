"""From RSVP records to topic mentions, the unit every trend count counts.

A mention is one element of an RSVP group's topic list. Responses and
guests add no weight, a repeated topic or a redelivered RSVP counts again,
and an empty or null list gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendflow.functions import event_time, format_mention


def select_topics(rsvps: DataFrame) -> DataFrame:
    """Project each RSVP to ``mtime, country, city, topics``, all as stored."""
    return rsvps.select(
        F.col("mtime"),
        F.col("group.group_country").alias("country"),
        F.col("group.group_city").alias("city"),
        F.col("group.group_topics").alias("topics"),
    )


def topic_mentions(rsvps: DataFrame, keep: tuple[str, ...] = ("rsvp_id", "mtime")) -> DataFrame:
    """One row per element of ``group.group_topics``.

    Columns are ``keep`` (top-level RSVP columns), ``city``, ``country``,
    ``urlkey`` and ``pos``, the 0-based place in the list. A null element, or
    one without ``urlkey``, gives a null ``urlkey``.
    """
    return (rsvps
            .select(*keep,
                    F.col("group.group_city").alias("city"),
                    F.col("group.group_country").alias("country"),
                    F.posexplode(F.col("group.group_topics")).alias("pos", "topic"))
            .select(*keep, "city", "country", F.col("topic.urlkey").alias("urlkey"), "pos"))


def in_country(df: DataFrame, country: str = "us", column: str = "country") -> DataFrame:
    """Keep rows whose country equals ``country`` exactly (case and spaces count)."""
    return df.where(F.col(column) == F.lit(country))


def with_event_time(df: DataFrame, ms: str = "mtime", name: str = "event_time") -> DataFrame:
    """Add the whole-second event time of a millisecond column, dropping rows without one."""
    return df.withColumn(name, event_time(ms)).where(F.col(name).isNotNull())


def mention_lines(mentions: DataFrame) -> DataFrame:
    """Each mention as its one-line text form, in a column ``line``."""
    return mentions.select(format_mention().alias("line"))


def us_mentions(rsvps: DataFrame, country: str = "us") -> DataFrame:
    """Timed mentions of one country, for counting: ``rsvp_id, mtime, urlkey, event_time``.

    Only the topic keys are unnested (``group_topics.urlkey``), so the scan
    reads no other topic field.
    """
    m = rsvps.select("rsvp_id", "mtime", F.col("group.group_country").alias("country"),
                     F.explode(F.col("group.group_topics.urlkey")).alias("urlkey"))
    return with_event_time(in_country(m, country)).drop("country")

