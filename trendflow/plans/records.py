"""Jobs over the typed RSVP table (``rsvps``): shape checks and the field tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trendflow.operators.conform import conform
from trendflow.operators.decode import flat_rsvp_columns
from trendflow.schemas import tree_lines
from trendflow.sources.tables import read_table


def conform_rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail naming the field if the table does not fit the RSVP record; else flatten it."""
    return conform(read_table(spark, data_dir, "rsvps")).select(*flat_rsvp_columns())


def schema_tree(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """The printed field tree of ``schema`` as rows ``line_no, line`` (line 0 is ``root``)."""
    lines = tree_lines(schema)
    return spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")


def describe_rsvp_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The field tree of the typed RSVP table, one row per printed line."""
    return schema_tree(spark, read_table(spark, data_dir, "rsvps").schema)


# Reference SQL (DuckDB dialect) for the flattened records, over a view ``rsvps``.
CONFORM_RSVPS_DUCKDB = """
SELECT event.event_id, event.event_name, event.event_url, event."time" AS event_time,
       "group".group_city, "group".group_country, "group".group_id, "group".group_lat, "group".group_lon,
       "group".group_name, "group".group_state, "group".group_topics, "group".group_urlname,
       guests, member.member_id, member.member_name, member.photo AS member_photo,
       mtime, response, rsvp_id, venue.lat AS venue_lat, venue.lon AS venue_lon, venue.venue_id,
       venue.venue_name, visibility
FROM rsvps
"""
