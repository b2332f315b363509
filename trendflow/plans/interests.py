"""Jobs over stored RSVPs that describe topics by the groups, cities and people they occur with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.operators import interests as I
from trendflow.operators import mentions as M
from trendflow.operators.suggestions import event_rows, suggest_events
from trendflow.session import materialize, run_folder
from trendflow.sources.tables import read_table

#: 2026-05-16 19:00 UTC; events that start later can be suggested.
NEXT_EVENTS_AFTER_MS = 1_778_958_000_000


def _us_group_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each group of the US with each of its topics, once."""
    rsvps = M.in_country(read_table(spark, data_dir, "rsvps"), column="group.group_country")
    return rsvps.select(F.col("group.group_id").alias("group_id"), F.explode("group.group_topics.urlkey").alias("urlkey")).dropna().distinct()


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic the ten that US groups most typically combine with it."""
    return I.closest_topics(I.shared_groups(_us_group_topics(spark, data_dir)))


def topic_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics of US groups sorted into families, each topic with the one closest to it."""
    topics = materialize(_us_group_topics(spark, data_dir))
    return I.topic_families(topics, I.closest_topics(I.shared_groups(topics), k=1))


def city_signature_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten topics that each US city mentions more than the country does."""
    rsvps = M.in_country(read_table(spark, data_dir, "rsvps"), column="group.group_country")
    mentions = rsvps.select(F.col("group.group_state").alias("state"), F.col("group.group_city").alias("city"), F.explode("group.group_topics.urlkey").alias("urlkey"))
    return I.signature_topics(materialize(mentions.groupBy("state", "city", "urlkey").agg(F.count(F.lit(1)).alias("n"))))


def topic_bursts(spark: SparkSession, data_dir: str, quiet_seconds: int = 60) -> DataFrame:
    """When interest in each US topic flares up, and how long it lasts."""
    return I.bursts(M.us_mentions(read_table(spark, data_dir, "rsvps")), quiet_seconds)


def topic_attendees_by_hour_and_day(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How many different people say yes to each US topic per hour and per day, estimated.

    The hourly summaries are stored under ``folder`` (a fresh one by default); days are made from them.
    """
    folder = folder or run_folder(spark, "hourly-attendees")
    coming = read_table(spark, data_dir, "rsvps").where("response = 'yes' and member.member_id is not null")
    rows = M.in_country(coming, column="group.group_country").select("mtime", F.col("member.member_id").alias("member_id"), F.explode("group.group_topics.urlkey").alias("urlkey"))
    I.hourly_attendees(M.with_event_time(rows)).write.parquet(folder)
    return I.attendees_by_period(spark.read.parquet(folder))


def event_suggestions(spark: SparkSession, data_dir: str, after_ms: int = NEXT_EVENTS_AFTER_MS) -> DataFrame:
    """Up to ten coming events for every member, in their own cities and on topics they said yes to."""
    return suggest_events(event_rows(read_table(spark, data_dir, "rsvps")), after_ms)


# Reference SQL (DuckDB dialect) over views named after the tables.
EVENT_SUGGESTIONS_DUCKDB = f"""
WITH r AS (
  SELECT event.event_id AS e, member.member_id AS m, response = 'yes' AS yes, event."time" > {NEXT_EVENTS_AFTER_MS} AS coming, "group".group_topics AS topics,
         CASE WHEN trim("group".group_city, ' ') <> '' THEN {{'a': "group".group_country, 'b': "group".group_state, 'c': "group".group_city}}::VARCHAR END AS place
  FROM rsvps WHERE event.event_id IS NOT NULL),
p AS (SELECT DISTINCT e, place FROM r WHERE place IS NOT NULL),
t AS (SELECT DISTINCT e, topic FROM (SELECT e, unnest(topics).urlkey AS topic FROM r) WHERE topic IS NOT NULL),
y AS (SELECT DISTINCT m, e FROM r WHERE yes AND m IS NOT NULL),
n AS (SELECT e, count(*) AS yes_members FROM y GROUP BY e),
mp AS (SELECT DISTINCT m, place FROM y JOIN p USING (e)),
mt AS (SELECT DISTINCT m, topic FROM y JOIN t USING (e)),
c AS (SELECT DISTINCT e FROM r WHERE coming),
f AS (SELECT m, e FROM c JOIN p USING (e) JOIN mp USING (place) INTERSECT SELECT m, e FROM c JOIN t USING (e) JOIN mt USING (topic)),
s AS (SELECT m, e, coalesce(yes_members, 0) AS yes_members FROM f LEFT JOIN n USING (e) WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.m = f.m AND r.e = f.e))
SELECT m AS member_id, CAST(row_number() OVER w AS INTEGER) AS position, e AS event_id, yes_members
FROM s WINDOW w AS (PARTITION BY m ORDER BY yes_members DESC, e) QUALIFY row_number() OVER w <= 10
"""

RELATED_TOPICS_DUCKDB = """
WITH g AS (
  SELECT DISTINCT group_id, urlkey
  FROM (SELECT "group".group_id AS group_id, unnest("group".group_topics).urlkey AS urlkey FROM rsvps WHERE "group".group_country = 'us')
  WHERE group_id IS NOT NULL AND urlkey IS NOT NULL),
s AS (SELECT urlkey, count(*) AS groups FROM g GROUP BY ALL),
p AS (SELECT x.urlkey AS a, y.urlkey AS b, count(*) AS shared FROM g x JOIN g y USING (group_id) WHERE x.urlkey <> y.urlkey GROUP BY ALL),
r AS (SELECT a, b, shared, shared / (sa.groups + sb.groups - shared) AS similarity FROM p JOIN s sa ON a = sa.urlkey JOIN s sb ON b = sb.urlkey)
SELECT a AS urlkey, CAST(row_number() OVER w AS INTEGER) AS position, b AS related_urlkey, shared AS shared_groups, similarity
FROM r WINDOW w AS (PARTITION BY a ORDER BY similarity DESC, b) QUALIFY row_number() OVER w <= 10
"""

CITY_SIGNATURE_TOPICS_DUCKDB = """
WITH m AS (SELECT "group".group_state AS state, "group".group_city AS city, unnest("group".group_topics).urlkey AS urlkey FROM rsvps WHERE "group".group_country = 'us'),
c AS (SELECT state, city, urlkey, count(*) AS n FROM m GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY urlkey) AS u, sum(n) OVER () AS total, sum(n) OVER (PARTITION BY state, city) AS own FROM c)
SELECT state, city, CAST(row_number() OVER w AS INTEGER) AS position, urlkey, n, n / own AS city_share, u / total AS us_share
FROM t WHERE trim(city, ' ') <> '' AND n * total > u * own
WINDOW w AS (PARTITION BY state, city ORDER BY n * total - u * own DESC, urlkey NULLS LAST) QUALIFY row_number() OVER w <= 10
"""

TOPIC_BURSTS_DUCKDB = """
WITH m AS (SELECT mtime // 1000 AS t, unnest("group".group_topics).urlkey AS urlkey FROM rsvps WHERE "group".group_country = 'us' AND mtime >= 0 AND mtime < 253402300800000),
s AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY urlkey ORDER BY t) <= 60 THEN 0 ELSE 1 END AS starts FROM m),
b AS (SELECT *, sum(starts) OVER (PARTITION BY urlkey ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM s)
SELECT urlkey, to_timestamp(min(t)) AS burst_start, to_timestamp(max(t)) AS burst_end, count(*) AS n FROM b GROUP BY urlkey, burst
"""
