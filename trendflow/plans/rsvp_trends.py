"""Trend jobs over stored RSVP records (table ``rsvps``).

They count US topic mentions per one-minute event-time window, per
one-second batch and per 10-second window sliding every 5 seconds, list each
window's leaders and rank topics within a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendflow.functions import event_time
from trendflow.operators import mentions as M
from trendflow.operators import trends as TR
from trendflow.sources.tables import read_table

TOP_K = 10
MINUTE = "1 minute"
SLIDE_SIZE, SLIDE_STEP = "10 seconds", "5 seconds"


def _rsvps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rsvps")


def _us_timed_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.us_mentions(_rsvps(spark, data_dir).select("rsvp_id", "mtime", "group"))


def rsvp_topic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RSVP's time, group country, group city and topic list, as stored."""
    return M.select_topics(_rsvps(spark, data_dir))


def topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group topic of each RSVP, with its place in the list."""
    return M.topic_mentions(_rsvps(spark, data_dir)).select(
        "rsvp_id", "mtime", "city", "country", "urlkey", "pos")


def us_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic mentions of groups whose country is exactly ``us``."""
    m = M.in_country(M.topic_mentions(_rsvps(spark, data_dir)))
    return m.select("rsvp_id", "mtime", "city", "urlkey", "pos")


def mention_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention, all countries, as ``mtime = M, city = C, country = K, urlkey = U``."""
    return M.mention_lines(M.topic_mentions(_rsvps(spark, data_dir)))


def rsvp_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each RSVP's millisecond ``mtime`` as a whole-second UTC timestamp (null when out of range)."""
    return _rsvps(spark, data_dir).select("rsvp_id", "mtime", event_time("mtime").alias("event_time"))


def tumbling_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """US mentions per topic and one-minute event-time window."""
    return TR.tumbling_counts(_us_timed_mentions(spark, data_dir), size=MINUTE)


def per_second_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """US mentions per topic within each one-second batch of event time."""
    return TR.batch_counts(_us_timed_mentions(spark, data_dir))


def sliding_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-second counts in each 10-second window sliding every 5 seconds, unsummed."""
    per_second = TR.batch_counts(_us_timed_mentions(spark, data_dir))
    return TR.sliding_batch_counts(per_second, SLIDE_SIZE, SLIDE_STEP)


def sliding_topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """US mentions per topic in 10-second windows sliding every 5 seconds."""
    return TR.sliding_counts(_us_timed_mentions(spark, data_dir), size=SLIDE_SIZE, slide=SLIDE_STEP)


def top10_batch_counts_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, the ten largest one-second counts (a topic may appear once per second)."""
    rows = sliding_batch_counts(spark, data_dir)
    top = TR.top_k_per_window(rows, TOP_K, order=TR.leader_order("n", "urlkey", "batch_start"))
    return top.select("window_start", "position", "urlkey", "batch_start", "n")


def top10_topic_totals_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, the ten topics with the most US mentions."""
    top = TR.top_k_per_window(sliding_topic_totals(spark, data_dir), TOP_K)
    return top.select("window_start", "position", "urlkey", "n")


def top10_topics_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per one-minute window, the ten most mentioned US topics."""
    top = TR.top_k_per_window(tumbling_topic_counts(spark, data_dir), TOP_K)
    return top.select("window_start", "position", "urlkey", "n")


def topic_percent_rank_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's percent rank by count within its one-minute window."""
    counts = tumbling_topic_counts(spark, data_dir).select("window_start", "urlkey", "n")
    return TR.percent_rank_per_window(counts)


def ranked_topics_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """All windowed topic ranks numbered by rank descending, then window ascending."""
    ranked = topic_percent_rank_per_minute(spark, data_dir)
    return TR.order_by_rank(ranked).select("seq", "window_start", "urlkey", "n", "pct_rank")


def topic_counts_per_minute_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per country (as stored), topic and one-minute window, every country at once."""
    m = M.with_event_time(M.topic_mentions(_rsvps(spark, data_dir)))
    counts = TR.tumbling_counts(m, size=MINUTE, keys=("country", "urlkey"))
    return counts.select("window_start", "country", "urlkey", "n")


# The top-ten query the rolling job runs over its view of one window's
# totals, applied to every window of the view at once.
TOP10_WORDS_SQL = """
SELECT window_start, word, count FROM (
  SELECT window_start, word, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC) AS rn
  FROM words)
WHERE rn <= 10
"""


def sql_top10_over_window_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the sliding-window totals as view ``words`` and take each window's top ten in SQL."""
    totals = TR.as_word_counts(sliding_topic_totals(spark, data_dir))
    return TR.query_view(totals.select("window_start", "word", "count"), TOP10_WORDS_SQL, "words")


# Reference SQL (DuckDB dialect) for the jobs above, over a view ``rsvps``.
# A mention is one element of the group's topic list; event time is
# ``mtime // 1000`` seconds for 0 <= mtime < 253402300800000.
MENTIONS_DUCKDB = """
WITH mentions AS (
  SELECT rsvp_id, mtime, "group".group_city AS city, "group".group_country AS country,
         unnest("group".group_topics).urlkey AS urlkey,
         generate_subscripts("group".group_topics, 1) - 1 AS pos
  FROM rsvps),
timed AS (
  SELECT *, mtime // 1000 AS sec FROM mentions
  WHERE mtime >= 0 AND mtime < 253402300800000)
"""

RSVP_TOPIC_FIELDS_DUCKDB = """
SELECT mtime, "group".group_country AS country, "group".group_city AS city,
       "group".group_topics AS topics FROM rsvps
"""

TOPIC_MENTIONS_DUCKDB = MENTIONS_DUCKDB + "SELECT rsvp_id, mtime, city, country, urlkey, pos FROM mentions"

US_TOPIC_MENTIONS_DUCKDB = MENTIONS_DUCKDB + """
SELECT rsvp_id, mtime, city, urlkey, pos FROM mentions WHERE country = 'us'
"""

MENTION_LOG_LINES_DUCKDB = MENTIONS_DUCKDB + """
SELECT 'mtime = ' || coalesce(mtime::VARCHAR, 'null') || ', city = ' || coalesce(city, 'null')
       || ', country = ' || coalesce(country, 'null') || ', urlkey = ' || coalesce(urlkey, 'null') AS line
FROM mentions
"""

RSVP_EVENT_TIMES_DUCKDB = """
SELECT rsvp_id, mtime,
       CASE WHEN mtime >= 0 AND mtime < 253402300800000 THEN to_timestamp(mtime // 1000) END AS event_time
FROM rsvps
"""

TUMBLING_TOPIC_COUNTS_DUCKDB = MENTIONS_DUCKDB + """
SELECT to_timestamp(sec // 60 * 60) AS window_start, to_timestamp(sec // 60 * 60 + 60) AS window_end,
       urlkey, count(*) AS n
FROM timed WHERE country = 'us' GROUP BY ALL
"""

PER_SECOND_TOPIC_COUNTS_DUCKDB = MENTIONS_DUCKDB + """
SELECT to_timestamp(sec) AS batch_start, urlkey, count(*) AS n
FROM timed WHERE country = 'us' GROUP BY ALL
"""

SLIDING_BATCH_COUNTS_DUCKDB = MENTIONS_DUCKDB + """
, per_second AS (SELECT sec, urlkey, count(*) AS n FROM timed WHERE country = 'us' GROUP BY ALL)
SELECT to_timestamp((sec // 5 - i) * 5) AS window_start, to_timestamp(sec) AS batch_start, urlkey, n
FROM per_second, range(2) r(i)
"""

SLIDING_TOPIC_TOTALS_DUCKDB = MENTIONS_DUCKDB + """
SELECT to_timestamp((sec // 5 - i) * 5) AS window_start, urlkey, count(*) AS n
FROM timed, range(2) r(i) WHERE country = 'us' GROUP BY ALL
"""

TOP10_BATCH_COUNTS_PER_WINDOW_DUCKDB = """
SELECT window_start, position, urlkey, batch_start, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start
                               ORDER BY n DESC, urlkey ASC NULLS LAST, batch_start) AS position
  FROM ({inner}))
WHERE position <= 10
""".replace("{inner}", SLIDING_BATCH_COUNTS_DUCKDB)

TOP10_TOPIC_TOTALS_PER_WINDOW_DUCKDB = """
SELECT window_start, position, urlkey, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, urlkey ASC NULLS LAST) AS position
  FROM ({inner}))
WHERE position <= 10
""".replace("{inner}", SLIDING_TOPIC_TOTALS_DUCKDB)

TOP10_TOPICS_PER_MINUTE_DUCKDB = """
SELECT window_start, position, urlkey, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, urlkey ASC NULLS LAST) AS position
  FROM ({inner}))
WHERE position <= 10
""".replace("{inner}", TUMBLING_TOPIC_COUNTS_DUCKDB)

TOPIC_PERCENT_RANK_PER_MINUTE_DUCKDB = """
SELECT window_start, urlkey, n, percent_rank() OVER (PARTITION BY window_start ORDER BY n) AS pct_rank
FROM ({inner})
""".replace("{inner}", TUMBLING_TOPIC_COUNTS_DUCKDB)

TOPIC_COUNTS_PER_MINUTE_BY_COUNTRY_DUCKDB = MENTIONS_DUCKDB + """
SELECT to_timestamp(sec // 60 * 60) AS window_start, country, urlkey, count(*) AS n
FROM timed GROUP BY ALL
"""


def topic_minute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and minute: US mentions, the previous minute's mentions (0 if none) and the change.

    Each count is also emitted as the previous count of the next minute, and
    one aggregation pairs them up, so there is no self-join.
    """
    counts = tumbling_topic_counts(spark, data_dir).select("window_start", "urlkey", "n")
    shifted = counts.select("urlkey", F.explode(F.array(
        F.struct(F.col("window_start").alias("w"), F.col("n").alias("cur"), F.lit(0).cast("bigint").alias("prev")),
        F.struct((F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("w"), F.lit(0).cast("bigint").alias("cur"),
                 F.col("n").alias("prev")))).alias("e"))
    paired = (shifted.groupBy(F.col("e.w").alias("window_start"), "urlkey")
              .agg(F.sum("e.cur").alias("n"), F.sum("e.prev").alias("prev_n"),
                   F.max(F.col("e.cur") > 0).alias("_seen")))
    return paired.where("_seen").select("window_start", "urlkey", "n", "prev_n",
                                        (F.col("n") - F.col("prev_n")).alias("change"))


TOPIC_MINUTE_CHANGES_DUCKDB = """
WITH c AS ({inner})
SELECT c.window_start, c.urlkey, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS change
FROM c LEFT JOIN c AS p
  ON p.window_start + INTERVAL 1 MINUTE = c.window_start AND p.urlkey IS NOT DISTINCT FROM c.urlkey
""".replace("{inner}", TUMBLING_TOPIC_COUNTS_DUCKDB)


RISING_MIN_COUNT = 5


def rising_topics_per_hour(spark: SparkSession, data_dir: str, min_count: int = RISING_MIN_COUNT) -> DataFrame:
    """Per hour, the ten topics whose US mentions grew most against the previous hour.

    Only topics with at least ``min_count`` mentions in the hour qualify, so a
    topic going from 0 to 1 does not lead. Ties go to the larger count, then
    the smaller key. Hours pair with their previous hour in one aggregation.
    """
    m = _us_timed_mentions(spark, data_dir)
    hourly = TR.tumbling_counts(m, size="1 hour").select("window_start", "urlkey", "n")
    shifted = hourly.select("urlkey", F.explode(F.array(
        F.struct(F.col("window_start").alias("h"), F.col("n").alias("cur"), F.lit(0).cast("bigint").alias("prev")),
        F.struct((F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("h"), F.lit(0).cast("bigint").alias("cur"),
                 F.col("n").alias("prev")))).alias("e"))
    paired = (shifted.groupBy(F.col("e.h").alias("hour"), "urlkey")
              .agg(F.sum("e.cur").alias("n"), F.sum("e.prev").alias("prev_n"))
              .where(F.col("n") >= F.lit(min_count))
              .withColumn("growth", F.col("n") - F.col("prev_n")))
    order = [F.col("growth").desc(), F.col("n").desc(), F.col("urlkey").asc_nulls_last()]
    top = TR.top_k_per_window(paired, 10, window_col="hour", order=order)
    return top.select("hour", "position", "urlkey", "n", "prev_n", "growth")


RISING_TOPICS_PER_HOUR_DUCKDB = MENTIONS_DUCKDB + """
, hourly AS (SELECT sec // 3600 * 3600 AS h, urlkey, count(*) AS n FROM timed WHERE country = 'us' GROUP BY ALL),
paired AS (
  SELECT c.h, c.urlkey, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS growth
  FROM hourly c LEFT JOIN hourly p ON p.h + 3600 = c.h AND p.urlkey IS NOT DISTINCT FROM c.urlkey
  WHERE c.n >= 5)
SELECT to_timestamp(h) AS hour, position, urlkey, n, prev_n, growth FROM (
  SELECT *, row_number() OVER (PARTITION BY h ORDER BY growth DESC, n DESC, urlkey ASC NULLS LAST) AS position
  FROM paired)
WHERE position <= 10
"""
