"""Stored feeds come back as they were, and odd payloads are judged by their JSON types."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from trendflow.operators import trends as TR
from trendflow.operators import validate as V
from trendflow.plans import streams as ST
from trendflow.schemas import ENVELOPE_SCHEMA
from trendflow.sources.messages import read_message_log
from trendflow.streaming import jobs as S


def store(spark, path, first, values):
    """Append made-up messages from offset ``first`` on."""
    rows = [(None, None if v is None else v.encode(), ST.TOPIC, 0, first + i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_a_restart_from_latest_keeps_what_was_stored_between(spark, tmp_path):
    log, position = f"{tmp_path}/log", f"{tmp_path}/position"

    def run():
        stream = read_message_log(spark, log, ST.TOPIC, starting="latest", start_position=position)
        S.start_file_sink(stream, f"{tmp_path}/ck", f"{tmp_path}/out")
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tmp_path}/out").count()

    store(spark, log, 0, ["a", "b"])
    assert run() == 0
    store(spark, log, 2, ["c", "d", "e", "f"])
    assert run() == 4


def test_archived_payloads_keep_their_line_breaks(spark, tmp_path):
    payloads = ["{}", "two\nlines", "ends in a break\n", "", "\r\n", "{}"]
    store(spark, f"{tmp_path}/rsvp_messages.parquet", 0, [*payloads, None])
    assert sorted(r.line for r in ST.archive_rsvp_lines(spark, str(tmp_path)).collect()) == sorted(payloads)


@pytest.mark.parametrize("text, accepted", [("[2026] New Year party", True), ("{}", True), ("[1, 2]", True), ('{"a": 1}', True), ({}, False), ([1], False), (7, True), (None, True)])
def test_text_fields_are_judged_by_their_json_type(spark, text, accepted):
    # Made-up payloads with the same content in one field of each level.
    def topic(x):
        return {"urlkey": "tea", "topic_name": x}

    payloads = [{"group": {"group_country": "us", "group_topics": [topic("t")]}, "response": text},
                {"group": {"group_country": "us", "group_topics": [topic("t")]}, "event": {"event_name": text}},
                {"group": {"group_country": "us", "group_topics": [topic("t"), topic(text)]}}]
    rows = spark.createDataFrame([(i, json.dumps(p).encode()) for i, p in enumerate(payloads)], "offset long, value binary")
    assert [r.reason is None for r in V.strict_check(rows, ["offset"]).orderBy("offset").collect()] == [accepted] * 3


def test_percent_ranks_equal_the_window_function(spark):
    counts = spark.range(300).select((F.col("id") % 7).alias("window_start"), F.col("id").alias("urlkey"), (F.col("id") * 31 % 11).alias("n"))
    counts = counts.union(spark.createDataFrame([(99, 1, 5)], counts.schema))
    counts.createOrReplaceTempView("ranked_counts")
    want = spark.sql("SELECT *, percent_rank() OVER (PARTITION BY window_start ORDER BY n) FROM ranked_counts")
    assert sorted(map(tuple, TR.percent_rank_per_window(counts).collect())) == sorted(map(tuple, want.collect()))
