"""Operators on small hand-made inputs, including odd and bad rows, and their algebraic laws."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendflow.functions import event_time
from trendflow.operators import decode as D
from trendflow.operators import mentions as M
from trendflow.operators import trends as TR
from trendflow.operators import validate as V
from trendflow.operators.conform import SchemaMismatch, conform
from trendflow.schemas import ENVELOPE_SCHEMA, RSVP_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC in milliseconds

# Made-up RSVPs with hand-worked answers: a guest adds no weight (1), a
# redelivery counts twice (2), a repeated topic counts twice and the last
# millisecond stays in its window (4), a "no" counts and the boundary opens the
# next window (5), the country test is exact (6, 7), an empty list gives no rows (8).
SMALL_FEED = [
    {"rsvp_id": 1, "mtime": T0 + 1000, "response": "yes", "guests": 3,
     "group": {"group_country": "us", "group_city": "Austin", "group_topics": [{"urlkey": "python"}, {"urlkey": "data"}]}},
    {"rsvp_id": 2, "mtime": T0 + 1500, "response": "yes",
     "group": {"group_country": "us", "group_city": "Austin", "group_topics": [{"urlkey": "python"}]}},
    {"rsvp_id": 2, "mtime": T0 + 1500, "response": "yes",
     "group": {"group_country": "us", "group_city": "Austin", "group_topics": [{"urlkey": "python"}]}},
    {"rsvp_id": 3, "mtime": T0 + 7000, "response": "yes",
     "group": {"group_country": "us", "group_city": "Boston", "group_topics": [{"urlkey": "python"}, {"urlkey": "hiking"}]}},
    {"rsvp_id": 4, "mtime": T0 + 59999, "response": "yes",
     "group": {"group_country": "us", "group_city": "Boston", "group_topics": [{"urlkey": "data"}, {"urlkey": "data"}]}},
    {"rsvp_id": 5, "mtime": T0 + 60000, "response": "no",
     "group": {"group_country": "us", "group_city": "Austin", "group_topics": [{"urlkey": "python"}]}},
    {"rsvp_id": 6, "mtime": T0 + 2000, "response": "yes",
     "group": {"group_country": "gb", "group_city": "London", "group_topics": [{"urlkey": "python"}]}},
    {"rsvp_id": 7, "mtime": T0 + 3000, "response": "yes",
     "group": {"group_country": "US", "group_city": "Austin", "group_topics": [{"urlkey": "python"}]}},
    {"rsvp_id": 8, "mtime": T0 + 4000, "response": "yes",
     "group": {"group_country": "us", "group_city": "Austin", "group_topics": []}},
]

W0 = dt.datetime(2024, 1, 1, 0, 0)
W1 = dt.datetime(2024, 1, 1, 0, 1)


def _rsvps(spark, records):
    lines = spark.createDataFrame([(json.dumps(r),) for r in records], "line string")
    return lines.select(F.from_json("line", RSVP_SCHEMA).alias("r")).select("r.*")


def test_small_feed_counts_and_ranks(spark):
    rsvps = _rsvps(spark, SMALL_FEED)
    assert M.topic_mentions(rsvps).count() == 11
    mentions = M.us_mentions(rsvps)
    assert mentions.count() == 9
    counts = TR.tumbling_counts(mentions)
    ranked = TR.percent_rank_per_window(counts.select("window_start", "urlkey", "n"))
    got = {(r.window_start, r.urlkey): (r.n, r.pct_rank) for r in ranked.collect()}
    assert got == {(W0, "python"): (4, 1.0), (W0, "data"): (3, 0.5), (W0, "hiking"): (1, 0.0),
                   (W1, "python"): (1, 0.0)}


def test_small_feed_sliding_windows(spark):
    mentions = M.us_mentions(_rsvps(spark, SMALL_FEED))
    first = mentions.where(F.col("event_time") < F.lit(W0 + dt.timedelta(seconds=10)))
    per_batch = TR.sliding_batch_counts(TR.batch_counts(first))
    rows = per_batch.where(F.col("window_start") == F.lit(W0)).collect()
    assert sorted((r.urlkey, r.n) for r in rows) == [("data", 1), ("hiking", 1), ("python", 1), ("python", 3)]
    totals = TR.sliding_counts(first).where(F.col("window_start") == F.lit(W0)).collect()
    assert sorted((r.urlkey, r.n) for r in totals) == [("data", 1), ("hiking", 1), ("python", 4)]


def test_event_time_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0, 999, 1000, 1999, -1, None, 253402300799999, 253402300800000,
                                               9223372036854775807]], "mtime long")
    got = [r.t for r in df.select(event_time("mtime").alias("t")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got[:4] == [epoch, epoch, epoch + dt.timedelta(seconds=1), epoch + dt.timedelta(seconds=1)]
    assert got[4] is None and got[5] is None and got[7] is None and got[8] is None
    assert got[6] == dt.datetime(9999, 12, 31, 23, 59, 59)


def _envelopes(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8") if isinstance(p, str) else p, "rsvp-events", 0, i,
             dt.datetime(2024, 1, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


# Made-up payloads covering the bad and drifting cases both decoders must handle.
BAD_CASES = [
    # (payload, kept by the lenient decoder, rejected by the strict validator)
    ('{"rsvp_id":1,"group":{"group_country":"us","group_topics":[{"urlkey":"a"}]}}', True, False),
    ("junk", False, True),
    ('{"rsvp_id":1,', False, True),
    ("", False, True),
    (None, False, True),
    ("null", False, True),
    ('[{"rsvp_id":1}]', False, True),
    ('﻿{"rsvp_id":1,"group":{"group_country":"us","group_topics":[]}}', False, True),
    ('{"rsvp_id":1,"extra":1,"group":{"group_country":"us","group_topics":[]}}', True, True),
    ('{"rsvp_id":1,"member":{"x":1},"group":{"group_country":"us","group_topics":[]}}', True, False),
    ('{"MTIME":1,"group":{"group_country":"us","group_topics":[]}}', True, True),
    ('{"guests":"many","group":{"group_country":"us","group_topics":[]}}', False, True),
    ('{"mtime":"12","group":{"group_country":"us","group_topics":[]}}', False, False),
    ('{"mtime":1.5,"group":{"group_country":"us","group_topics":[]}}', False, False),
    ('{"mtime":"1.5","group":{"group_country":"us","group_topics":[]}}', False, True),
    ('{"group":{"group_country":5,"group_topics":[{"urlkey":"a"}]}}', True, False),
    ('{"group":{"group_country":"us","group_topics":[]}} tail', True, False),
    ('{"rsvp_id":1}', True, True),
    ('{"group":{"group_country":"us"}}', True, True),
    ('{"group":{"group_country":"us","group_topics":[null]}}', True, True),
    ('{"group":{"group_topics":[{"urlkey":"a"}]}}', True, True),
    ('{"group":{"group_topics":[]}}', True, False),
    ('{"group":{"group_country":"us","group_topics":[{"topic_name":"A"}]}}', True, False),
    ('{"group":"x"}', False, True),
    ('{"group":{"group_country":"us","group_topics":"x"}}', False, True),
    ('{"mtime":92233720368547758070,"group":{"group_country":"us","group_topics":[]}}', False, True),
    (b'{"group":{"group_country":"us","group_city":"\xff","group_topics":[]}}', True, False),
]


def test_lenient_and_strict_decoders_on_bad_rows(spark):
    msgs = _envelopes(spark, [p for p, _, _ in BAD_CASES])
    kept = {r.offset for r in D.decode_lenient(msgs, keep=["offset"]).collect()}
    assert kept == {i for i, (_, k, _) in enumerate(BAD_CASES) if k}
    checked = V.strict_check(msgs, ["offset"]).collect()
    rejected = {r.offset for r in checked if r.reason is not None}
    assert rejected == {i for i, (_, _, rej) in enumerate(BAD_CASES) if rej}


def test_conform_names_the_missing_field(spark):
    rsvps = _rsvps(spark, SMALL_FEED)
    assert conform(rsvps).count() == len(SMALL_FEED)
    broken = rsvps.withColumn("group", F.col("group").dropFields("group_city"))
    with pytest.raises(SchemaMismatch, match="group.group_city"):
        conform(broken)
    with pytest.raises(SchemaMismatch, match="mtime"):
        conform(rsvps.withColumn("mtime", F.col("mtime").cast("string")))


topic = st.sampled_from(["a", "b", "c", None])
rsvp = st.fixed_dictionaries({
    "mtime": st.one_of(st.none(), st.integers(min_value=T0, max_value=T0 + 180_000)),
    "group": st.fixed_dictionaries({
        "group_country": st.sampled_from(["us", "gb", "US", None]),
        "group_topics": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.fixed_dictionaries({"urlkey": topic})),
                                                      max_size=4))}),
})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rsvp, max_size=25))
def test_count_laws(spark, records):
    rsvps = _rsvps(spark, records) if records else spark.createDataFrame([], RSVP_SCHEMA)
    mentions = M.us_mentions(rsvps)
    timed = mentions.count()
    tumbling = TR.tumbling_counts(mentions).agg(F.sum("n")).first()[0] or 0
    sliding = TR.sliding_counts(mentions)
    assert tumbling == timed
    assert (sliding.agg(F.sum("n")).first()[0] or 0) == 2 * timed
    regrouped = (TR.sliding_batch_counts(TR.batch_counts(mentions)).groupBy("window_start", "urlkey")
                 .agg(F.sum("n").alias("n")))
    key = lambda rows: sorted((str(r.window_start), str(r.urlkey), r.n) for r in rows)
    assert key(regrouped.collect()) == key(sliding.collect())


def test_results_do_not_depend_on_the_session_zone(spark, data_root):
    from tests.conftest import sf_dir
    from trendflow.plans import messages as P
    from trendflow.plans import rsvp_trends as R
    folder = sf_dir(data_root, "sf0.001")
    jobs = [R.tumbling_topic_counts, R.sliding_topic_totals, P.decode_quality_summary, P.arrival_second_topic_counts]
    key = lambda df: sorted(tuple(str(x) for x in r) for r in df.collect())
    utc = [key(j(spark, folder)) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = [key(j(spark, folder)) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


probe_key = st.sampled_from(["o", "O", "o ", "", None])
probe_value = st.sampled_from(["a", "b", "", "a\nb", None])
