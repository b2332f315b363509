"""Topic profiles agree with plain SQL over the tables, and with hand-made rows where exactness matters."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir
from trendflow.operators import interests as I
from trendflow.operators.suggestions import suggest_events
from trendflow.plans import interests as P


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(P.related_topics, P.RELATED_TOPICS_DUCKDB), (P.city_signature_topics, P.CITY_SIGNATURE_TOPICS_DUCKDB), (P.topic_bursts, P.TOPIC_BURSTS_DUCKDB), (P.event_suggestions, P.EVENT_SUGGESTIONS_DUCKDB)])
def test_jobs_equal_their_sql(spark, data_root, sf, job, sql):
    folder = sf_dir(data_root, sf)
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


def test_shares_that_doubles_cannot_tell_apart(spark):
    # The excess of 'z' is greater than that of 'y' by one part in 3 * 10**18.
    half = 5 * 10**8
    city, others = 2 * half + 1, 2 * (2 * half + 1) - 1
    counts = spark.createDataFrame([("s", "x", "y", half), ("s", "x", "z", half + 1), (None, " ", "z", 2), (None, " ", "c", others)], "state string, city string, urlkey string, n long")
    total = city + others + 2
    assert half / city - half / total == (half + 1) / city - (half + 3) / total
    assert [(r.position, r.urlkey) for r in I.signature_topics(counts).orderBy("position").collect()] == [(1, "z"), (2, "y")]


def _families(topics, links):
    family = {t: {t} for t in topics}
    for a, b in links:
        joined = family[a] | family[b]
        family.update(dict.fromkeys(joined, joined))
    return {(t, min(own, key=str.encode), len(own)) for t, own in family.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_topic_families(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    links = [(r.urlkey, r.related_urlkey) for r in P.related_topics(spark, folder).where("position = 1").collect()]
    rows = [tuple(r) for r in P.topic_families(spark, folder).collect()]
    assert set(rows) == _families([r[0] for r in rows], links) and len(rows) == len({r[0] for r in rows})
    assert {a for a, _ in links} <= {r[0] for r in rows}


def test_long_chains_are_one_family(spark):
    links = [(f"t{k:03}", f"t{k + 1:03}") for k in range(200)] + [("t200", "t199"), ("a", "b"), ("b", "a")]
    topics = [(t,) for t in {"alone", *(x for link in links for x in link)}]
    got = I.topic_families(spark.createDataFrame(topics, "urlkey string"), spark.createDataFrame(links, "urlkey string, related_urlkey string"))
    assert {tuple(r) for r in got.collect()} == _families([t for t, in topics], links)


@pytest.mark.parametrize("sf", ["sf0.1", "odd"])
def test_estimated_attendees(spark, data_root, sf):
    exact = defaultdict(set)
    for r in pq.read_table(f"{sf_dir(data_root, sf)}/rsvps.parquet", columns=["group", "member", "mtime", "response"]).to_pylist():
        group, member, ms = r["group"] or {}, r["member"] or {}, r["mtime"]
        if r["response"] == "yes" and group.get("group_country") == "us" and member.get("member_id") is not None and ms is not None and 0 <= ms < 253402300800000:
            for topic in group["group_topics"] or []:
                for period, seconds in (("hour", 3600), ("day", 86400)):
                    start = dt.datetime.fromtimestamp(ms // 1000 // seconds * seconds, dt.timezone.utc).replace(tzinfo=None)
                    exact[period, start, topic and topic["urlkey"]].add(member["member_id"])
    rows = P.topic_attendees_by_hour_and_day(spark, sf_dir(data_root, sf)).collect()
    assert len(rows) == len(exact) and {tuple(r)[:3] for r in rows} == set(exact)
    for period in ("hour", "day"):
        own = [(r.members, len(exact[tuple(r)[:3]])) for r in rows if r.period == period]
        assert sum(abs(a - b) <= max(1, 0.05 * b) for a, b in own) >= 0.95 * len(own)


def test_days_are_merged_from_many_attendees(spark):
    people = spark.range(60_000).selectExpr("id % 20000 as member_id", "timestamp_seconds(1778947200 + (id % 5) * 3600) as event_time", "'big' as urlkey")
    day = I.attendees_by_period(I.hourly_attendees(people)).where("period = 'day'").collect()
    assert len(day) == 1 and abs(day[0].members - 20_000) <= 1_000


def _suggestions(rows, k):
    places, topics, answered, liked, coming = (defaultdict(set) for _ in range(5))
    for event, member, yes, start, place, keys in rows:
        places[event] |= {place} - {None}
        topics[event] |= set(keys)
        answered[member].add(event)
        liked[member] |= {event} if yes else set()
        coming[start > 0].add(event)
    goers = {e: sum(e in own for own in liked.values()) for e in places}
    out = set()
    for member, own in liked.items():
        near, likes = (set().union(*(x[e] for e in own)) for x in (places, topics))
        fits = [e for e in coming[True] - answered[member] if places[e] & near and topics[e] & likes]
        out |= {(member, n, e, goers[e]) for n, e in enumerate(sorted(fits, key=lambda e: (-goers[e], e))[:k], 1)}
    return out


def test_suggestions_beyond_the_best_attended_events(spark):
    """Made-up answers: 300 events in two places, where some members like only rare topics and one has answered most events."""
    pick = random.Random(3)
    events = {f"e{i:03}": (pick.choice("ab"), ["all"] if i % 3 else [f"rare{i % 7}"]) for i in range(300)}
    rows = []
    for member in range(120):
        for event in pick.sample(sorted(events), 250 if member == 0 else pick.randrange(1, 5)):
            place, topics = events[event]
            rows.append((event, member, pick.random() < 0.7, pick.choice((0, 1)), pick.choice((place, place, None)), topics))
    table = spark.createDataFrame(rows, "event_id string, member_id long, yes boolean, start_ms long, place string, topics array<string>")
    got = [tuple(r) for r in suggest_events(table, 0, 5).collect()]
    assert set(got) == _suggestions(rows, 5) and len(got) == len(set(got))
