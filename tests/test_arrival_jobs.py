"""Arrival-time jobs, the JSON-lines scan and ordered ranks agree with plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.brute import first_object, lenient_keeps, strict_rejects, utf8
from tests.conftest import sf_dir
from trendflow.plans import messages as P
from trendflow.plans import rsvp_trends as R


def _feed(folder):
    rows = pq.read_table(f"{folder}/rsvp_messages.parquet",
                         columns=["partition", "offset", "timestamp", "value"]).to_pylist()
    return [(r["partition"], r["offset"], r["timestamp"], utf8(r["value"])) for r in rows]


def _as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def _sec(ts):
    return int(ts.timestamp())


def _ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def _order(key):
    return (key is None, (key or "").encode())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_json_lines_flag_exactly_the_invalid_records(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    got = {(r.partition, r.offset): r.corrupt_record for r in P.read_rsvp_json_lines(spark, folder).collect()}
    want = {(p, o): (None if lenient_keeps(v) else v) for p, o, _, v in _feed(folder) if v}
    assert got == want


def test_arrival_second_counts(spark, data_root):
    folder = sf_dir(data_root, "odd")
    want = Counter()
    for _, _, ts, v in _feed(folder):
        if not lenient_keeps(v):
            continue
        group = first_object(v).get("group")
        if group is None or _as_text(group.get("group_country")) != "us":
            continue
        for t in group.get("group_topics") or []:
            want[(_ts(_sec(ts)), None if t is None else _as_text(t.get("urlkey")))] += 1
    got = {(r.batch_start, r.urlkey): r.n for r in P.arrival_second_topic_counts(spark, folder).collect()}
    assert got == dict(want)


def _strict_per_second(folder):
    per_second = Counter()
    for _, _, ts, v in _feed(folder):
        if strict_rejects(v):
            continue
        group = first_object(v).get("group")
        if _as_text(group.get("group_country")) != "us":
            continue
        for t in group.get("group_topics"):
            per_second[(_sec(ts), _as_text(t.get("urlkey")))] += 1
    return per_second


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rolling_top10_of_second_counts(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    windows = defaultdict(list)
    for (sec, key), n in _strict_per_second(folder).items():
        for start in (sec - sec % 5, sec - sec % 5 - 5):
            windows[start].append((n, key, sec))
    want = {}
    for start, rows in windows.items():
        rows.sort(key=lambda x: (-x[0], _order(x[1]), x[2]))
        for i, (n, key, sec) in enumerate(rows[:10], 1):
            want[(_ts(start), i)] = (key, n, _ts(sec))
    got = {(r.window_start, r.position): (r.word, r["count"], r.batch_start)
           for r in P.rolling_top10_topics(spark, folder).collect()}
    assert got == want


def test_rolling_top10_of_totals(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    totals = Counter()
    for (sec, key), n in _strict_per_second(folder).items():
        for start in (sec - sec % 5, sec - sec % 5 - 5):
            totals[(start, key)] += n
    windows = defaultdict(list)
    for (start, key), n in totals.items():
        windows[start].append((n, key))
    want = {}
    for start, rows in windows.items():
        rows.sort(key=lambda x: (-x[0], _order(x[1])))
        for i, (n, key) in enumerate(rows[:10], 1):
            want[(_ts(start), i)] = (key, n)
    got = {(r.window_start, r.position): (r.word, r["count"])
           for r in P.rolling_top10_topic_totals(spark, folder).collect()}
    assert got == want


def test_sql_top10_keeps_the_largest_counts(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    totals = defaultdict(list)
    for r in R.sliding_topic_totals(spark, folder).collect():
        totals[r.window_start].append(r.n)
    got = defaultdict(list)
    for r in R.sql_top10_over_window_view(spark, folder).collect():
        got[r.window_start].append(r["count"])
    assert set(got) == set(totals)
    for w, counts in totals.items():
        assert sorted(got[w], reverse=True) == sorted(counts, reverse=True)[:10]


def test_ranked_topics_are_in_one_total_order(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    rows = sorted(R.ranked_topics_ordered(spark, folder).collect(), key=lambda r: r.seq)
    assert [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == R.topic_percent_rank_per_minute(spark, folder).count()
    for a, b in zip(rows, rows[1:]):
        assert (a.pct_rank > b.pct_rank) or (a.pct_rank == b.pct_rank and a.window_start <= b.window_start)
