"""Headcounts and changed answers agree with a plain-Python replay, also when the feed is cut up, shuffled, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import json
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute import first_object, lenient_keeps, utf8
from tests.conftest import sf_dir
from trendflow.plans import answers as P
from trendflow.schemas import ENVELOPE_SCHEMA
from trendflow.streaming import answers as A

LIMIT = 253402300800000


def _records(folder):
    for r in pq.read_table(f"{folder}/rsvp_messages.parquet").to_pylist():
        text = utf8(r["value"])
        if lenient_keeps(text):
            yield r, first_object(text)


def _text(value):
    return None if value is None else str(value)


def _headcounts(folder):
    newest = {}
    for r, rec in _records(folder):
        mtime = rec.get("mtime")
        order = (mtime if mtime is not None and 0 <= mtime < LIMIT else -1, r["timestamp"], r["partition"], r["offset"])
        if rec.get("rsvp_id") is not None and (rec.get("rsvp_id") not in newest or order > newest[rec.get("rsvp_id")][0]):
            newest[rec.get("rsvp_id")] = (order, rec)
    out = defaultdict(lambda: [0, 0, 0])
    for _, rec in newest.values():
        event = _text((rec.get("event") or {}).get("event_id"))
        if event is not None:
            counts = out[event]
            counts[0] += rec.get("response") == "yes"
            counts[1] += rec.get("response") == "no"
            counts[2] += (1 + (rec.get("guests") or 0)) * (rec.get("response") == "yes")
    return {k: tuple(v) for k, v in out.items()}


def _changes(folder):
    answers = defaultdict(dict)
    for r, rec in _records(folder):
        mtime, rsvp = rec.get("mtime"), rec.get("rsvp_id")
        if rsvp is None or mtime is None or mtime >= LIMIT or rec.get("response") not in ("yes", "no") or r["timestamp"].timestamp() * 1000 > mtime + 300_000:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if mtime not in answers[rsvp] or order > answers[rsvp][mtime][0]:
            answers[rsvp][mtime] = (order, rec.get("response"), _text((rec.get("event") or {}).get("event_id")))
    out = set()
    for rsvp, own in answers.items():
        times = sorted(own)
        out |= {(rsvp, b, own[b][2], own[b][1], a, own[a][1]) for a, b in zip(times, times[1:]) if own[a][1] != own[b][1] and b - a <= 3_600_000}
    return out


@pytest.fixture(scope="module")
def shuffled(spark, data_root, tmp_path_factory):
    """The feed in four files that mix all times."""
    folder = str(tmp_path_factory.mktemp("shuffled"))
    feed = spark.read.parquet(f"{sf_dir(data_root, 'sf0.01')}/rsvp_messages.parquet")
    for part in range(4):
        feed.filter(F.pmod(F.xxhash64("partition", "offset"), F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/rsvp_messages.parquet")
        time.sleep(0.05)
    return folder


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_whole_feed(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    assert {r.event_id: tuple(r)[1:] for r in P.event_headcounts(spark, folder).collect()} == _headcounts(folder)
    rows = [tuple(r) for r in P.answer_changes(spark, folder).collect()]
    assert set(rows) == _changes(folder) and len(rows) == len(set(rows))


def test_out_of_order_stopped_and_restarted(spark, data_root, shuffled, tmp_path):
    whole = sf_dir(data_root, "sf0.01")
    for stop_after in (1, 1, None, None):
        counts = P.event_headcounts(spark, shuffled, f"{tmp_path}/counts", files_per_batch=1, stop_after=stop_after)
    assert {r.event_id: tuple(r)[1:] for r in counts.collect()} == _headcounts(whole)
    for stop_after in (2, None, None):
        changes = P.answer_changes(spark, shuffled, f"{tmp_path}/changes", files_per_batch=1, stop_after=stop_after)
    rows = [tuple(r) for r in changes.collect()]
    assert set(rows) == _changes(whole) and len(rows) == len(set(rows)) and rows


def test_an_answer_from_the_future_ends_no_day(spark, tmp_path):
    """Made-up answers of four RSVPs, a file each; the first one's clock is a century ahead."""
    noon = dt.datetime(2026, 5, 16, 12, tzinfo=dt.timezone.utc)
    for n, ahead in enumerate((36_500, 0, 0, 0)):
        rows = []
        for minute, response in enumerate(("yes", "no")):
            at = noon + dt.timedelta(minutes=10 * n + minute)
            rsvp = {"rsvp_id": n, "mtime": int((at + dt.timedelta(days=ahead)).timestamp() * 1000), "response": response, "event": {"event_id": "e"}}
            rows.append((None, json.dumps(rsvp).encode(), "rsvp-events", 0, 10 * n + minute, at, 0))
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/rsvp_messages.parquet")
        time.sleep(0.05)
    found = P.answer_changes(spark, str(tmp_path), files_per_batch=1).collect()
    assert sorted((r.rsvp_id, r.response, r.previous_response) for r in found) == [(n, "no", "yes") for n in range(4)]


def test_answers_are_compared_without_python(spark, data_root):
    stream = P.message_stream(spark, sf_dir(data_root, "sf0.001"))
    assert "Pandas" not in A.answer_changes(stream)._jdf.queryExecution().analyzed().toString()
