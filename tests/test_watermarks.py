"""Watermarked jobs agree with a plain-Python replay of one micro-batch per arrival second."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.brute import first_object, lenient_keeps, utf8
from tests.conftest import sf_dir
from trendflow.plans import watermarks as W
from trendflow.sources.messages import read_message_log
from trendflow.streaming import jobs as J
from trendflow.streaming.runner import read_batches, write_batch
from trendflow.streaming.window_counts import COUNTS, run_window_counts

LIMIT = 253402300800000
DELAY = 300


def _mentions(folder):
    rows = pq.read_table(f"{folder}/rsvp_messages.parquet",
                         columns=["partition", "offset", "timestamp", "value"]).to_pylist()
    out = []
    for r in rows:
        text = utf8(r["value"])
        if not lenient_keeps(text):
            continue
        obj = first_object(text)
        group = obj.get("group")
        if group is None or group.get("group_country") != "us":
            continue
        mtime = obj.get("mtime")
        if mtime is None or not (0 <= mtime < LIMIT):
            continue
        arrival = int(r["timestamp"].timestamp())
        for t in group.get("group_topics") or []:
            key = None if t is None else t.get("urlkey")
            out.append((r["partition"], r["offset"], arrival, mtime // 1000, key))
    return out


def _replay(mentions, size, slide):
    by_batch = defaultdict(list)
    for m in mentions:
        by_batch[m[2]].append(m)
    wm = None
    kept, dropped = Counter(), Counter()
    latest = None
    marks = {}
    for sec in sorted(by_batch):
        marks[sec] = wm
        for p, o, _, ev, key in by_batch[sec]:
            first = ev - ev % slide - (size - slide)
            for start in range(first, ev + 1, slide):
                if start <= ev < start + size:
                    if wm is not None and start + size <= wm:
                        dropped[(p, o, start)] += 1
                    else:
                        kept[(start, key)] += 1
        top = max(m[3] for m in by_batch[sec])
        latest = top if latest is None else max(latest, top)
        wm = latest - DELAY
    return kept, dropped, latest - DELAY, marks


def _ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture(scope="module")
def minute_replay(data_root):
    return _replay(_mentions(sf_dir(data_root, "sf0.01")), 60, 60)


def test_update_mode_counts(spark, data_root, minute_replay):
    kept, _, _, _ = minute_replay
    got = {(r.window_start, r.urlkey): r.n for r in W.watermarked_minute_counts_update(spark, sf_dir(data_root, "sf0.01")).collect()}
    assert got == {(_ts(s), k): n for (s, k), n in kept.items()}


def test_append_mode_counts(spark, data_root, minute_replay):
    kept, _, final, _ = minute_replay
    got = {(r.window_start, r.urlkey): r.n for r in W.watermarked_minute_counts_append(spark, sf_dir(data_root, "sf0.01")).collect()}
    assert got == {(_ts(s), k): n for (s, k), n in kept.items() if s + 60 <= final}


def test_dropped_mentions(spark, data_root, minute_replay):
    _, dropped, _, _ = minute_replay
    got = {(r.partition, r.offset): r.dropped for r in W.late_mentions_dropped(spark, sf_dir(data_root, "sf0.01")).collect()}
    assert got == {(p, o): n for (p, o, _), n in dropped.items()}


def test_upsert_table_equals_update_counts(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    cols = ["window_start", "window_end", "urlkey", "n"]
    a = sorted(tuple(str(r[c]) for c in cols) for r in W.upsert_minute_counts(spark, folder).collect())
    b = sorted(tuple(str(r[c]) for c in cols) for r in W.watermarked_minute_counts_update(spark, folder).collect())
    assert a == b


def test_sliding_top10_per_closed_window(spark, data_root):
    folder = sf_dir(data_root, "sf0.01")
    kept, _, final, _ = _replay(_mentions(folder), 10, 5)
    per_window = defaultdict(list)
    for (s, k), n in kept.items():
        if s + 10 <= final:
            per_window[s].append((k, n))
    want = {}
    for s, rows in per_window.items():
        rows.sort(key=lambda x: (-x[1], x[0] is None, (x[0] or "").encode()))
        for i, (k, n) in enumerate(rows[:10], 1):
            want[(_ts(s), i)] = (k, n)
    got = {(r.window_start, r.position): (r.urlkey, r.n) for r in W.streaming_sliding_top10(spark, folder).collect()}
    assert got == want


def test_closed_window_top10_and_ranks(spark, data_root, minute_replay):
    kept, _, final, _ = minute_replay
    folder = sf_dir(data_root, "sf0.01")
    windows = defaultdict(list)
    for (s, k), n in kept.items():
        if s + 60 <= final:
            windows[s].append((k, n))
    top, ranks = {}, {}
    for s, rows in windows.items():
        rows.sort(key=lambda x: (-x[1], x[0] is None, (x[0] or "").encode()))
        top |= {(_ts(s), i): row for i, row in enumerate(rows[:10], 1)}
        smaller = [n for _, n in rows]
        ranks |= {(_ts(s), k): (n, sum(x < n for x in smaller) / max(1, len(rows) - 1)) for k, n in rows}
    assert {(r.window_start, r.position): (r.urlkey, r.n) for r in W.closed_window_top10(spark, folder).collect()} == top
    assert {(r.window_start, r.urlkey): (r.n, r.pct_rank) for r in W.streaming_minute_ranks(spark, folder).collect()} == ranks


def test_feed_in_several_files_stopped_and_restarted(spark, data_root, minute_replay, tmp_path):
    kept, _, final, _ = minute_replay
    feed = spark.read.parquet(f"{sf_dir(data_root, 'sf0.01')}/rsvp_messages.parquet")
    # The cuts do not fall between seconds, so a second may be spread over two files.
    for part in range(3):
        rows = feed.withColumn("part", F.ntile(3).over(Window.orderBy("timestamp", "partition", "offset"))).where(F.col("part") == part + 1)
        rows.drop("part").coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        time.sleep(0.05)
    changed, closed = f"{tmp_path}/changed", f"{tmp_path}/closed"

    def sink(changes, done, batch_id):
        J.save_changes(changes, changed, "feed", batch_id)
        write_batch(done, closed, batch_id)

    for stop_after in (1, None, None):
        stream = read_message_log(spark, f"{tmp_path}/log", "rsvp-events", max_files_per_trigger=1)
        run_window_counts(J.us_timed_mentions(stream), f"{tmp_path}/run", sink, stop_after=stop_after)
    schema = spark.createDataFrame([], COUNTS).schema
    got = {(r.window_start, r.urlkey): r.n for r in J.read_merged(spark, changed, ["window_start", "urlkey"], schema).collect()}
    assert got == {(_ts(s), k): n for (s, k), n in kept.items()}
    emitted = [((r.window_start, r.urlkey), r.n) for r in read_batches(spark, closed, schema).collect()]
    assert len(emitted) == len(dict(emitted))
    assert dict(emitted) == {(_ts(s), k): n for (s, k), n in kept.items() if s + 60 <= final}


def test_second_feed_deletes_nothing(spark, data_root, tmp_path):
    def counts(folder):
        return {(r.window_start, r.urlkey): r.n for r in W.upsert_minute_counts(spark, folder, table=f"{tmp_path}/table").collect()}

    first = counts(sf_dir(data_root, "sf0.01"))
    small = {(r.window_start, r.urlkey): r.n for r in W.watermarked_minute_counts_update(spark, sf_dir(data_root, "sf0.001")).collect()}
    assert counts(sf_dir(data_root, "sf0.001")) == first | small
