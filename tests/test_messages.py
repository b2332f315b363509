"""Message decoding jobs agree with plain-Python decoders on the stored feed."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.brute import lenient_keeps, strict_rejects, utf8
from tests.conftest import sf_dir
from trendflow.plans import messages as P


def _feed(folder):
    t = pq.read_table(f"{folder}/rsvp_messages.parquet", columns=["partition", "offset", "value"]).to_pylist()
    return [(r["partition"], r["offset"], utf8(r["value"])) for r in t]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_payloads_are_utf8_text(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    got = {(r.partition, r.offset): r.payload for r in P.message_payloads(spark, folder).collect()}
    assert got == {(p, o): v for p, o, v in _feed(folder)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lenient_decode_keeps_exactly_the_valid_records(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    got = {(r.partition, r.offset) for r in P.decode_rsvps_lenient(spark, folder).select("partition", "offset").collect()}
    want = {(p, o) for p, o, v in _feed(folder) if lenient_keeps(v)}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_strict_validation_rejects_what_a_strict_decoder_rejects(spark, data_root, sf):
    folder = sf_dir(data_root, sf)
    got = P.validate_rsvps_strict(spark, folder)
    rows = got.collect()
    assert all(r.reason for r in rows)
    want = {(p, o) for p, o, v in _feed(folder) if strict_rejects(v)}
    assert {(r.partition, r.offset) for r in rows} == want


def test_quality_summary_adds_up(spark, data_root):
    folder = sf_dir(data_root, "odd")
    rows = P.decode_quality_summary(spark, folder).collect()
    feed = _feed(folder)
    assert sum(r.messages for r in rows) == len(feed)
    assert sum(r.null_values for r in rows) == sum(v is None for _, _, v in feed)
    assert sum(r.lenient_dropped for r in rows) == sum(v is not None and not lenient_keeps(v) for _, _, v in feed)
    assert sum(r.strict_rejected for r in rows) == sum(strict_rejects(v) for _, _, v in feed)
    assert all(r.decoded == r.messages - r.null_values - r.lenient_dropped for r in rows)


def test_latest_rsvp_state_keeps_newest_version(spark, data_root):
    from tests.brute import first_object
    from trendflow.plans.rsvp_state import latest_rsvp_responses
    folder = sf_dir(data_root, "odd")
    best, loose = {}, 0
    for p, o, v in _feed(folder):
        if not lenient_keeps(v):
            continue
        obj = first_object(v)
        rid, mtime = obj.get("rsvp_id"), obj.get("mtime")
        if rid is None:
            loose += 1
            continue
        key = (mtime if mtime is not None else -(2 ** 63), p, o)
        n = best.get(rid, (None, None, 0))[2] + 1
        if rid not in best or key > best[rid][0]:
            best[rid] = (key, obj.get("response"), n)
        else:
            best[rid] = (best[rid][0], best[rid][1], n)
    rows = latest_rsvp_responses(spark, folder).collect()
    got = {r.rsvp_id: ((r.mtime if r.mtime is not None else -(2 ** 63), r.partition, r.offset), r.response, r.versions)
           for r in rows if r.rsvp_id is not None}
    assert got == best
    assert sum(1 for r in rows if r.rsvp_id is None) == loose
