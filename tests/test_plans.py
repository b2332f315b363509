"""Physical plans have the intended shape: one parse, pushed-down filters, broadcast lookups, no Python."""

from __future__ import annotations

import contextlib
import io

from tests.conftest import sf_dir
from trendflow.plans import messages as P
from trendflow.plans import rsvp_trends as R


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_counting_prunes_columns_and_pushes_the_country_filter(spark, data_root):
    plan = _plan(R.tumbling_topic_counts(spark, sf_dir(data_root, "sf0.001")))
    assert "EqualTo(group.group_country,us)" in plan
    assert "ReadSchema: struct<group:struct<group_country:string,group_topics:array<struct<urlkey:string>>>,mtime:bigint>" in plan
    assert "Python" not in plan


def test_top_k_limits_each_window_before_the_shuffle(spark, data_root):
    plan = _plan(R.top10_topics_per_minute(spark, sf_dir(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_lenient_decode_parses_each_payload_once(spark, data_root):
    plan = _plan(P.decode_rsvps_lenient(spark, sf_dir(data_root, "sf0.001")))
    physical = plan.split("== Physical Plan ==")[-1]
    assert physical.count("from_json(") == 1
    assert "Python" not in plan
