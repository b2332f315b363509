"""The RSVP trend jobs equal their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for, sf_dir
from trendflow.plans import rsvp_trends as R

JOBS = ["rsvp_topic_fields", "topic_mentions", "us_topic_mentions", "mention_log_lines",
        "rsvp_event_times", "tumbling_topic_counts", "per_second_topic_counts",
        "sliding_batch_counts", "sliding_topic_totals", "top10_batch_counts_per_window",
        "top10_topic_totals_per_window", "top10_topics_per_minute",
        "topic_percent_rank_per_minute", "topic_counts_per_minute_by_country", "topic_minute_changes", "rising_topics_per_hour"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_reference_sql(spark, data_root, sf, job):
    folder = sf_dir(data_root, sf)
    con = duck_for(folder)
    assert_same_rows(getattr(R, job)(spark, folder), con, getattr(R, job.upper() + "_DUCKDB"))


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_attendance_matches_reference_sql(spark, data_root, sf):
    from trendflow.plans import rsvp_state as RS
    folder = sf_dir(data_root, sf)
    assert_same_rows(RS.response_weighted_topic_counts(spark, folder), duck_for(folder),
                     RS.RESPONSE_WEIGHTED_TOPIC_COUNTS_DUCKDB)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_flattened_records_match_reference_sql(spark, data_root, sf):
    from trendflow.plans import records as RC
    folder = sf_dir(data_root, sf)
    assert_same_rows(RC.conform_rsvps(spark, folder), duck_for(folder), RC.CONFORM_RSVPS_DUCKDB)
