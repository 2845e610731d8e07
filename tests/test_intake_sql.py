"""Intake merge and stream finals against reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pulsekit.plans import intake_sql as Q
from pulsekit.plans import stream_jobs as SJ
from pulsekit.plans import survey_reports as S
from tests.frames import assert_matches_sql, duck

CASES = [
    (S.merge_intake_batch, Q.MERGED_SURVEY_SQL, ["respondent_id"]),
    (SJ.stream_intake_dedupe, Q.EVENT_FIRST_ARRIVALS_SQL, ["event_id"]),
    (SJ.stream_intake_validate, Q.VALID_SUBMISSIONS_SQL, ["event_id"]),
    (SJ.stream_intake_upsert, Q.MERGED_SURVEY_SQL, ["respondent_id"]),
    (SJ.stream_daily_intake_counts, Q.DAILY_INTAKE_COUNTS_SQL, ["site_code", "day"]),
    (SJ.stream_late_events, Q.LATE_EVENTS_SQL, ["event_id"]),
    (SJ.stream_running_prevalence_by_site, Q.RUNNING_PREVALENCE_SQL, ["site_code"]),
    (SJ.stream_score_submissions, Q.SUBMISSION_SCORES_SQL, ["event_id"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_intake_query_matches_sql(spark, sf001, con, job, sql, key):
    assert_matches_sql(job(spark, sf001), con, sql, key)
