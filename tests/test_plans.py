"""Physical-plan properties the jobs rely on: pruned scans, pushed filters, broadcast lookups."""

from __future__ import annotations

from pulsekit.operators.records import current_cohort, current_records
from pulsekit.plans import file_jobs, survey_reports
from pulsekit.survey import FACTORS, KEY, LABEL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screen_scan_reads_only_needed_columns(spark, sf001):
    # The screen writes its pair counts first; these are the rows it counts.
    plan = _plan(current_cohort(survey_reports.respondents(spark, sf001), [KEY, LABEL, *FACTORS]))
    assert "ReadSchema" in plan and "interviewer_note" not in plan and "loaded_ts" not in plan and "batch_id" not in plan


def test_csv_header_read_pushes_line_filter(spark, sf001):
    from pulsekit.sources import csv_lines
    plan = _plan(csv_lines.headers(file_jobs.csv_table(spark, sf001)))
    assert "PushedFilters" in plan and "EqualTo(line_no,1)" in plan


def test_small_lookups_are_broadcast(spark, sf001):
    plan = _plan(file_jobs.ingest_survey_csv(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    plan = _plan(survey_reports.risk_factor_report_current(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_current_records_combine_before_the_shuffle(spark, sf001):
    # The job returns its stored table, so the plan that matters is the one that resolves the records.
    plan = _plan(current_records(survey_reports.respondents(spark, sf001)))
    assert plan.count("Exchange") == 1 and "partial_max" in plan
