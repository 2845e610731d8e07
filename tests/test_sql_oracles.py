"""Every query with reference SQL matches DuckDB on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pulsekit.plans import model_reports as M
from pulsekit.plans import survey_reports as S
from pulsekit.plans import training_jobs as T
from tests.frames import assert_matches_sql, duck

CASES = [
    (S.dedupe_exact_rows, S.DEDUPED_RECORDS_SQL, ["respondent_id", "record_version"]),
    (S.latest_respondent_version, S.CURRENT_RECORDS_SQL, ["respondent_id"]),
    (S.cohort_extract, S.COHORT_SQL, ["respondent_id"]),
    (S.label_validation_report, S.LABEL_STATUS_BY_SITE_SQL, ["site_code"]),
    (S.domain_validation_report, S.DOMAIN_CHECK_SQL, ["column_name"]),
    (S.late_row_report, S.LATE_FIRST_DELIVERIES_SQL, ["site_code", "survey_year"]),
    (S.duplicate_id_report, S.DUPLICATE_IDS_SQL, ["respondent_id"]),
    (S.site_intake_summary, S.SITE_SUMMARY_SQL, ["site_code"]),
    (S.factor_value_counts, S.VALUE_FREQUENCIES_SQL, ["column_name", "value"]),
    (S.prevalence_by_level, S.PREVALENCE_BY_LEVEL_SQL, ["feature", "value"]),
    (S.prevalence_by_site_year, S.PREVALENCE_BY_SITE_YEAR_SQL, ["site_code", "survey_year"]),
    (S.risk_factor_report_current, S.FACTOR_SCREEN_SQL, ["feature"]),
    (S.spearman_by_site, S.FACTOR_SCREEN_BY_SITE_SQL, ["site_code", "feature"]),
    (S.spearman_by_year, S.FACTOR_SCREEN_BY_YEAR_SQL, ["survey_year", "feature"]),
    (S.factor_correlation_matrix, S.PAIRWISE_SPEARMAN_SQL, ["feature_a", "feature_b"]),
    (M.saved_model_report, M.MODEL_WEIGHTS_SQL, ["model_id", "slot"]),
    (M.latest_model_per_name, M.LATEST_MODEL_PER_NAME_SQL, ["model_name"]),
    (M.compare_model_weights, M.NEWEST_ALL_FEATURES_WEIGHT_DIFF_SQL, ["feature"]),
    (M.score_survey_with_model, M.NEWEST_ALL_FEATURES_SCORES_SQL, ["respondent_id"]),
    (M.evaluate_saved_models, M.MODEL_EVALUATION_SQL, ["model_id"]),
    (M.classification_metrics_swapped, M.SWAPPED_MODEL_EVALUATION_SQL, ["model_id"]),
    (M.model_accuracy_by_site, M.NEWEST_MODEL_ACCURACY_BY_SITE_SQL, ["model_id", "site_code"]),
    (T.split_30_70, T.TEST_TRAIN_30_70_SQL, ["respondent_id"]),
    (T.split_60_40, T.TRAIN_TEST_60_40_SQL, ["respondent_id"]),
    (T.labeled_vectors_all_features, T.ALL_FEATURE_VECTORS_SQL, ["respondent_id"]),
    (T.hashed_feature_vectors, T.HASHED_VECTORS_SQL, ["respondent_id"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, sf001, con, job, sql, key):
    assert_matches_sql(job(spark, sf001), con, sql, key)


ADDED = [
    (S.spearman_by_site_year, S.FACTOR_SCREEN_BY_SITE_YEAR_SQL, ["site_code", "survey_year", "feature"]),
    (M.model_accuracy_by_year, M.NEWEST_MODEL_QUALITY_BY_YEAR_SQL, ["model_id", "survey_year"]),
    (S.intake_vs_survey_diff, S.INTAKE_SURVEY_DIFF_SQL, ["respondent_id", "column_name"]),
    (S.spearman_by_region, S.FACTOR_SCREEN_BY_REGION_SQL, ["region", "feature"]),
]


@pytest.mark.parametrize("job,sql,key", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_query_matches_sql(spark, sf001, con, job, sql, key):
    assert_matches_sql(job(spark, sf001), con, sql, key)
