"""CSV-line and LibSVM-line jobs against reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from pulsekit.plans import file_jobs as FJ
from pulsekit.plans import file_sql as Q
from pulsekit.plans import stream_jobs as SJ
from tests.frames import assert_matches_sql, duck

CASES = [
    (FJ.ingest_survey_csv, Q.CSV_SURVEY_ROWS_SQL, ["respondent_id"]),
    (SJ.stream_csv_ingest, Q.CSV_SURVEY_ROWS_SQL, ["respondent_id"]),
    (FJ.risk_factor_report, Q.CSV_FACTOR_SCREEN_SQL, ["feature"]),
    (FJ.csv_bad_cells, Q.CSV_BAD_CELLS_SQL, ["file_name", "line_no", "column_name"]),
    (FJ.csv_header_audit, Q.CSV_HEADER_AUDIT_SQL, ["file_name"]),
    (FJ.read_libsvm_files, Q.LIBSVM_VECTORS_SQL, ["file_name", "line_no"]),
    (FJ.libsvm_line_audit, Q.LIBSVM_AUDIT_SQL, ["file_name"]),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_file_query_matches_sql(spark, sf001, con, job, sql, key):
    assert_matches_sql(job(spark, sf001), con, sql, key)


def test_exports_and_model_reports_match_sql(spark, sf001, con, scratch):
    from pulsekit.plans import model_reports as M
    from pulsekit.plans import training_jobs as T
    assert_matches_sql(FJ.export_all_features_libsvm(spark, sf001, out_dir=f"{scratch}/a"), con,
                       Q.CSV_COHORT_LIBSVM_SQL, ["respondent_id"])
    assert_matches_sql(T.export_current_cohort_libsvm(spark, sf001, out_dir=f"{scratch}/b"), con,
                       T.CURRENT_COHORT_LIBSVM_SQL, ["respondent_id"])
    assert_matches_sql(M.save_and_reload_model(spark, sf001, path=f"{scratch}/m"), con,
                       M.NEWEST_ALL_FEATURES_RELOAD_SQL, ["model_id", "slot"])
    assert_matches_sql(M.factor_rho_and_weight(spark, sf001), con, M.FACTOR_RHO_AND_WEIGHT_SQL, ["feature"])
