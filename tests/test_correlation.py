"""Spearman rank correlation: tie handling, null rules and invariances."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pulsekit.operators import correlation
from pulsekit.plans import survey_reports as S
from pulsekit.survey import FACTORS, LABEL


def _rho(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    return correlation.spearman(df, "x", "y").first()


def test_ties_share_mean_rank(spark):
    rows = [(1.0, 0.0), (1.0, 0.0), (2.0, 1.0), (3.0, 0.0), (3.0, 1.0), (10.0, 1.0)]
    assert abs(_rho(spark, rows)["rho"] - 0.6030226892) < 1e-9
    with_null = rows + [(None, 1.0), (float("nan"), 0.0), (4.0, None)]
    r = _rho(spark, with_null)
    assert abs(r["rho"] - 0.6030226892) < 1e-9 and r["n_pairs"] == 6


def test_undefined_rho_is_null(spark):
    assert _rho(spark, [(1.0, 0.0), (1.0, 1.0), (1.0, 1.0)])["rho"] is None
    assert _rho(spark, [(1.0, 0.0)])["rho"] is None
    r = _rho(spark, [(None, 0.0), (2.0, None)])
    assert r["rho"] is None and r["n_pairs"] == 0


def test_perfect_monotone(spark):
    rows = [(float(i), float(i * i)) for i in range(1, 30)]
    assert abs(_rho(spark, rows)["rho"] - 1.0) < 1e-12
    rows = [(float(i), -float(i) ** 3) for i in range(1, 30)]
    assert abs(_rho(spark, rows)["rho"] + 1.0) < 1e-12


def test_screen_invariant_under_transform_and_partitioning(spark, sf001):
    rows = S.labelled_cohort(spark, sf001, FACTORS)
    base = {r["feature"]: r["rho"] for r in correlation.spearman_screen(rows, LABEL, FACTORS).collect()}
    moved = rows.repartition(13).select(LABEL, *[(F.exp(F.col(c) / 10.0) * 3 - 7).alias(c) for c in FACTORS])
    other = {r["feature"]: r["rho"] for r in correlation.spearman_screen(moved, LABEL, FACTORS).collect()}
    for f in FACTORS:
        if base[f] is None:
            assert other[f] is None
        else:
            assert abs(base[f] - other[f]) < 1e-9 and -1.0 <= base[f] <= 1.0


def test_site_screen_equals_screen_of_site_alone(spark, sf001):
    by_site = S.spearman_by_site(spark, sf001)
    site = by_site.groupBy("site_code").count().orderBy("site_code").first()["site_code"]
    rows = S.current_cohort(S.respondents(spark, sf001), ["respondent_id", "site_code", LABEL, *FACTORS])
    alone = correlation.spearman_screen(rows.where(rows.site_code == site), LABEL, FACTORS)
    a = {r["feature"]: (r["n_pairs"], r["rho"]) for r in by_site.where(by_site.site_code == site).collect()}
    b = {r["feature"]: (r["n_pairs"], r["rho"]) for r in alone.collect()}
    assert a.keys() == b.keys()
    for f in a:
        assert a[f][0] == b[f][0]
        assert (a[f][1] is None and b[f][1] is None) or math.isclose(a[f][1], b[f][1], abs_tol=1e-12)


def test_plan_has_no_python_udf(spark, sf001):
    plan = S.risk_factor_report_current(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _continuous(spark, folder):
    """Labelled cohort whose BMI takes a new value in almost every row, with ties and nulls."""
    rows = S.labelled_cohort(spark, folder, ["survey_year", *FACTORS])
    return rows.withColumn("BMI", F.col("BMI") + (F.col("respondent_id") % 997) / 1000.0)


def _same(one, other, keys):
    a, b = ({tuple(r[k] for k in keys): (r["n_pairs"], r["rho"]) for r in df.collect()} for df in (one, other))
    assert a.keys() == b.keys()
    for k, (n, rho) in a.items():
        assert b[k][0] == n, k
        assert (rho is None and b[k][1] is None) or abs(rho - b[k][1]) < 1e-12, k


def test_ranks_spread_over_ranges_are_exact(spark, sf001):
    rows = _continuous(spark, sf001)
    screens = [correlation.spearman_screen(rows, LABEL, FACTORS, ["survey_year"], n) for n in (10**6, 300)]
    _same(*screens, ["survey_year", "feature"])
    columns = ["BMI", "Age", "Smoker", LABEL]
    _same(*[correlation.correlation_matrix(rows, columns, n) for n in (10**6, 300)], ["feature_a", "feature_b"])


def test_no_task_ranks_all_values_of_a_large_factor(spark, sf001):
    rows = _continuous(spark, sf001).select(F.col("BMI").alias("x"), F.col(LABEL).alias("y")).where("not isnan(x)")
    counted = rows.groupBy("x", "y").agg(F.count("*").alias("n")).where("x is not null")
    distinct = rows.select("x").distinct().count()
    ranks = correlation.ranks_by_range(counted, [], 300)
    plan = ranks._jdf.queryExecution().optimizedPlan().toString()
    ranking = [line for line in plan.splitlines() if "Window" in line and "value" in line]
    assert ranking and all("range" in line.split("], [")[1] for line in ranking), plan
    # Ranges come from a sample, so their sizes vary a little.
    path = ranks.inputFiles()[0].rsplit("/", 1)[0]
    largest = spark.read.parquet(path).groupBy("side", "range").count().agg(F.max("count")).first()[0]
    assert distinct > 1500 and largest < 900


def test_batch_plans_have_no_python_udf(spark, sf001):
    from pulsekit.plans import file_jobs, model_reports
    jobs = [S.spearman_by_site, S.factor_correlation_matrix, S.domain_validation_report, S.merge_intake_batch,
            file_jobs.ingest_survey_csv, file_jobs.read_libsvm_files, model_reports.evaluate_saved_models]
    for job in jobs:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "InPandas" not in plan, job.__name__
