"""The cleaned survey's jobs against reference SQL, an independent solver and their own laws."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.operators import calibration, cleaning, logistic
from pulsekit.operators.logistic import fit_maximum_likelihood
from pulsekit.operators.models import ModelSpec
from pulsekit.plans import clean_survey as C
from pulsekit.plans import clean_survey_sql as Q
from pulsekit.session import persisted
from pulsekit.survey import FACTORS, INDICATORS, LABEL
from tests.conftest import data_root
from tests.frames import assert_matches_sql, duck
from tests.test_training import newton

CASES = [
    (C.clean_survey_table, Q.CLEAN_SURVEY_SQL, ["respondent_id"]),
    (C.respondent_history, Q.RECORD_PERIODS_SQL, ["respondent_id", "record_version"]),
    (C.standardised_prevalence_by_site, Q.AGE_SEX_ADJUSTED_PREVALENCE_SQL, ["site_code"]),
    (C.risk_factor_combinations, Q.COMMON_FACTOR_SETS_SQL, ["factors"]),
    (C.intake_drift_by_site, Q.INTAKE_DRIFT_SQL, ["site_code", "column_name"]),
    (C.choose_model_thresholds, Q.BEST_CUTS_SQL, ["model_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql, key):
    data = os.path.join(data_root(), folder)
    if not os.path.isdir(data):
        pytest.skip("no such tables")
    assert_matches_sql(job(spark, data), duck(data), sql, key)


def test_cleaning_again_changes_nothing(spark, sf0001):
    once = C.clean_survey_table(spark, sf0001).drop("cleared")
    again = cleaning.cleaned_with_changes(once, C.survey_rules(spark, sf0001))
    assert again.where("size(cleared) > 0").count() == 0 and again.drop("cleared").exceptAll(once).count() == 0


def test_outputs_are_replaced_only_on_request(spark, sf0001, scratch):
    C.clean_survey_table(spark, sf0001, f"{scratch}/clean")
    with pytest.raises(FileExistsError):
        C.clean_survey_table(spark, sf0001, f"{scratch}/clean")
    assert C.clean_survey_table(spark, sf0001, f"{scratch}/clean", overwrite=True).count() > 0


def released(rows, k, traits):
    """The same release, step by step over a list of records."""
    out, left = [], list(rows)
    for lost in range(traits + 1):
        groups = defaultdict(list)
        for r in left:
            groups[r[lost:traits]].append((None,) * lost + r[lost:])
        out += [r for g in groups.values() if len(g) >= k for r in g]
        left = [r for r in left if len(groups[r[lost:traits]]) < k]
    return Counter(out)


@pytest.mark.parametrize("k,n", [(1, 50), (3, 200), (10, 900), (40, 30)])
def test_release_gives_up_traits_in_order(spark, k, n):
    rng = np.random.default_rng(k)
    draw = [[None if v == 0 else int(v) for v in rng.integers(0, high, n)] for high in (9, 4, 3)]
    rows = list(zip(*draw, range(n)))
    df = spark.createDataFrame(rows, "a int, b int, c int, answer int")
    got = cleaning.anonymised(df, k, ["a", "b", "c"])
    assert Counter(tuple(r) for r in got.collect()) == released(rows, k, 3)


def test_survey_release_hides_everyone_in_a_group(spark, sf001):
    got = C.release_anonymous_survey(spark, sf001)
    assert got.groupBy(*cleaning.TRAITS).count().agg({"count": "min"}).first()[0] >= 10
    assert C.clean_survey_table(spark, sf001).count() - got.count() < 10


def test_release_resolves_the_records_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(C, "_published", lambda rows, *_: rows)
    plan = C.release_anonymous_survey(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "clean-records" in plan and "respondents.parquet" not in plan and "record_version" not in plan


def test_release_keeps_odd_and_repeated_records(spark, sf0001, scratch):
    people = spark.read.parquet(f"{sf0001}/respondents.parquet").orderBy("respondent_id", "record_version").limit(300)
    later = people.limit(60).withColumns({
        "record_version": F.lit(99), "survey_year": F.lit(None).cast("int"), "Sex": F.lit(float("nan")), "Age": F.lit(None).cast("double")})
    for name, rows in (("odd", people.unionByName(people.limit(80)).unionByName(later)), ("empty", people.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/respondents.parquet")
        spark.read.parquet(f"{sf0001}/codebook.parquet").write.parquet(f"{scratch}/{name}/codebook.parquet")
    columns = [*cleaning.TRAITS, *[c for c in INDICATORS if c not in cleaning.TRAITS]]
    records = [tuple(r) for r in C.cleaned_current(spark, f"{scratch}/odd", columns).collect()]
    got = C.release_anonymous_survey(spark, f"{scratch}/odd", k=4).select(columns)
    assert Counter(tuple(r) for r in got.collect()) == released(records, 4, len(cleaning.TRAITS))
    assert C.release_anonymous_survey(spark, f"{scratch}/empty").count() == 0


def test_odds_ratios_match_newton(spark, sf001):
    rows = np.array([list(r) for r in C.complete_cohort(spark, sf001).collect()], dtype=float)
    y, x = rows[:, 0], rows[:, 1:]
    w = newton(x, y, intercept=True)
    a = np.hstack([x, np.ones((len(x), 1))])
    p = 1 / (1 + np.exp(-a @ w))
    errors = np.sqrt(np.diag(np.linalg.inv((a * (p * (1 - p))[:, None]).T @ a)))
    got = {r["feature"]: r for r in C.adjusted_odds_ratios(spark, sf001).collect()}
    for i, c in enumerate(FACTORS):
        assert got[c]["rows"] == len(y)
        assert got[c]["odds_ratio"] == pytest.approx(np.exp(w[i]), rel=1e-7)
        assert got[c]["std_error"] == pytest.approx(errors[i], rel=1e-6)
        assert got[c]["ci_high"] == pytest.approx(np.exp(w[i] + 1.96 * errors[i]), rel=1e-6)
    _check_avoided(C.avoidable_disease_share(spark, sf001).collect(), x, w, p)


def _check_avoided(shares, x, w, p):
    every = x.copy()
    for r in shares:
        if r["feature"] != "all":
            i = FACTORS.index(r["feature"])
            fixed = x.copy()
            fixed[:, i] = every[:, i] = 0.0 if w[i] > 0 else 1.0
            assert r["better_answer"] == fixed[0, i] and r["exposed"] == (x[:, i] != fixed[:, i]).sum()
            assert r["avoided_share"] == pytest.approx(1 - _chance(fixed, w).sum() / p.sum(), abs=1e-9)
    total = next(r for r in shares if r["feature"] == "all")
    assert total["exposed"] == (x != every).any(axis=1).sum()
    assert total["avoided_share"] == pytest.approx(1 - _chance(every, w).sum() / p.sum(), abs=1e-9)


def _chance(x, w):
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


@pytest.mark.parametrize("rows", [
    [],
    [(1.0, 0.0, 1.0), (1.0, 1.0, 2.0)],
    [(0.0, 0.0, 5.0), (0.0, 1.0, 3.0), (1.0, 2.0, 4.0), (1.0, 3.0, 5.0)],
    [(0.0, 1.0, 2.0), (1.0, 1.0, 2.0), (0.0, 2.0, 4.0), (1.0, 2.0, 4.0), (1.0, 3.0, 6.0)],
], ids=["empty", "one label", "separated", "dependent factors"])
def test_no_unique_maximum(spark, rows):
    assert fit_maximum_likelihood(spark.createDataFrame(rows, f"{LABEL} double, a double, b double"), LABEL, ["a", "b"]) is None


def test_constant_factor_is_left_out(spark):
    rows = [(0.0, 1.0, 2.0), (1.0, 1.0, 2.0), (0.0, 2.0, 2.0), (1.0, 2.0, 2.0), (1.0, 2.0, 2.0)]
    fit = fit_maximum_likelihood(spark.createDataFrame(rows, f"{LABEL} double, a double, b double"), LABEL, ["a", "b"])
    assert fit.weights == {"a": pytest.approx(np.log(2.0))} and "b" not in fit.std_errors


def test_corrections_match_newton_and_scale(spark, sf001):
    specs = [ModelSpec(1, "m", -2.0, None, [("BMI", 0.05), ("Stroke", 1.5)]),
             ModelSpec(2, "twice", -4.0, 0.9, [("BMI", 0.1), ("Stroke", 3.0)]),
             ModelSpec(3, "constant", 1.0, None, [])]
    with persisted(C.labelled_cohort(spark, sf001, ["BMI", "Stroke"])) as rows:
        got = calibration.corrections(rows, specs)
        data = rows.select(LABEL, specs[0].margin()).collect()
    y, m = np.array([list(r) for r in data], dtype=float).T
    slope, intercept = newton(m[:, None], y, intercept=True)
    assert got[0][2] == pytest.approx(y.mean()) and got[0][3] == pytest.approx((1 / (1 + np.exp(-m))).mean())
    assert got[0][4:] == pytest.approx((intercept, slope)) and got[1][4:] == pytest.approx((intercept, slope / 2))
    assert got[2][1] == len(y) and got[2][4:] == (None, None)


def test_cuts_do_not_depend_on_ranges(spark, sf0001):
    specs = [ModelSpec(i, "m", 0.1 * i, None, [("BMI", 0.05 * i), ("Age", 0.3), ("Income", -0.2)]) for i in range(3)]
    rows = C.labelled_cohort(spark, sf0001, ["BMI", "Age", "Income"])
    few, many = (sorted(calibration.best_cuts(rows, specs, n).collect()) for n in (10**6, 50))
    for a, b in zip(few, many):
        assert tuple(a) == pytest.approx(tuple(b), rel=1e-12)


def test_models_without_records(spark):
    specs = [ModelSpec(7, "m", 0.5, None, [("BMI", 1.0)])]
    none = spark.createDataFrame([], f"{LABEL} double, BMI double")
    assert calibration.corrections(none, specs) == [(7, 0, None, None, None, None)]
    assert [tuple(r) for r in calibration.best_cuts(none, specs).collect()] == [(7, 0, 0) + (None,) * 6]


def test_complete_records_are_selected_by_code_that_the_jvm_compiles(spark, sf0001):
    # Methods beyond 8000 bytes of bytecode stay interpreted, which costs many times as much per record.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parts = C.complete_cohort(spark, sf0001)._jdf.queryExecution().debug().codegenToSeq()
        assert max(parts.apply(i)._3().maxMethodCodeSize() for i in range(parts.size())) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_spreads_of_columns_far_from_zero(spark):
    rows = spark.range(0, 1000, 1, 5).selectExpr("1e9D + id % 7 as a", "3.0D as b")
    a, b = logistic._spreads(rows, ["a", "b"])
    x = np.arange(1000) % 7
    assert a == pytest.approx([1e9, 1e9 + 6, 1e9 + x.mean(), x.std()], rel=1e-12) and list(b) == [3, 3, 3, 0]
    assert logistic._spreads(rows.limit(0), ["a", "b"]) is None
