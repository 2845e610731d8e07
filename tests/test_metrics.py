"""Weighted classification metrics in the standard and the swapped orientation."""

from __future__ import annotations

import pytest

from pulsekit.operators.evaluation import confusion_by_model, evaluate_models
from pulsekit.operators.metrics import binary_metrics, confusion_counts
from pulsekit.operators.models import ModelSpec, model_specs, score
from pulsekit.plans.survey_reports import labelled_cohort
from pulsekit.sources.tables import read_table
from pulsekit.survey import INDICATORS, LABEL


def _pairs(tn, fp, fn, tp):
    return [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp


@pytest.mark.parametrize("counts,swapped,expected", [
    ((6, 1, 2, 1), False, (0.7, 0.675, 0.7, 0.68)),
    ((6, 1, 2, 1), True, (0.7, 0.752381, 0.7, 0.72)),
    ((9, 0, 1, 0), False, (0.9, 0.81, 0.9, 0.852632)),
    ((9, 0, 1, 0), True, (0.9, 1.0, 0.9, 0.947368)),
])
def test_weighted_metrics(spark, counts, swapped, expected):
    df = spark.createDataFrame(_pairs(*counts), "label double, prediction double")
    m = binary_metrics(df, "label", "prediction", swapped).first()
    got = (m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"])
    assert all(abs(g - e) < 1e-6 for g, e in zip(got, expected)), got
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == counts
    assert abs(m["weighted_recall"] - m["accuracy"]) < 1e-12


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_plan_does_not_grow_with_the_number_of_models(spark):
    rows = [(float(i % 2), float(i), "ab"[i % 3 % 2]) for i in range(20)]
    records = spark.createDataFrame(rows, f"{LABEL} double, BMI double, site_code string")

    def specs(n):
        return [ModelSpec(i, f"m{i}", -float(i), None, [("BMI", 0.25)]) for i in range(n)]

    few, many = (confusion_by_model(records, specs(n), ["site_code"]) for n in (10, 1_000))
    assert len(_plan(few)) == len(_plan(many))
    found = {(r.site_code, r.model_id): (r.tn, r.fp, r.fn, r.tp) for r in many.collect()}
    assert len(found) == 2_000
    for (site, i), counts in found.items():
        calls = [(y, 0.25 * x - i > 0) for y, x, s in rows if s == site]
        assert counts == tuple(calls.count(c) for c in ((0.0, False), (0.0, True), (1.0, False), (1.0, True)))


def test_matrix_agrees_with_scoring_one_model_at_a_time(spark, sf001):
    specs = model_specs(read_table(spark, sf001, "models"))
    records = labelled_cohort(spark, sf001, [*INDICATORS]).cache()
    found = {r.model_id: (r.tn, r.fp, r.fn, r.tp) for r in evaluate_models(records, specs).collect()}
    for spec in specs:
        one = confusion_counts(score(records, spec, [LABEL]), LABEL, "prediction").first()
        assert found[spec.model_id] == tuple(one)[1:], spec.model_id
    records.unpersist()


def test_no_records_give_zero_counts(spark):
    empty = spark.createDataFrame([], f"{LABEL} double, BMI double, site_code string")
    specs = [ModelSpec(1, "m", 0.0, None, [("BMI", 1.0)]), ModelSpec(2, "n", 0.0, 0.9, [])]
    assert sorted(tuple(r)[:6] for r in evaluate_models(empty, specs).collect()) == [(1, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0)]
    assert confusion_by_model(empty, specs, ["site_code"]).count() == 0


def test_any_number_of_models_can_be_scored(spark):
    models = spark.range(1_100).selectExpr(
        "id as model_id", "'m' as model_name", "1 as version", "'all' as layout", "2 as num_features", "array('BMI') as feature_names",
        "array(double(id)) as weights", "0.0D as intercept", "double(null) as threshold",
        "if(id = 7, array(), array(0)) as weight_slots",
    )
    specs = model_specs(models)
    assert len(specs) == 1_100 and specs[7].terms == [] and specs[8].terms == [("BMI", 8.0)]
