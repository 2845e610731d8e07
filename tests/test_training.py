"""Logistic fits against an independent Newton solver written with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pulsekit.operators import encode
from pulsekit.plans import file_jobs
from pulsekit.plans import training_jobs as T
from pulsekit.survey import ALL_FEATURES, HASHED_INPUTS, LABEL


def newton(X, y, penalty=None, intercept=False, iters=50):
    """Minimise mean log loss (+ 0.5 * w' P w) by Newton's method."""
    n, d = X.shape
    A = np.hstack([X, np.ones((n, 1))]) if intercept else X
    k = A.shape[1]
    P = np.zeros((k, k))
    if penalty is not None:
        P[:d, :d] = penalty
    w = np.zeros(k)
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-A @ w))
        g = A.T @ (p - y) / n + P @ w
        H = (A * (p * (1 - p))[:, None]).T @ A / n + P
        w = w - np.linalg.solve(H, g)
    return w


def test_no_intercept_weights_match_newton(spark, sf001):
    rows = T._cohort(spark, sf001, ALL_FEATURES).where(f"{LABEL} = 0 OR {LABEL} = 1")
    data = encode.assemble_counted(rows, ALL_FEATURES).select(LABEL, "features").collect()
    X = np.array([r["features"].toArray() for r in data])
    y = np.array([r[LABEL] for r in data])
    keep = X.std(axis=0) > 0
    w = np.zeros(X.shape[1])
    w[keep] = newton(X[:, keep], y)
    got = {r["feature"]: r["weight"] for r in T.fit_logistic_no_intercept(spark, sf001).collect()}
    assert got["CholCheck"] == 0.0
    for i, f in enumerate(ALL_FEATURES):
        assert abs(got[f] - w[i]) <= max(1e-4, 1e-3 * abs(w[i])), (f, got[f], w[i])


def test_ridge_matches_penalised_newton(spark, sf001):
    rows = T._ridge_rows(spark, sf001).select(LABEL, *HASHED_INPUTS).collect()
    X = np.array([[r[c] for c in HASHED_INPUTS] for r in rows])
    y = np.array([r[LABEL] for r in rows])
    s = X.std(axis=0, ddof=1)
    w = newton(X, y, penalty=np.diag(0.3 * s * s), intercept=True)
    got = {r["name"]: r["value"] for r in T.fit_ridge_logistic(spark, sf001).collect()}
    for i, c in enumerate(HASHED_INPUTS):
        assert abs(got[f"weight_{c}"] - w[i]) < 0.01
    assert abs(got["intercept"] - w[-1]) < 0.01


def test_hashed_ridge_metrics_are_consistent(spark, sf001):
    got = {r["name"]: r["value"] for r in T.hashed_ridge_current(spark, sf001).collect()}
    assert abs(got["weighted_recall"] - got["accuracy"]) < 1e-12
    assert 0.0 <= got["weighted_f1"] <= 1.0 and 0.0 <= got["weighted_precision"] <= 1.0


def test_split_laws(spark, sf001):
    a = {r["respondent_id"]: r["part"] for r in T.split_30_70(spark, sf001).collect()}
    b = {r["respondent_id"]: r["part"] for r in T.split_30_70(spark, sf001, seed=2).collect()}
    assert a == b and len(a) >= 20000
    share = sum(1 for p in a.values() if p == "test") / len(a)
    assert abs(share - 0.3) <= 0.01
    other = {r["respondent_id"]: r["part"] for r in T.split_30_70(spark, sf001, seed=3).collect()}
    agree = sum(1 for k in a if a[k] == other[k]) / len(a)
    assert agree < 0.7
    c = {r["respondent_id"]: r["part"] for r in T.split_60_40(spark, sf001).collect()}
    assert abs(sum(1 for p in c.values() if p == "train") / len(c) - 0.6) <= 0.01


def test_non_binary_labels_are_rejected(spark):
    import pytest
    from pyspark.ml.linalg import Vectors
    from pulsekit.operators import training
    df = spark.createDataFrame([(0.0, Vectors.dense(1.0)), (2.0, Vectors.dense(2.0))], ["label", "features"])
    with pytest.raises(Exception):
        training.fit_no_intercept(df)


def test_separable_and_constant_features_give_finite_weights(spark):
    from pyspark.ml.linalg import Vectors
    from pulsekit.operators import training
    rows = [(float(i % 2), Vectors.dense(float(i % 2) * 2.0 + 0.5, 1.0)) for i in range(40)]
    model = training.fit_no_intercept(spark.createDataFrame(rows, ["label", "features"]))
    w = model.coefficients.toArray()
    assert np.all(np.isfinite(w)) and w[1] == 0.0


def test_lines_not_trained_on_are_quarantined(spark, sf001, scratch):
    model = f"{scratch}/diseases"
    assert file_jobs.train_diseases_model(spark, sf001, model).count() == 2
    audit = file_jobs.libsvm_line_audit(spark, sf001).where("export = 'diseases'")
    invalid, not_binary = audit.agg(F.sum("invalid_lines"), F.sum("non_binary_labels")).first()
    kept = spark.read.parquet(f"{model}/quarantine")
    assert kept.where("reason = 'label_not_binary'").count() == not_binary
    assert kept.count() == invalid + not_binary and not_binary > 0
