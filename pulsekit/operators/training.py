"""Logistic regression training with ``pyspark.ml``.

Both models are ``LogisticRegression`` fits: the gradient of every L-BFGS step
is a tree aggregation over the executors, and only model-sized vectors reach
the driver.  ``persisted`` input is resolved once, though a fit passes over it twice.

* The no-intercept model: binomial, no intercept, no penalty, 100 iterations,
  tolerance 1e-6.  A feature constant over the training rows has zero
  standard deviation and gets weight exactly 0.
* The ridge model: with intercept, ``regParam`` 0.3 and no L1 part, so it
  minimises ``mean log loss + 0.15 * sum((s_j * w_j)^2)`` where ``s_j`` is the
  feature's training standard deviation; the intercept is not penalised.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from pulsekit.session import persisted


def fit_no_intercept(train: DataFrame, features: str = "features", label: str = "label",
                     max_iter: int = 100, tol: float = 1e-6) -> LogisticRegressionModel:
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial", fitIntercept=False,
        regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=True,
    )
    return lr.fit(train)


def fit_ridge(train: DataFrame, features: str = "features", label: str = "label",
              reg: float = 0.3, max_iter: int = 10, tol: float = 1e-6) -> LogisticRegressionModel:
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, family="binomial", fitIntercept=True,
        regParam=reg, elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=True,
    )
    return lr.fit(train)
