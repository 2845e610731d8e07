"""Exact maximum-likelihood logistic models, by Newton's method over distributed sums.

Every step is one pass over the rows: each task adds up the gradient and the
second derivatives of its own rows, and Spark adds up the tasks.  A few hundred
numbers come back, however many rows there are.  About eight passes reach the
maximum to full precision, which standard errors need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_STEPS = 60
# Steps and losses (per row, in units of standard deviations) that count as nothing.
SETTLED = 1e-9
# Curvature, against the greatest, below which a direction has no maximum of its own.
FLAT = 1e-12


@dataclass
class LogisticFit:
    """Weights and standard errors by factor; factors constant over the rows are left out."""

    weights: dict[str, float]
    std_errors: dict[str, float]
    intercept: float

    def margin(self) -> Column:
        total = F.lit(self.intercept)
        for name, weight in self.weights.items():
            total = total + F.lit(weight) * F.col(name)
        return total


def chance(margin: Column) -> Column:
    """The probability that a margin stands for."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def _derivatives(rows: DataFrame, label: str, factors: list[str], centre: np.ndarray, scale: np.ndarray,
                 w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss of weights ``w`` (intercept last) summed over the rows, with first and second derivatives."""
    size = len(w)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            y, *x = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            a = np.column_stack([(np.column_stack(x) - centre) / scale, np.ones(len(y))])
            m = a @ w
            p = 1.0 / (1.0 + np.exp(-np.clip(m, -700, 700)))
            total[0] += np.sum(np.logaddexp(0.0, m) - y * m)
            total[1 : 1 + size] += a.T @ (p - y)
            total[1 + size :] += ((a * (p * (1 - p))[:, None]).T @ a).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "part"])

    sums = rows.select(label, *factors).mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part"))
    values = np.array([v for _, v in sorted(sums.collect())])
    return values[0], values[1 : 1 + size], values[1 + size :].reshape(size, size)


def _spreads(rows: DataFrame, columns: list[str]) -> np.ndarray | None:
    """Least and greatest value, mean and standard deviation of each column, or None without rows."""
    rows = rows.select(*columns)
    first = rows.first()
    if first is None:
        return None
    # Distances from a value of the data keep their digits when squared and summed.
    origin = np.array(first, dtype=np.float64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - origin
                facts = [np.full(len(x), x.shape[1]), x.min(axis=1), x.max(axis=1), x.sum(axis=1), (x * x).sum(axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(x))), *map(pa.array, facts)], names=["place", "n", "low", "high", "sum", "squares"])

    sums = rows.mapInArrow(run, "place long, n long, low double, high double, sum double, squares double").groupBy("place").agg(
        F.sum("n"), F.min("low"), F.max("high"), F.sum("sum"), F.sum("squares"))
    n, low, high, total, squares = np.array([r[1:] for r in sorted(sums.collect())], dtype=np.float64).T
    mean, origin = total / n, origin[:, 0]
    return np.column_stack([low + origin, high + origin, mean + origin, np.sqrt(np.maximum(squares / n - mean * mean, 0))])


def fit_maximum_likelihood(rows: DataFrame, label: str, factors: list[str]) -> LogisticFit | None:
    """The unpenalised logistic model with intercept, or None if no unique finite maximum exists.

    That is so without rows, with one label only, with factors that follow from one
    another, or where some mix of factors separates the labels.  ``rows`` hold no
    nulls and are read once per step: persist them.
    """
    facts = _spreads(rows, [label, *factors])
    if facts is None or facts[0][0] == facts[0][1]:
        return None
    spread = dict(zip(factors, facts[1:]))
    varying = [c for c in factors if spread[c][0] != spread[c][1]]
    if not varying:
        share = rows.agg(F.avg(label)).first()[0]
        return LogisticFit({}, {}, float(np.log(share / (1 - share))))
    centre, scale = (np.array([spread[c][i] for c in varying]) for i in (2, 3))

    w = np.zeros(len(varying) + 1)
    loss, slope, curve = _derivatives(rows, label, varying, centre, scale, w)
    for _ in range(MOST_STEPS):
        bends = np.linalg.eigvalsh(curve)
        if bends[0] <= FLAT * bends[-1]:
            return None
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < SETTLED:
            errors = np.sqrt(np.diag(np.linalg.inv(curve)))[:-1] / scale
            weights = w[:-1] / scale
            return LogisticFit(dict(zip(varying, weights.tolist())), dict(zip(varying, errors.tolist())),
                               float(w[-1] - weights @ centre))
        new = _derivatives(rows, label, varying, centre, scale, w - step)
        while new[0] > loss * (1 + SETTLED):
            step = step / 2
            new = _derivatives(rows, label, varying, centre, scale, w - step)
        w, (loss, slope, curve) = w - step, new
    return None
