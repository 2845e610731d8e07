"""Filling gaps in survey answers with what a respondent's other answers suggest.

One pass adds up how often and how strongly each two answers go together, over the
records that give both.  A second pass estimates every gap as the value expected
from the answers that the respondent did give (a linear regression for each mix of
known answers), brought to the nearest answer that the codebook allows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.cleaning import Rule, names_where

# Share of chance that is added to each answer's own spread: it keeps answers that
# follow from one another from being weighed against each other without bounds.
DAMPING = 1e-3
# Decimals that estimates of continuous answers, and the sums behind them, keep.
ESTIMATE_DECIMALS = 1
SUM_DECIMALS = 9
ROWS_AT_ONCE = 10_000


def _values(batch: pa.RecordBatch, columns: list[str]) -> np.ndarray:
    """The columns as numbers, NaN where null."""
    return np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])


def answers_together(records: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean and spread of each column, and the correlation of each two, over the records that have both."""
    size = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, size, size))
        for batch in batches:
            x = _values(batch, columns)
            known = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            total += np.stack([known.T @ known, x.T @ known, x.T @ x])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])

    sums = records.select(*columns).mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part")).collect()
    if not sums:
        return np.full(size, np.nan), np.ones(size), np.eye(size)
    n, x, xy = np.array([v for _, v in sorted(sums)]).reshape(3, size, size)
    both = np.maximum(n, 1)
    shared = xy / both - (x / both) * (x / both).T
    spread = np.sqrt(np.maximum(np.diag(shared), 0.0))
    spread[spread < 10.0**-SUM_DECIMALS] = 1.0
    mean = np.where(np.diag(n) > 0, np.diag(x) / np.diag(both), np.nan)
    # Rounding takes away what the order of adding up leaves behind, so reruns agree.
    return tuple(np.round(v, SUM_DECIMALS) for v in (mean, spread, shared / np.outer(spread, spread)))


def allowed(estimates: np.ndarray, rule: Rule | None) -> np.ndarray:
    """The nearest answers within the codebook's range, whole where answers are whole."""
    if rule is None:
        return estimates
    near = np.round(estimates, ESTIMATE_DECIMALS) if rule.kind == "continuous" else np.rint(estimates)
    return np.clip(near, rule.least, rule.greatest)


def filled(records: DataFrame, columns: list[str], rules: dict[str, Rule]) -> DataFrame:
    """The records with gaps in ``columns`` estimated, and in ``filled`` the names of those columns.

    Estimates use ``columns`` alone.  A column that is null on every record stays null.
    ``records`` are read twice: persist them.
    """
    mean, spread, together = answers_together(records, columns)
    ever_known = ~np.isnan(mean)
    centre, unit = np.nan_to_num(mean), np.eye(len(columns))
    schema = records.schema

    def estimates(x: np.ndarray) -> np.ndarray:
        known = ~np.isnan(x)
        z = np.where(known, (x - centre) / spread, 0.0)
        # Unknown answers get a row and column of their own, so one shape serves every mix of gaps.
        own = np.where(known[:, :, None] & known[:, None, :], together, unit) + DAMPING * unit
        weights = np.linalg.solve(own, z[:, :, None])[:, :, 0]
        return centre + spread * (weights @ together)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                x = _values(batch, columns)
                gaps = np.isnan(x) & ever_known
                some = gaps.any(axis=1)
                guess = x.copy()
                if some.any():
                    guess[some] = estimates(x[some])
                arrays = dict(zip(batch.schema.names, batch.columns))
                for i, c in enumerate(columns):
                    value = np.where(gaps[:, i], allowed(guess[:, i], rules.get(c)), x[:, i])
                    arrays[c] = pa.array(value, mask=np.isnan(value))
                yield pa.RecordBatch.from_arrays(list(arrays.values()), names=list(arrays))

    gaps = names_where({c: F.col(c).isNull() & F.lit(bool(ever_known[i])) for i, c in enumerate(columns)})
    marked = records.withColumn("filled", gaps)
    return marked.mapInArrow(run, marked.schema).select(*schema.names, "filled")
