"""Evaluate any number of saved models in one pass over the records.

The models are one weight matrix: a column per model, a row per indicator.  Each
task multiplies it with blocks of its records, compares the probabilities with
the models' thresholds, and adds up how many records of each label every model
calls positive.  Only those sums are shuffled, so the plan and what it moves stay
the same however many records there are, and the plan is as large for a thousand
models as for ten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsekit.functions.values import is_binary_label
from pulsekit.operators.metrics import metric_columns
from pulsekit.operators.models import ModelSpec
from pulsekit.survey import INDICATORS, LABEL

# Numbers that a task holds at once: records times models in a block, or sums not yet passed on.
BLOCK_CELLS = 1_000_000

COUNTS = ["rows", "tn", "fp", "fn", "tp"]


class ModelMatrix:
    """The parameters of many models, ready to score blocks of records."""

    def __init__(self, specs: list[ModelSpec]):
        self.features = sorted({name for s in specs for name, weight in s.terms if name in INDICATORS and weight})
        self.weights = np.zeros((len(self.features), len(specs)))
        for i, spec in enumerate(specs):
            for name, weight in spec.terms:
                if name in self.features:
                    self.weights[self.features.index(name), i] += weight
        self.intercepts = np.array([s.intercept for s in specs], dtype=float)
        self.thresholds = np.array([0.5 if s.threshold is None else s.threshold for s in specs], dtype=float)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The margin that each model (column) gives each record (row)."""
        margin = np.tile(self.intercepts, (len(x), 1))
        # Feature by feature, so that a model's sum never depends on the other models.
        for values, weights in zip(x.T, self.weights):
            own = np.flatnonzero(weights)
            margin[:, own] += np.outer(np.where(values > 0, values, 0.0), weights[own])
        return margin

    def positive(self, x: np.ndarray) -> np.ndarray:
        """Whether each model (column) calls each record (row) positive."""
        with np.errstate(over="ignore"):
            return 1.0 / (1.0 + np.exp(-self.margins(x))) > self.thresholds


def _group_numbers(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """A number per row for its values in all columns, and the first row of each number."""
    codes = np.zeros(len(columns[0]), dtype=np.int64)
    for column in columns:
        values = column.dictionary_encode()
        own = values.indices.fill_null(len(values.dictionary)).to_numpy(zero_copy_only=False)
        codes = np.unique(codes * (len(values.dictionary) + 1) + own, return_inverse=True)[1]
    return codes, np.unique(codes, return_index=True)[1]


def confusion_by_model(labelled: DataFrame, specs: list[ModelSpec], by: list[str] | None = None) -> DataFrame:
    """``(by..., model_id, model_name, rows, tn, fp, fn, tp)`` for every model.

    Without ``by`` every model has a row, even if there are no records.
    """
    by = by or []
    matrix = ModelMatrix(specs)
    ids, names = pa.array([s.model_id for s in specs], pa.int64()), pa.array([s.model_name for s in specs], pa.string())
    records = labelled.where(is_binary_label(LABEL)).select(
        *by, F.col(LABEL).alias("__label"), *[F.col(c).cast("double").alias(f"__{i}") for i, c in enumerate(matrix.features)]
    )
    model_fields = StructType.fromDDL("model_id long, model_name string, " + ", ".join(f"{c} long" for c in COUNTS))
    schema = StructType([*records.schema.fields[: len(by)], *model_fields.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per group of records: the number of records and of positive calls for labels 0 and 1.
        sums: dict[tuple, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            n = np.stack(list(sums.values()))
            (n0, fp), (n1, tp) = n[:, 0].transpose(1, 0, 2), n[:, 1].transpose(1, 0, 2)
            keys = [pa.array([k[i] for k in sums], f.type).take(pa.array(np.repeat(np.arange(len(sums)), len(specs))))
                    for i, f in enumerate(group_fields)]
            every = pa.array(np.tile(np.arange(len(specs)), len(sums)))
            counts = [pa.array(c.ravel()) for c in (n0 + n1, n0 - fp, fp, n1 - tp, tp)]
            sums.clear()
            return pa.RecordBatch.from_arrays([*keys, ids.take(every), names.take(every), *counts], names=schema.names)

        for batch in batches:
            group_fields = [batch.schema.field(i) for i in range(len(by))]
            step = max(1, BLOCK_CELLS // max(len(specs), 1))
            for start in range(0, batch.num_rows, step):
                block = batch.slice(start, step)
                label = block.column(len(by)).to_numpy(zero_copy_only=False).astype(np.int64)
                x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in block.columns[len(by) + 1 :]] or [np.empty((len(label), 0))])
                positive = matrix.positive(x)
                groups, firsts = _group_numbers([*block.columns[: len(by)], block.column(len(by))])
                order = np.argsort(groups, kind="stable")
                edges = np.searchsorted(groups[order], np.arange(len(firsts)))
                called = np.add.reduceat(positive[order].astype(np.int64), edges, axis=0)
                for first, n, own in zip(firsts.tolist(), np.bincount(groups).tolist(), called):
                    key = tuple(block.column(i)[first].as_py() for i in range(len(by)))
                    total = sums.setdefault(key, np.zeros((2, 2, len(specs)), dtype=np.int64))
                    total[label[first]] += np.stack([np.full(len(specs), n), own])
                if len(sums) * len(specs) > BLOCK_CELLS:
                    yield passed_on()
        if sums:
            yield passed_on()

    counts = records.mapInArrow(run, schema)
    if not by:
        none = [(s.model_id, s.model_name, 0, 0, 0, 0, 0) for s in specs]
        counts = counts.unionByName(labelled.sparkSession.createDataFrame(none, schema))
    return counts.groupBy(*by, "model_id", "model_name").agg(*[F.sum(c).alias(c) for c in COUNTS])


def evaluate_models(labelled: DataFrame, specs: list[ModelSpec], swapped: bool = False) -> DataFrame:
    """Confusion counts and weighted metrics of every model."""
    counts = confusion_by_model(labelled, specs)
    m = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"), swapped)
    return counts.select("model_id", *COUNTS, *[v.alias(k) for k, v in m.items()])


def accuracy_by_site(labelled: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """Per (model, site): rows, correct predictions and accuracy."""
    counts = confusion_by_model(labelled, specs, by=["site_code"])
    correct = F.col("tn") + F.col("tp")
    return counts.select(
        "model_id", "site_code", "model_name", "rows", correct.alias("correct"),
        (correct / F.col("rows")).alias("accuracy"),
    )
