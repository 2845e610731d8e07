"""How well saved models rank respondents, and how their probabilities should be corrected.

All models are scored together as one weight matrix.  Tasks pass on sums per
model, or per model and margin, never scored records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.evaluation import BLOCK_CELLS, ModelMatrix
from pulsekit.operators.models import ModelSpec
from pulsekit.session import written
from pulsekit.survey import LABEL

# Decimals that margins are compared at, and the spread below which they are all equal.
MARGIN_DECIMALS = 9
# Distinct margins that one task puts in order.
MARGINS_AT_ONCE = 1_000_000
MOST_STEPS = 60


def _scored(rows: DataFrame, specs: list[ModelSpec], per_block: Callable, schema: str) -> DataFrame:
    """Rows of ``schema`` that ``per_block(labels, margins)`` gives for each block of records."""
    matrix = ModelMatrix(specs)
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_CELLS // max(len(specs), 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                y, *x = [c.to_numpy(zero_copy_only=False) for c in batch.slice(start, step).columns]
                margins = matrix.margins(np.column_stack(x) if x else np.empty((len(y), 0)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in per_block(y, margins)], names=names)

    return rows.select(LABEL, *matrix.features).mapInArrow(run, schema)


def _margin_counts(y: np.ndarray, margins: np.ndarray) -> list[np.ndarray]:
    """Per model and distinct margin of a block: its rows and those with label 1."""
    parts = []
    for i, own in enumerate(margins.T):
        # Adding zero makes minus zero equal zero.
        values, place = np.unique(np.round(own, MARGIN_DECIMALS) + 0.0, return_inverse=True)
        parts.append((np.full(len(values), i), values, np.bincount(place), np.bincount(place, y).astype(np.int64)))
    return [np.concatenate(c) for c in zip(*parts)]


def best_cuts(rows: DataFrame, specs: list[ModelSpec], margins_at_once: int = MARGINS_AT_ONCE) -> DataFrame:
    """Each model's AUC and the probability cut of greatest F1 over rows labelled 0 or 1.

    Distinct margins are counted first and then sorted into ranges over all models,
    so no task holds all margins of a model however many there are.
    """
    spark = rows.sparkSession
    models = spark.createDataFrame([(i, s.model_id) for i, s in enumerate(specs)], "model int, model_id long")
    counts = written(
        _scored(rows, specs, _margin_counts, "model long, margin double, n long, pos long")
        .groupBy(F.col("model").cast("int").alias("model"), "margin").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")),
        "margin-counts")
    ranges = 1 + counts.count() // margins_at_once
    down = F.col("margin").desc()
    ranged = written(counts.repartitionByRange(ranges, "model", down).withColumn("range", F.spark_partition_id()), "margin-ranges")

    above = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("model")
    offsets = ranged.groupBy("model", "range").agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).select(
        "model", "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("pos_above"),
        F.sum("n").over(whole).alias("rows"), F.sum("pos").over(whole).alias("positives"))
    inside = Window.partitionBy("model", "range").orderBy(down)
    flagged = ranged.select("*", F.sum("n").over(inside).alias("n_to"), F.sum("pos").over(inside).alias("pos_to")).join(
        offsets, ["model", "range"]).withColumns({
            "flagged": F.col("n_above") + F.col("n_to"), "hits": F.col("pos_above") + F.col("pos_to")})

    negatives = F.col("rows") - F.col("positives")
    lower = negatives - (F.col("flagged") - F.col("hits"))
    won = F.col("pos").cast("double") * (lower + (F.col("n") - F.col("pos")) / 2)
    f1 = 2 * F.col("hits") / (F.col("flagged") + F.col("positives"))
    best = flagged.groupBy("model", "rows", "positives").agg(
        F.sum(won).alias("won"), F.max(F.struct(f1.alias("f1"), "margin", "flagged", "hits")).alias("best"))
    has_both = (F.col("positives") > 0) & (negatives > 0)

    def with_positives(c):
        return F.when(F.col("positives") > 0, c)

    return models.join(best, "model", "left").select(
        "model_id", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("positives", F.lit(0)).alias("positives"),
        F.when(has_both, F.col("won") / (F.col("positives").cast("double") * negatives)).alias("auc"),
        with_positives(1 / (1 + F.exp(-F.col("best.margin")))).alias("best_cut"),
        with_positives(F.col("best.flagged")).alias("flagged"),
        with_positives(F.col("best.hits") / F.col("best.flagged")).alias("precision"),
        with_positives(F.col("best.hits") / F.col("positives")).alias("recall"),
        with_positives(F.col("best.f1")).alias("f1"),
    )


def _probabilities(margins: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1.0 / (1.0 + np.exp(-margins))


def corrections(rows: DataFrame, specs: list[ModelSpec]) -> list[tuple]:
    """``(model_id, rows, observed, predicted, intercept, slope)`` for every model.

    The corrected probability of a margin m is 1 / (1 + exp(-(intercept + slope * m))).
    Both numbers minimise the log loss and are null where no unique finite minimum
    exists: with one label only, equal margins, or margins that separate the labels.
    ``rows`` are read once per step for all models together: persist them.
    """
    every = np.arange(len(specs))

    def facts_of(y, m):
        out = [every, np.full(len(specs), len(y)), np.full(len(specs), y.sum()), _probabilities(m).sum(0), m.sum(0), (m * m).sum(0)]
        for label in (0, 1):
            own = m[y == label]
            out += [own.min(0, initial=np.inf), own.max(0, initial=-np.inf)]
        return out

    names = ["low0", "high0", "low1", "high1"]
    schema = "model long, n long, pos double, p double, m double, mm double, " + ", ".join(f"{c} double" for c in names)
    found = _scored(rows, specs, facts_of, schema).groupBy("model").agg(
        *[F.sum(c) for c in ("n", "pos", "p", "m", "mm")], *[(F.min if "low" in c else F.max)(c) for c in names]).collect()
    if not found:
        return [(s.model_id, 0, None, None, None, None) for s in specs]
    n, pos, p, m, mm, low0, high0, low1, high1 = np.array([r[1:] for r in sorted(found)], dtype=float).T
    equal = np.maximum(high0, high1) - np.minimum(low0, low1) <= 10.0 ** -MARGIN_DECIMALS
    solvable = (pos > 0) & (pos < n) & ~equal & (high0 > low1) & (high1 > low0)
    centre, scale = m / n, np.where(equal, 1.0, np.sqrt(np.maximum(mm / n - (m / n) ** 2, 1e-300)))

    def losses(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Per model: loss, its slopes and its second derivatives, summed over all rows."""
        def sums(y, margins):
            z = (margins - centre) / scale
            fixed = a + b * z
            q = _probabilities(fixed)
            error, bend = q - y[:, None], q * (1 - q)
            return [every, (np.logaddexp(0.0, fixed) - y[:, None] * fixed).sum(0), error.sum(0), (error * z).sum(0),
                    bend.sum(0), (bend * z).sum(0), (bend * z * z).sum(0)]

        parts = ["loss", "ga", "gb", "haa", "hab", "hbb"]
        total = _scored(rows, specs, sums, "model long, " + ", ".join(f"{c} double" for c in parts))
        return np.array([r[1:] for r in sorted(total.groupBy("model").agg(*[F.sum(c) for c in parts]).collect())]).T

    a, b, done = np.zeros(len(specs)), np.zeros(len(specs)), ~solvable
    state = losses(a, b) if not done.all() else None
    for _ in range(MOST_STEPS):
        if done.all():
            break
        _, ga, gb, haa, hab, hbb = state
        det = np.where(done, 1.0, haa * hbb - hab * hab)
        da, db = np.where(done, 0.0, (hbb * ga - hab * gb) / det), np.where(done, 0.0, (haa * gb - hab * ga) / det)
        done = done | (np.maximum(np.abs(da), np.abs(db)) < 1e-9)
        new = losses(a - da, b - db)
        while (worse := new[0] > state[0] * (1 + 1e-9)).any():
            da, db = np.where(worse, da / 2, da), np.where(worse, db / 2, db)
            new = losses(a - da, b - db)
        a, b, state = a - da, b - db, new
    solvable &= done
    slope = b / scale
    intercept = a - slope * centre
    return [
        (s.model_id, int(n[i]), float(pos[i] / n[i]), float(p[i] / n[i]),
         float(intercept[i]) if solvable[i] else None, float(slope[i]) if solvable[i] else None)
        for i, s in enumerate(specs)
    ]
