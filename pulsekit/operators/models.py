"""Saved logistic models as parameter rows, and scoring with them.

A models table row holds a model's width, listed slots with their weights and
optional feature names, an intercept and an optional threshold.  Reports over
the table stay DataFrame plans.  Scoring turns each (small) model into one
column expression ``intercept + sum(weight * x)``, so every record is scored
by a projection on the executors, with no join against the parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import counted_or_zero
from pulsekit.survey import ALL_FEATURES, DISEASES, INDICATORS


def _standard_name(width: Column, slot: Column) -> Column:
    """Feature name of a slot under the standard layout for the model's width."""
    return (
        F.when(width == len(ALL_FEATURES), F.try_element_at(F.array(*map(F.lit, ALL_FEATURES)), slot + 1))
        .when(width == len(DISEASES), F.try_element_at(F.array(*map(F.lit, DISEASES)), slot + 1))
    )


def weight_rows(models: DataFrame) -> DataFrame:
    """One row per model and listed slot, with the slot's feature name.

    Names come from ``feature_names`` at the same position, or from the
    standard layout of the model's width when the names are null.
    """
    exploded = models.select(
        "model_id", "model_name", "version", "layout", "num_features", "feature_names",
        "weights", "intercept", "threshold", F.posexplode("weight_slots").alias("pos", "slot"),
    )
    pos1 = F.col("pos") + 1
    feature = F.when(
        F.col("feature_names").isNotNull(), F.try_element_at("feature_names", pos1)
    ).otherwise(_standard_name(F.col("num_features"), F.col("slot")))
    return exploded.select(
        "model_id", "model_name", "version", "layout", "num_features",
        F.col("slot").cast("int").alias("slot"), feature.alias("feature"),
        F.try_element_at("weights", pos1).alias("weight"), "intercept", "threshold",
    )


def latest_per_name(models: DataFrame) -> DataFrame:
    """Each model name's current row: greatest version, then created_ts, then id."""
    best = F.max(F.struct("version", "created_ts", "model_id", "layout", "num_features")).alias("m")
    return models.groupBy("model_name").agg(best).select(
        "model_name", "m.model_id", "m.version", "m.created_ts", "m.layout", "m.num_features"
    )


def newest_model_id(models: DataFrame, name: str, rank: int = 0) -> int | None:
    """Id of the ``rank``-th newest model of a name (0 is the newest), or None."""
    rows = (
        models.where(F.col("model_name") == name)
        .orderBy(F.col("version").desc(), F.col("created_ts").desc(), F.col("model_id").desc())
        .select("model_id").limit(rank + 1).collect()
    )
    return rows[rank]["model_id"] if len(rows) > rank else None


@dataclass
class ModelSpec:
    """Parameters of one saved model, as needed to score records."""

    model_id: int
    model_name: str
    intercept: float
    threshold: float | None
    terms: list[tuple[str, float]] = field(default_factory=list)

    def margin(self) -> Column:
        """``intercept + sum(weight * x)``; x counts only when above 0 and not NaN."""
        total = F.lit(float(self.intercept))
        for name, weight in self.terms:
            if name in INDICATORS and weight:
                total = total + F.lit(float(weight)) * counted_or_zero(name)
        return total

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self) -> Column:
        cut = 0.5 if self.threshold is None else float(self.threshold)
        return F.when(self.probability() > F.lit(cut), F.lit(1.0)).otherwise(F.lit(0.0))


def model_specs(models: DataFrame, model_ids: list[int] | None = None) -> list[ModelSpec]:
    """Collect the parameters of the chosen models for scoring: a few numbers per model."""
    chosen = models if model_ids is None else models.where(F.col("model_id").isin(list(model_ids)))
    terms = weight_rows(chosen).groupBy("model_id").agg(F.collect_list(F.struct("feature", "weight")).alias("terms"))
    # A model that lists no weights scores with its intercept alone.
    rows = chosen.join(terms, "model_id", "left").orderBy("model_id").select(
        "model_id", "model_name", "intercept", "threshold", F.coalesce("terms", F.array()).alias("terms")
    ).collect()
    return [
        ModelSpec(r["model_id"], r["model_name"], r["intercept"], r["threshold"],
                  [(t["feature"], t["weight"]) for t in r["terms"] if t["feature"] is not None])
        for r in rows
    ]


def score(records: DataFrame, spec: ModelSpec, keep: list[str]) -> DataFrame:
    """Append model id, margin, probability and prediction to ``keep`` columns."""
    return records.select(
        *keep, F.lit(spec.model_id).cast("long").alias("model_id"),
        spec.margin().alias("margin"), spec.probability().alias("probability"),
        spec.prediction().alias("prediction"),
    )
