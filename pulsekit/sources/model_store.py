"""Saving and loading logistic model parameters.

Three folder layouts are read:

* ``spark.ml`` -- what ``LogisticRegressionModel.write().save`` produces
  (``metadata/`` JSON and ``data/`` Parquet with a coefficient matrix);
* ``spark.mllib`` -- the older layout (``data/`` holds ``weights``,
  ``intercept`` and ``threshold``);
* the parameter layout written here: ``metadata/`` as one JSON row with the
  width, feature names, intercept and threshold, and ``data/`` as Parquet
  rows ``(slot, feature, weight)``.

Parameters are model-sized, so the loader may bring them to the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.session import staged_folder
from pulsekit.survey import standard_layout

PARAMS_FORMAT = "logistic-params/1"
ML_CLASS = "org.apache.spark.ml.classification.LogisticRegressionModel"
MLLIB_CLASS = "org.apache.spark.mllib.classification.LogisticRegressionModel"


def save_params(weights: DataFrame, meta: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a parameter folder.

    ``weights`` has ``slot, feature, weight`` rows; ``meta`` is one row with
    ``model_id, model_name, num_features, feature_names, intercept, threshold``.
    An existing folder is refused unless ``overwrite`` is set.
    """
    with staged_folder(meta.sparkSession, path, overwrite) as stage:
        meta.select("*", F.lit(PARAMS_FORMAT).alias("format")).coalesce(1).write.json(f"{stage}/metadata")
        weights.select(F.col("slot").cast("int"), "feature", F.col("weight").cast("double")).write.parquet(f"{stage}/data")


def save_feature_names(spark: SparkSession, path: str, names: list[str]) -> None:
    """Record a trained model's feature names and width beside it."""
    row = spark.createDataFrame([(names, len(names))], "feature_names array<string>, num_features int")
    row.coalesce(1).write.json(f"{path}/features")


def _read_json_lines(spark: SparkSession, folder: str) -> dict:
    text = spark.read.text(folder).where(F.length(F.trim("value")) > 0).first()
    return json.loads(text["value"]) if text is not None else {}


def _try_feature_names(spark: SparkSession, path: str) -> list[str] | None:
    try:
        row = spark.read.json(f"{path}/features").first()
    except Exception:
        return None
    return list(row["feature_names"]) if row is not None and row["feature_names"] is not None else None


def load_params(spark: SparkSession, path: str) -> dict:
    """Load any supported layout into a dict of model parameters.

    Keys: ``num_features``, ``slots``, ``weights``, ``feature_names`` (may be
    None), ``intercept``, ``threshold`` (None when cleared), ``layout``.
    """
    try:
        meta = _read_json_lines(spark, f"{path}/metadata")
    except Exception:
        meta = {"class": MLLIB_CLASS, "bare": True}
    cls = meta.get("class")
    if meta.get("format") == PARAMS_FORMAT:
        rows = spark.read.parquet(f"{path}/data").orderBy("slot").collect()
        return {
            "layout": "params", "num_features": meta.get("num_features"),
            "slots": [r["slot"] for r in rows], "weights": [r["weight"] for r in rows],
            "features": [r["feature"] for r in rows], "feature_names": meta.get("feature_names"),
            "intercept": meta.get("intercept"), "threshold": meta.get("threshold"),
        }
    data = spark.read.parquet(path if meta.get("bare") else f"{path}/data").first()
    if cls == ML_CLASS:
        coef = data["coefficientMatrix"].toArray()[0]
        params = {**meta.get("defaultParamMap", {}), **meta.get("paramMap", {})}
        threshold = params.get("threshold", 0.5)
        weights = [float(w) for w in coef]
        intercept = float(data["interceptVector"][0])
        layout = "ml"
    elif cls == MLLIB_CLASS:
        weights = [float(w) for w in data["weights"].toArray()]
        intercept = float(data["intercept"])
        threshold = data["threshold"]
        layout = "mllib"
    else:
        raise ValueError(f"unrecognised model folder: {path}")
    names = _try_feature_names(spark, path)
    width = len(weights)
    layout_names = names or standard_layout(width)
    return {
        "layout": layout, "num_features": width, "slots": list(range(width)), "weights": weights,
        "features": [layout_names[i] if layout_names and i < len(layout_names) else None for i in range(width)],
        "feature_names": names, "intercept": intercept, "threshold": threshold,
    }


def save_model(spark: SparkSession, model, path: str, feature_names: list[str], overwrite: bool = False,
               quarantine: DataFrame | None = None) -> None:
    """Persist a fitted ``pyspark.ml`` model with its feature names and width.

    Input lines that were not trained on can go along, as ``quarantine/``.  An
    existing folder is refused unless ``overwrite`` is set.
    """
    with staged_folder(spark, path, overwrite) as stage:
        model.write().save(stage)
        save_feature_names(spark, stage, feature_names)
        if quarantine is not None:
            quarantine.write.parquet(f"{stage}/quarantine")


def inspect_model(spark: SparkSession, path: str) -> DataFrame:
    """Every stored weight of a model folder (any supported layout) as rows.

    ``slot, feature, weight, intercept, threshold, num_features, layout``;
    a bare Parquet file of ``spark.mllib`` model data is read the same way.
    """
    p = load_params(spark, path)
    rows = [(s, f, w, p["intercept"], p["threshold"], p["num_features"], p["layout"])
            for s, f, w in zip(p["slots"], p["features"], p["weights"])]
    return spark.createDataFrame(
        rows, "slot int, feature string, weight double, intercept double, threshold double, num_features int, layout string"
    )
