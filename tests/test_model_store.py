"""Model folders: the parameter layout, spark.ml and spark.mllib layouts."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from pulsekit.plans import model_reports
from pulsekit.sources.model_store import load_params


def test_reload_equals_stored_parameters(spark, sf001, scratch):
    models = spark.read.parquet(f"{sf001}/models.parquet")
    for row in models.collect():
        out = model_reports.save_and_reload_model(spark, sf001, row["model_id"], path=f"{scratch}/m{row['model_id']}")
        got = sorted((r["slot"], r["weight"]) for r in out.collect())
        assert got == sorted(zip(row["weight_slots"], row["weights"]))
        first = out.first()
        assert first["intercept"] == row["intercept"] and first["threshold"] == row["threshold"]
        assert first["num_features"] == row["num_features"]


def test_existing_folder_is_refused(spark, sf001, scratch):
    model_reports.save_and_reload_model(spark, sf001, path=f"{scratch}/m")
    with pytest.raises(Exception):
        model_reports.save_and_reload_model(spark, sf001, path=f"{scratch}/m")
    model_reports.save_and_reload_model(spark, sf001, path=f"{scratch}/m", overwrite=True)


def test_loads_spark_ml_layout(spark, scratch):
    df = spark.createDataFrame([(0.0, Vectors.dense(0.0, 1.0)), (1.0, Vectors.dense(1.0, 0.0)),
                                (1.0, Vectors.dense(1.0, 1.0)), (0.0, Vectors.dense(0.0, 0.0))], ["label", "features"])
    model = LogisticRegression(maxIter=5, regParam=0.1).fit(df)
    model.write().save(f"{scratch}/ml")
    p = load_params(spark, f"{scratch}/ml")
    assert p["layout"] == "ml" and p["num_features"] == 2
    assert p["features"] == ["Diabetes", "Stroke"]
    assert all(abs(a - b) < 1e-12 for a, b in zip(p["weights"], model.coefficients.toArray()))
    assert abs(p["intercept"] - model.intercept) < 1e-12 and p["threshold"] == 0.5


def test_loads_spark_mllib_layout(spark, scratch):
    mllib = pytest.importorskip("pyspark.mllib.classification")
    from pyspark.mllib.linalg import Vectors as OldVectors
    model = mllib.LogisticRegressionModel(OldVectors.dense([0.5, -1.5]), 0.25, 2, 2)
    model.save(spark.sparkContext, f"{scratch}/mllib")
    stored = spark.read.parquet(f"{scratch}/mllib/data").first()
    p = load_params(spark, f"{scratch}/mllib")
    assert p["layout"] == "mllib" and p["weights"] == [0.5, -1.5] and p["intercept"] == 0.25
    assert p["threshold"] == stored["threshold"]
    assert p["features"] == ["Diabetes", "Stroke"]
