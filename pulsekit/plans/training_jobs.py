"""Encoding, splitting and training jobs over the current survey records."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import is_binary_label, is_present
from pulsekit.operators import encode, metrics, split, training
from pulsekit.operators.records import current_cohort
from pulsekit.plans.survey_reports import respondents
from pulsekit.session import new_work_dir, staged_folder
from pulsekit.sources.model_store import save_model
from pulsekit.survey import ALL_FEATURES, HASHED_INPUTS, HASHED_WIDTH, KEY, LABEL

NAME_ROWS = "slot int, feature string, weight double"


def _cohort(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return current_cohort(respondents(spark, data_dir), [KEY, LABEL, *[c for c in columns if c != LABEL]])


def labeled_vectors_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current cohort record as a labeled sparse vector of the 21 features."""
    rows = _cohort(spark, data_dir, ALL_FEATURES)
    return encode.labeled_arrays(rows, ALL_FEATURES, [KEY])


def hashed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diabetes, BMI, Smoker and Stroke hashed into a 262,144-slot vector."""
    slots = encode.hashed_slots(spark, HASHED_INPUTS)
    rows = _cohort(spark, data_dir, HASHED_INPUTS)
    return encode.hashed_arrays(rows, slots, [KEY])


def split_30_70(spark: SparkSession, data_dir: str, seed: int = 2) -> DataFrame:
    """Reproducible 30% test / 70% train assignment of the current cohort."""
    return split.split_30_70(_cohort(spark, data_dir, []).select(KEY), [KEY], seed)


def split_60_40(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Reproducible 60% train / 40% test assignment of the current cohort."""
    return split.split_60_40(_cohort(spark, data_dir, []).select(KEY), [KEY], seed)


def _labelled_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cohort(spark, data_dir, ALL_FEATURES).where(is_binary_label(LABEL))
    return encode.assemble_counted(rows, ALL_FEATURES).select(KEY, F.col(LABEL).alias("label"), "features")


def _weights_frame(spark: SparkSession, names: list[str], weights) -> DataFrame:
    return spark.createDataFrame([(i, n, float(w)) for i, (n, w) in enumerate(zip(names, weights))], NAME_ROWS)


def fit_logistic_no_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the no-intercept, unpenalised model on every labelled cohort record."""
    with training.persisted(_labelled_counted(spark, data_dir)) as data:
        model = training.fit_no_intercept(data)
    return _weights_frame(spark, ALL_FEATURES, model.coefficients.toArray())


def _ridge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _cohort(spark, data_dir, HASHED_INPUTS)
    ok = is_binary_label(LABEL)
    for c in HASHED_INPUTS:
        ok = ok & is_present(c)
    return rows.where(ok)


def fit_ridge_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge logistic weights and intercept on BMI, Smoker, Stroke, Diabetes."""
    from pyspark.ml.feature import VectorAssembler
    train = VectorAssembler(inputCols=HASHED_INPUTS, outputCol="features").transform(
        _ridge_rows(spark, data_dir)).select(F.col(LABEL).alias("label"), "features")
    with training.persisted(train) as data:
        model = training.fit_ridge(data)
    out = [(f"weight_{c}", float(w)) for c, w in zip(HASHED_INPUTS, model.coefficients.toArray())]
    out.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(out, "name string, value double")


def hashed_pipeline_input(df: DataFrame, slots: dict[str, int]) -> DataFrame:
    """Hash the four inputs into the wide vector, then keep only their slots.

    The hasher defines the layout; the slicer keeps the four used slots (in
    ascending slot order), so training never carries 262,144-wide state.
    """
    hashed = FeatureHasher(inputCols=HASHED_INPUTS, outputCol="hashed", numFeatures=HASHED_WIDTH).transform(df)
    indices = sorted(slots.values())
    return VectorSlicer(inputCol="hashed", outputCol="features", indices=indices).transform(hashed)


def hashed_ridge_fit(spark: SparkSession, rows: DataFrame, train_filter, test_filter, swapped: bool = False):
    """Fit the hashed ridge model on one part and evaluate it on the other.

    Returns ``(model, named weights dict, metrics row)``.
    """
    slots = encode.hashed_slots(spark, HASHED_INPUTS)
    prepared = hashed_pipeline_input(rows, slots).select(F.col(LABEL).alias("label"), "features", "part")
    with training.persisted(prepared) as data:
        model = training.fit_ridge(data.where(train_filter))
        scored = model.transform(data.where(test_filter))
        m = metrics.binary_metrics(scored, "label", "prediction", swapped).first()
    by_slot = sorted(slots.items(), key=lambda kv: kv[1])
    weights = {name: float(w) for (name, _), w in zip(by_slot, model.coefficients.toArray())}
    return model, weights, m


def metric_rows(weights: dict[str, float], intercept: float, m) -> list[tuple[str, float]]:
    out = [(f"weight_{c}", weights[c]) for c in HASHED_INPUTS]
    out.append(("intercept", float(intercept)))
    out += [(k, float(m[k])) for k in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")]
    return out


def hashed_ridge_current(spark: SparkSession, data_dir: str, seed: int = 11, swapped: bool = False) -> DataFrame:
    """Hashed ridge model on the current cohort with the keyed 60/40 split."""
    rows = split.split_60_40(_ridge_rows(spark, data_dir), [KEY], seed)
    model, weights, m = hashed_ridge_fit(spark, rows, F.col("part") == "train", F.col("part") == "test", swapped)
    return spark.createDataFrame(metric_rows(weights, model.intercept, m), "name string, value double")


def train_all_features_current(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               seed: int = 2, overwrite: bool = False) -> DataFrame:
    """No-intercept all-features model on the keyed 30/70 split, with hold-out metrics.

    The model, its feature names and the split assignment are saved under
    ``out_dir`` (a fresh work folder by default).
    """
    out_dir = out_dir or new_work_dir(spark, "train_all_features_current")
    labelled = split.split_30_70(_labelled_counted(spark, data_dir), [KEY], seed)
    with staged_folder(spark, out_dir, overwrite) as stage, training.persisted(labelled) as data:
        data.select(KEY, "part").write.parquet(f"{stage}/split")
        model = training.fit_no_intercept(data.where(F.col("part") == "train"))
        m = metrics.binary_metrics(model.transform(data.where(F.col("part") == "test")), "label", "prediction").first()
        save_model(spark, model, f"{stage}/model", ALL_FEATURES)
    rows = [(i, n, float(w), float(m["accuracy"]), float(m["weighted_f1"]))
            for i, (n, w) in enumerate(zip(ALL_FEATURES, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "slot int, feature string, weight double, test_accuracy double, test_weighted_f1 double")


def export_current_cohort_libsvm(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 overwrite: bool = False) -> DataFrame:
    """Write the current cohort as all-features LibSVM text; return ``respondent_id, line``.

    Lines are first written as a keyed Parquet table, which both the text part
    files and the returned frame read, so the encoding runs once.
    """
    from pulsekit.plans.export_jobs import write_libsvm_export
    rows = _cohort(spark, data_dir, ALL_FEATURES)
    out_dir = out_dir or new_work_dir(spark, "export_current_cohort_libsvm")
    return write_libsvm_export(spark, rows, ALL_FEATURES, out_dir, overwrite)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the encodings and keyed splits.

_CURRENT_COHORT = """coh AS (SELECT * FROM respondents
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY record_version DESC) = 1)"""


def keyed_split_sql(seed: int, share: float, first: str, second: str) -> str:
    """Parts from the first 32 bits of md5('<seed>:<respondent_id>'), as ``split_unit`` draws them."""
    return f"""WITH {_CURRENT_COHORT}
SELECT respondent_id,
  CASE WHEN ('0x' || substr(md5('{seed}:' || CAST(respondent_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < {share}
       THEN '{first}' ELSE '{second}' END AS part
FROM coh WHERE CholCheck = 1"""


TEST_TRAIN_30_70_SQL = keyed_split_sql(2, 0.3, "test", "train")
TRAIN_TEST_60_40_SQL = keyed_split_sql(11, 0.6, "train", "test")

_ENTRIES = ", ".join(f"{{'s': {i}, 'v': {c}}}" for i, c in enumerate(ALL_FEATURES))

ALL_FEATURE_VECTORS_SQL = f"""WITH {_CURRENT_COHORT},
e AS (SELECT respondent_id, trunc(HeartDiseaseorAttack) AS y,
        list_filter([{_ENTRIES}], lambda x: x.v > 0 AND NOT isnan(x.v)) AS kept
      FROM coh WHERE CholCheck = 1 AND HeartDiseaseorAttack IS NOT NULL AND NOT isnan(HeartDiseaseorAttack))
SELECT respondent_id, y AS label, 21 AS num_features,
  list_transform(kept, lambda x: x.s)::INTEGER[] AS slots, list_transform(kept, lambda x: x.v) AS values
FROM e WHERE y IN (0, 1)"""

HASHED_VECTORS_SQL = f"""WITH {_CURRENT_COHORT},
e AS (SELECT respondent_id, HeartDiseaseorAttack AS label,
        list_filter([{{'s': 88569, 'v': Diabetes}}, {{'s': 126612, 'v': BMI}}, {{'s': 135269, 'v': Smoker}},
                     {{'s': 213529, 'v': Stroke}}], lambda x: x.v IS NOT NULL AND (isnan(x.v) OR x.v <> 0)) AS kept
      FROM coh WHERE CholCheck = 1)
SELECT respondent_id, label, 262144 AS num_features,
  list_transform(kept, lambda x: x.s)::INTEGER[] AS slots, list_transform(kept, lambda x: x.v) AS values FROM e"""


def libsvm_lines_sql(source: str, filters: str) -> str:
    """LibSVM lines of ``source`` rows: label 0.0/1.0, then ' index:value' for counted features."""
    terms = " || ".join(
        f"CASE WHEN {c} > 0 AND NOT isnan({c}) THEN ' {i + 1}:' || CAST({c} AS VARCHAR) ELSE '' END"
        for i, c in enumerate(ALL_FEATURES)
    )
    return f"""SELECT respondent_id, CAST(CAST(trunc(HeartDiseaseorAttack) AS DOUBLE) AS VARCHAR) || {terms} AS line
FROM {source} WHERE {filters} AND HeartDiseaseorAttack IS NOT NULL AND NOT isnan(HeartDiseaseorAttack)
  AND trunc(HeartDiseaseorAttack) IN (0, 1)"""


CURRENT_COHORT_LIBSVM_SQL = f"WITH {_CURRENT_COHORT} " + libsvm_lines_sql("coh", "CholCheck = 1")
