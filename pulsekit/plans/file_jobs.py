"""Jobs over delivered files: CSV survey lines and exported LibSVM lines."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly, is_binary_label, is_present
from pulsekit.operators import metrics, split, training
from pulsekit.plans.export_jobs import write_libsvm_export
from pulsekit.plans.survey_reports import screen_with_groups
from pulsekit.plans.training_jobs import metric_rows, hashed_pipeline_input, hashed_ridge_fit
from pulsekit.session import new_work_dir, persisted, read_if_written, staged_folder, work_root
from pulsekit.sources import csv_lines as csv
from pulsekit.sources import libsvm
from pulsekit.sources.model_store import save_model
from pulsekit.survey import ALL_FEATURES, COHORT_FLAG, DISEASES, HASHED_INPUTS, KEY, LABEL
from pulsekit.operators import encode

CSV_SCHEMA = "file_name string, line_no bigint, line string"


def csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered CSV lines, read with a declared schema (no inference)."""
    return spark.read.schema(CSV_SCHEMA).parquet(f"{data_dir.rstrip('/')}/csv_lines.parquet")


def libsvm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CSV_SCHEMA).parquet(f"{data_dir.rstrip('/')}/libsvm_lines.parquet")


# ---------------------------------------------------------------- CSV files

def ingest_survey_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the delivered CSV files and return the survey table, one row per respondent.

    Without ``out_dir`` the tables go to a work folder that belongs to the data
    folder, so a rerun finds there which files it has ingested before.
    """
    out_dir = out_dir or f"{work_root(spark)}/ingest_survey_csv-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:16]}"
    return ingest_csv_files(spark, csv_table(spark, data_dir), out_dir)


def ingest_csv_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest CSV lines into ``out_dir`` and return the resolved survey table.

    Files named in ``out_dir/files`` were ingested by an earlier run and are
    skipped, so a rerun adds no duplicate rows.  Each run writes typed line
    rows to ``rows/run=<id>``, malformed lines with their reason to
    ``quarantine/run=<id>``, and last the names of the files it read, with its
    id, to ``files/``.  Rows of a run that stopped before that last step are
    left out, and the next run reads its files again.  The survey table is the
    last line per respondent over all finished runs.
    """
    run = f"run-{uuid.uuid4().hex}"
    done = read_if_written(spark, f"{out_dir}/files")
    todo = lines if done is None else lines.join(done.select("file_name"), "file_name", "left_anti")
    with persisted(csv.judge_lines(todo)) as judged:
        csv.good_rows(judged).write.parquet(f"{out_dir}/rows/run={run}")
        csv.malformed_lines(judged).write.parquet(f"{out_dir}/quarantine/run={run}")
    todo.select("file_name", F.lit(run).alias("run")).distinct().write.mode("append").parquet(f"{out_dir}/files")
    finished = spark.read.parquet(f"{out_dir}/files").select("run").distinct()
    return csv.resolve_respondents(spark.read.parquet(f"{out_dir}/rows").join(finished, "run", "left_semi").drop("run"))


def csv_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.bad_cells(csv_table(spark, data_dir))


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.header_audit(csv_table(spark, data_dir))


def csv_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort (CholCheck exactly 1) of the survey rows read from the CSV files."""
    return csv.survey_rows(csv_table(spark, data_dir)).where(exactly(COHORT_FLAG, 1.0))


def risk_factor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman screen of the 20 factors over the cohort of the delivered CSV files."""
    return screen_with_groups(spark, data_dir, csv_cohort(spark, data_dir))


def export_all_features_libsvm(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               overwrite: bool = False) -> DataFrame:
    """Encode the CSV cohort as all-features LibSVM text files; return the keyed lines."""
    out_dir = out_dir or new_work_dir(spark, "export_all_features_libsvm")
    return write_libsvm_export(spark, csv_cohort(spark, data_dir), ALL_FEATURES, out_dir, overwrite)


def _train_on_export(spark: SparkSession, folder: str, features: list[str], model_dir: str) -> DataFrame:
    """Train the no-intercept model on ``folder/libsvm/part=train``, test on ``part=test``."""
    def read(part: str) -> DataFrame:
        return (spark.read.format("libsvm").option("numFeatures", len(features))
                .load(f"{folder}/libsvm/part={part}"))
    train, test = read("train"), read("test")
    model = training.fit_no_intercept(train)
    save_model(spark, model, model_dir, features)
    acc = metrics.binary_metrics(model.transform(test), "label", "prediction").first()["accuracy"]
    rows = [(i, n, float(w), float(acc)) for i, (n, w) in enumerate(zip(features, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "slot int, feature string, weight double, test_accuracy double")


def export_and_train_diseases(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              seed: int = 2, overwrite: bool = False) -> DataFrame:
    """Export the CSV cohort's Diabetes and Stroke as LibSVM, then train and save a model.

    The keyed 30/70 split is applied before writing, into ``part=test`` and
    ``part=train`` folders, because LibSVM lines keep no record identity.
    """
    out_dir = out_dir or new_work_dir(spark, "export_and_train_diseases")
    rows = split.split_30_70(csv_cohort(spark, data_dir), [KEY], seed)
    with staged_folder(spark, out_dir, overwrite) as stage:
        write_libsvm_export(spark, rows, DISEASES, f"{stage}/export", part_column="part")
        return _train_on_export(spark, f"{stage}/export", DISEASES, f"{stage}/model")


def _hashed_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = is_binary_label(LABEL)
    for c in HASHED_INPUTS:
        ok = ok & is_present(c)
    return csv_cohort(spark, data_dir).select(KEY, LABEL, *HASHED_INPUTS).where(ok)


def hashed_ridge_evaluation(spark: SparkSession, data_dir: str, seed: int = 11, swapped: bool = False) -> DataFrame:
    """Hashed ridge model on the CSV cohort: weights, intercept and four hold-out metrics.

    ``swapped=True`` reports the metrics with label and prediction trading
    roles, as evaluation code that receives (label, prediction) where it expects
    (prediction, label) reports them.
    """
    rows = split.split_60_40(_hashed_csv_rows(spark, data_dir), [KEY], seed)
    model, weights, m = hashed_ridge_fit(spark, rows, F.col("part") == "train", F.col("part") == "test", swapped)
    return spark.createDataFrame(metric_rows(weights, model.intercept, m), "name string, value double")


def ridge_objective_history(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Penalised training loss after each iteration of the hashed ridge fit."""
    rows = split.split_60_40(_hashed_csv_rows(spark, data_dir), [KEY], seed)
    slots = encode.hashed_slots(spark, HASHED_INPUTS)
    data = hashed_pipeline_input(rows, slots).select(F.col(LABEL).alias("label"), "features", "part")
    with training.persisted(data.where(F.col("part") == "train")) as train:
        model = training.fit_ridge(train)
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, objective double")


# ------------------------------------------------------------- LibSVM files

def read_libsvm_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Valid exported LibSVM lines as labeled sparse vectors of the export's width.

    They are written to ``out_dir/vectors``, and malformed lines with file, line
    and reason to ``out_dir/quarantine``.
    """
    out_dir = out_dir or new_work_dir(spark, "read_libsvm_files")
    judged = libsvm.judge_export_lines(libsvm_table(spark, data_dir)).drop("line")
    with staged_folder(spark, out_dir, overwrite) as stage, persisted(judged) as lines:
        valid, malformed = libsvm.split_judged(lines)
        valid.write.parquet(f"{stage}/vectors")
        malformed.write.parquet(f"{stage}/quarantine")
    return spark.read.parquet(f"{out_dir}/vectors")


def libsvm_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return libsvm.line_audit(libsvm_table(spark, data_dir))


def _train_on_lines(spark: SparkSession, data_dir: str, export: str, features: list[str],
                    model_dir: str | None, seed: int, overwrite: bool) -> DataFrame:
    """Train on one export's valid 0/1 lines with a keyed 30/70 split of lines.

    Its other lines go to ``quarantine/`` in the model's folder, with file, line and reason.
    """
    own = libsvm_table(spark, data_dir).where(libsvm.export_of(F.col("file_name")) == export)
    valid, malformed = libsvm.parse_export_lines(own)
    binary = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    width = len(features)
    rows = valid.where(binary).select(
        "file_name", "line_no", "label",
        array_to_vector(libsvm.sparse_to_dense(F.col("slots"), F.col("values"), width)).alias("features"),
    )
    with training.persisted(split.split_30_70(rows, ["file_name", "line_no"], seed)) as data:
        model = training.fit_no_intercept(data.where(F.col("part") == "train"))
        acc = metrics.binary_metrics(model.transform(data.where(F.col("part") == "test")),
                                     "label", "prediction").first()["accuracy"]
    not_binary = valid.where(~binary).select("file_name", "line_no", F.lit("label_not_binary").alias("reason"))
    model_dir = model_dir or new_work_dir(spark, f"train_{export}_model")
    save_model(spark, model, model_dir, features, overwrite, malformed.unionByName(not_binary))
    out = [(i, n, float(w), float(acc)) for i, (n, w) in enumerate(zip(features, model.coefficients.toArray()))]
    return spark.createDataFrame(out, "slot int, feature string, weight double, test_accuracy double")


def train_all_features_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                             seed: int = 2, overwrite: bool = False) -> DataFrame:
    """No-intercept model on the all-features export; 21 weights and hold-out accuracy."""
    return _train_on_lines(spark, data_dir, "all_features", ALL_FEATURES, model_dir, seed, overwrite)


def train_diseases_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                         seed: int = 2, overwrite: bool = False) -> DataFrame:
    """No-intercept model on the two-feature diseases export; both weights and accuracy."""
    return _train_on_lines(spark, data_dir, "diseases", DISEASES, model_dir, seed, overwrite)


def model_report(spark: SparkSession, path: str) -> DataFrame:
    """Every weight of a saved model folder with its feature name (no preview cut)."""
    from pulsekit.sources.model_store import inspect_model
    return inspect_model(spark, path)


def train_libsvm_folder(spark: SparkSession, libsvm_path: str, model_path: str, features: list[str],
                        seed: int = 2, overwrite: bool = False) -> DataFrame:
    """Train the no-intercept model on a plain LibSVM folder and report weights and accuracy.

    Every part file is read with the layout's width.  With no record identity
    in the lines, the hold-out is ``randomSplit([0.3, 0.7], seed)`` -- the
    first part is the test set -- which depends on the folder's partitioning;
    exports written by this package carry ``part=`` folders instead (see
    ``export_and_train_diseases``).
    """
    from pulsekit.sources.survey_files import read_libsvm
    data = read_libsvm(spark, libsvm_path, len(features)).where(F.col("label").isin(0.0, 1.0))
    test, train = data.randomSplit([0.3, 0.7], seed)
    with training.persisted(train) as fit_rows:
        model = training.fit_no_intercept(fit_rows)
    save_model(spark, model, model_path, features, overwrite)
    acc = metrics.binary_metrics(model.transform(test), "label", "prediction").first()["accuracy"]
    rows = [(i, n, float(w), float(acc)) for i, (n, w) in enumerate(zip(features, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "slot int, feature string, weight double, test_accuracy double")
