"""Jobs over the saved-models table: reports, comparison, scoring, evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.operators import evaluation
from pulsekit.operators.models import latest_per_name, model_specs, newest_model_id, score, weight_rows
from pulsekit.plans.survey_reports import labelled_cohort, respondents, risk_factor_report_current, spearman_sql
from pulsekit.operators.records import current_cohort
from pulsekit.session import lookup_join
from pulsekit.sources.tables import read_table
from pulsekit.survey import ALL_FEATURES, INDICATORS, KEY


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "models")


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored weight of every model with slot, feature, intercept, threshold."""
    return weight_rows(models(spark, data_dir)).select(
        "model_id", "model_name", "version", "layout", "slot", "feature", "weight", "intercept", "threshold"
    )


def latest_model_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_per_name(models(spark, data_dir))


def compare_model_weights(
    spark: SparkSession, data_dir: str, model_a: int | None = None, model_b: int | None = None
) -> DataFrame:
    """Feature-by-feature weights of two models; defaults: the two newest all-features models."""
    table = models(spark, data_dir)
    if model_a is None and model_b is None:
        model_b = newest_model_id(table, "all_features", 0)
        model_a = newest_model_id(table, "all_features", 1)
    rows = weight_rows(table).where(F.col("feature").isNotNull())
    a = rows.where(F.col("model_id") == F.lit(model_a)).select("feature", F.col("weight").alias("weight_a"))
    b = rows.where(F.col("model_id") == F.lit(model_b)).select("feature", F.col("weight").alias("weight_b"))
    return a.join(b, "feature", "full_outer").select(
        "feature", "weight_a", "weight_b", (F.col("weight_b") - F.col("weight_a")).alias("diff")
    )


def _default_model(table: DataFrame, model_id: int | None, name: str) -> int:
    chosen = model_id if model_id is not None else newest_model_id(table, name)
    if chosen is None:
        raise ValueError(f"no saved model named {name!r}")
    return chosen


def score_survey_with_model(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Margin, probability and class of every current cohort record under one model."""
    table = models(spark, data_dir)
    spec = model_specs(table, [_default_model(table, model_id, "all_features")])[0]
    rows = current_cohort(respondents(spark, data_dir), [KEY, *INDICATORS])
    return score(rows, spec, [KEY])


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and weighted metrics of every saved model."""
    specs = model_specs(models(spark, data_dir))
    return evaluation.evaluate_models(labelled_cohort(spark, data_dir, INDICATORS), specs)


def classification_metrics_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's weighted metrics with label and prediction trading roles."""
    specs = model_specs(models(spark, data_dir))
    out = evaluation.evaluate_models(labelled_cohort(spark, data_dir, INDICATORS), specs, swapped=True)
    return out.select("model_id", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1")


def model_accuracy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model name's newest version, per collection site."""
    table = models(spark, data_dir)
    newest = [r["model_id"] for r in latest_per_name(table).select("model_id").collect()]
    specs = model_specs(table, newest)
    rows = labelled_cohort(spark, data_dir, ["site_code", *INDICATORS])
    return evaluation.accuracy_by_site(rows, specs)


def factor_rho_and_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each factor's rho beside its weight in the newest all-features model, ranked."""
    table = models(spark, data_dir)
    newest = newest_model_id(table, "all_features")
    weights = (
        weight_rows(table.where(F.col("model_id") == F.lit(newest)))
        .where(F.col("feature").isNotNull())
        .groupBy("feature").agg(F.first("weight").alias("weight"))
    )
    screen = risk_factor_report_current(spark, data_dir).select("feature", "n_pairs", "rho")
    joined = lookup_join(screen, weights, "feature", "left")
    # The screen has one row per factor (20), so this ranking window is tiny.
    order = Window.orderBy(F.abs("rho").desc_nulls_last(), F.col("feature").asc())
    return joined.select("feature", "n_pairs", "rho", "weight", F.row_number().over(order).cast("int").alias("rank"))


def save_and_reload_model(spark: SparkSession, data_dir: str, model_id: int | None = None,
                          path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write one model's parameters as a model folder, load it back and report the reload.

    The folder holds the width, feature names, intercept and threshold as
    metadata and one Parquet row per listed slot.  Loading goes through the
    same reader that accepts ``spark.ml`` and ``spark.mllib`` model folders.
    """
    from pulsekit.session import new_work_dir
    from pulsekit.sources.model_store import load_params, save_params

    table = models(spark, data_dir)
    chosen = _default_model(table, model_id, "all_features")
    row = table.where(F.col("model_id") == F.lit(chosen))
    path = path or new_work_dir(spark, f"model-{chosen}")
    meta = row.select("model_id", "model_name", "num_features", "feature_names", "intercept", "threshold")
    save_params(weight_rows(row).select("slot", "feature", "weight"), meta, path, overwrite)
    p = load_params(spark, path)
    out = [
        (chosen, p["num_features"], s, f, w, p["intercept"], p["threshold"])
        for s, f, w in zip(p["slots"], p["features"], p["weights"])
    ]
    return spark.createDataFrame(
        out, "model_id bigint, num_features int, slot int, feature string, weight double, intercept double, threshold double"
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the model reports and evaluations.

_ALL = "[" + ", ".join(f"'{c}'" for c in ALL_FEATURES) + "]"
_INDICATORS = ", ".join(INDICATORS)

MODEL_WEIGHTS_SQL = f"""WITH m AS (SELECT *, generate_subscripts(weight_slots, 1) AS i FROM models)
SELECT model_id, model_name, version, layout, weight_slots[i] AS slot,
  CASE WHEN feature_names IS NOT NULL THEN feature_names[i]
       WHEN num_features = 21 THEN {_ALL}[weight_slots[i] + 1]
       WHEN num_features = 2 THEN ['Diabetes', 'Stroke'][weight_slots[i] + 1] END AS feature,
  weights[i] AS weight, intercept, threshold
FROM m"""

LATEST_MODEL_PER_NAME_SQL = """SELECT model_name, model_id, version, created_ts, layout, num_features FROM models
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC, created_ts DESC, model_id DESC) = 1"""

NEWEST_ALL_FEATURES_WEIGHT_DIFF_SQL = f"""WITH w AS ({MODEL_WEIGHTS_SQL}),
ranked AS (SELECT model_id, row_number() OVER (ORDER BY version DESC, created_ts DESC, model_id DESC) AS r
           FROM models WHERE model_name = 'all_features'),
a AS (SELECT feature, weight AS weight_a FROM w WHERE feature IS NOT NULL
      AND model_id = (SELECT model_id FROM ranked WHERE r = 2)),
b AS (SELECT feature, weight AS weight_b FROM w WHERE feature IS NOT NULL
      AND model_id = (SELECT model_id FROM ranked WHERE r = 1))
SELECT coalesce(a.feature, b.feature) AS feature, weight_a, weight_b, weight_b - weight_a AS diff
FROM a FULL OUTER JOIN b ON a.feature = b.feature"""

SCORED_COHORT = f"""cur AS (SELECT * FROM respondents
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY record_version DESC) = 1),
coh AS (SELECT * FROM cur WHERE CholCheck = 1),
w AS ({MODEL_WEIGHTS_SQL}),
l AS (SELECT * FROM (SELECT respondent_id, {_INDICATORS} FROM coh) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_INDICATORS}
     ))),
mg AS (SELECT l.respondent_id, w.model_id,
         sum(w.weight * CASE WHEN v > 0 AND NOT isnan(v) THEN v ELSE 0 END) AS s
       FROM l JOIN w ON l.feature = w.feature GROUP BY l.respondent_id, w.model_id),
pairs AS (SELECT c.respondent_id, c.site_code, c.survey_year, c.HeartDiseaseorAttack AS y, m.model_id, m.model_name,
            m.intercept + coalesce(mg.s, 0) AS margin, coalesce(m.threshold, 0.5) AS cut
          FROM coh c CROSS JOIN models m
          LEFT JOIN mg ON mg.respondent_id = c.respondent_id AND mg.model_id = m.model_id),
scored AS (SELECT *, 1 / (1 + exp(-margin)) AS probability,
             CASE WHEN 1 / (1 + exp(-margin)) > cut THEN 1.0 ELSE 0.0 END AS prediction FROM pairs)"""

NEWEST_ALL_FEATURES_SCORES_SQL = f"""WITH {SCORED_COHORT}
SELECT respondent_id, model_id, margin, probability, prediction FROM scored
WHERE model_id = (SELECT model_id FROM models WHERE model_name = 'all_features'
                  ORDER BY version DESC, created_ts DESC, model_id DESC LIMIT 1)"""

_CONFUSION = f"""WITH {SCORED_COHORT}, c AS (
  SELECT model_id, count(*) AS rows,
    count(*) FILTER (WHERE y = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE y = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE y = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE y = 1 AND prediction = 1) AS tp
  FROM scored WHERE y IN (0, 1) GROUP BY model_id),
k AS (SELECT *, tn + fp AS n0, fn + tp AS n1, tn + fn AS p0, fp + tp AS p1, tn + fp + fn + tp AS n FROM c)"""


def _weighted(share0: str, share1: str, prec0: str, prec1: str, rec0: str, rec1: str) -> str:
    def div(a, b):
        return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE ({a}) / ({b}) END"

    p0, p1, r0, r1 = div("tn", prec0), div("tp", prec1), div("tn", rec0), div("tp", rec1)
    f0 = div(f"2 * ({p0}) * ({r0})", f"({p0}) + ({r0})")
    f1 = div(f"2 * ({p1}) * ({r1})", f"({p1}) + ({r1})")
    w0, w1 = div(share0, "n"), div(share1, "n")
    return f"""{div("tn + tp", "n")} AS accuracy,
  ({w0}) * ({p0}) + ({w1}) * ({p1}) AS weighted_precision,
  ({w0}) * ({r0}) + ({w1}) * ({r1}) AS weighted_recall,
  ({w0}) * ({f0}) + ({w1}) * ({f1}) AS weighted_f1"""


MODEL_EVALUATION_SQL = f"""{_CONFUSION}
SELECT model_id, rows, tn, fp, fn, tp, {_weighted("n0", "n1", "p0", "p1", "n0", "n1")} FROM k"""

SWAPPED_MODEL_EVALUATION_SQL = f"""{_CONFUSION}
SELECT model_id, {_weighted("p0", "p1", "n0", "n1", "p0", "p1")} FROM k"""

NEWEST_MODEL_ACCURACY_BY_SITE_SQL = f"""WITH {SCORED_COHORT},
newest AS ({LATEST_MODEL_PER_NAME_SQL})
SELECT model_id, site_code, model_name, count(*) AS rows, count(*) FILTER (WHERE prediction = y) AS correct,
  count(*) FILTER (WHERE prediction = y) / count(*) AS accuracy
FROM scored WHERE y IN (0, 1) AND model_id IN (SELECT model_id FROM newest)
GROUP BY model_id, site_code, model_name"""

NEWEST_ALL_FEATURES_RELOAD_SQL = f"""WITH w AS ({MODEL_WEIGHTS_SQL}),
m AS (SELECT model_id, num_features FROM models WHERE model_name = 'all_features'
      ORDER BY version DESC, created_ts DESC, model_id DESC LIMIT 1)
SELECT w.model_id, m.num_features, w.slot, w.feature, w.weight, w.intercept, w.threshold
FROM w JOIN m USING (model_id)"""

FACTOR_RHO_AND_WEIGHT_SQL = """WITH screen AS ({screen}),
w AS ({weights}),
newest AS (SELECT model_id FROM models WHERE model_name = 'all_features'
           ORDER BY version DESC, created_ts DESC, model_id DESC LIMIT 1),
fw AS (SELECT feature, any_value(weight) AS weight FROM w WHERE model_id = (SELECT model_id FROM newest)
       AND feature IS NOT NULL GROUP BY feature)
SELECT screen.feature, screen.n_pairs, screen.rho, fw.weight,
  CAST(row_number() OVER (ORDER BY abs(screen.rho) DESC NULLS LAST, screen.feature) AS INTEGER) AS rank
FROM screen LEFT JOIN fw USING (feature)""".format(screen=spearman_sql(None), weights=MODEL_WEIGHTS_SQL)


def model_accuracy_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of each model name's newest version per survey year.

    Shows when a model goes stale: one aggregation over the labelled cohort
    scores every newest model at once; a null survey year is its own group.
    """
    from pulsekit.operators.metrics import metric_columns
    table = models(spark, data_dir)
    newest = [r["model_id"] for r in latest_per_name(table).select("model_id").collect()]
    specs = model_specs(table, newest)
    rows = labelled_cohort(spark, data_dir, ["survey_year", *INDICATORS])
    counts = evaluation.confusion_by_model(rows, specs, by=["survey_year"])
    m = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return counts.select("model_id", "survey_year", "model_name", "rows", m["accuracy"].alias("accuracy"),
                         m["weighted_f1"].alias("weighted_f1"))


NEWEST_MODEL_QUALITY_BY_YEAR_SQL = f"""WITH {SCORED_COHORT},
newest AS ({LATEST_MODEL_PER_NAME_SQL}),
c AS (SELECT model_id, survey_year, model_name, count(*) AS rows,
        count(*) FILTER (WHERE y = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE y = 0 AND prediction = 1) AS fp,
        count(*) FILTER (WHERE y = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE y = 1 AND prediction = 1) AS tp
      FROM scored WHERE y IN (0, 1) AND model_id IN (SELECT model_id FROM newest)
      GROUP BY model_id, survey_year, model_name),
k AS (SELECT *, tn + fp AS n0, fn + tp AS n1, tn + fn AS p0, fp + tp AS p1, tn + fp + fn + tp AS n FROM c)
SELECT model_id, survey_year, model_name, rows, accuracy, weighted_f1 FROM (
  SELECT model_id, survey_year, model_name, rows, {_weighted("n0", "n1", "p0", "p1", "n0", "n1")} FROM k)"""
