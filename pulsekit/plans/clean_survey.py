"""Jobs over the cleaned survey: current records without impossible or missing-code answers.

Tables come out whole or not at all; reports return small frames.  Reports that
fit a model keep its input while they pass over it several times.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly
from pulsekit.operators import cleaning
from pulsekit.operators.boosting import fit_boosted_trees
from pulsekit.operators.calibration import best_cuts, corrections
from pulsekit.operators.filling import filled
from pulsekit.operators.history import record_history
from pulsekit.operators.logistic import LogisticFit, chance, fit_maximum_likelihood
from pulsekit.operators.models import model_specs
from pulsekit.operators.records import cohort
from pulsekit.operators.split import split_30_70
from pulsekit.plans.survey_reports import SURVEY_COLUMNS, current, judged_intake, labelled_cohort, respondents
from pulsekit.session import new_work_dir, persisted, staged_folder, written
from pulsekit.sources.tables import read_table
from pulsekit.survey import ALL_FEATURES, COHORT_FLAG, FACTORS, INDICATORS, KEY, LABEL


def survey_rules(spark: SparkSession, data_dir: str) -> dict[str, cleaning.Rule]:
    return cleaning.cleaning_rules(read_table(spark, data_dir, "codebook"))


def cleaned_current(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current records, cleaned, with only these columns read."""
    return cleaning.cleaned(current(spark, data_dir, columns), survey_rules(spark, data_dir))


def _published(df: DataFrame, out_path: str | None, overwrite: bool, name: str) -> DataFrame:
    """The rows, written to ``out_path`` (a new work folder by default) and read back."""
    out_path = out_path or new_work_dir(df.sparkSession, name)
    with staged_folder(df.sparkSession, out_path, overwrite) as stage:
        df.write.parquet(stage)
    return df.sparkSession.read.parquet(out_path)


def clean_survey_table(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """The analysis-ready survey table: every current record, with ``cleared`` naming the answers removed."""
    rows = cleaning.cleaned_with_changes(current(spark, data_dir, SURVEY_COLUMNS), survey_rules(spark, data_dir))
    return _published(rows, out_path, overwrite, "clean-survey")


def respondent_history(spark: SparkSession, data_dir: str, out_path: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Every record with the period in which it was current: the survey as it stood at any moment."""
    return _published(record_history(respondents(spark, data_dir)), out_path, overwrite, "respondent-history")


def release_anonymous_survey(spark: SparkSession, data_dir: str, k: int = 10, out_path: str | None = None,
                             overwrite: bool = False) -> DataFrame:
    """The cleaned survey for outside use: at least ``k`` records share any published mix of traits.

    The records are read once to count their traits and once to publish them, so they
    are resolved and cleaned first.
    """
    columns = [c for c in SURVEY_COLUMNS if c != KEY]
    records = written(cleaned_current(spark, data_dir, columns), "clean-records")
    return _published(cleaning.anonymised(records, k), out_path, overwrite, "anonymous-survey")


def standardised_prevalence_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's heart-disease prevalence as if all sites had the same mix of ages and sexes.

    Records are counted per site, age and sex; all further steps work on those counts.
    """
    rows = cohort(cleaned_current(spark, data_dir, [KEY, "site_code", LABEL, COHORT_FLAG, "Age", "Sex"]))
    counts = written(rows.dropna(subset=[LABEL, "Age", "Sex"]).groupBy("site_code", "Age", "Sex").agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("pos")), "strata")
    total = counts.agg(F.sum("n")).first()[0] or 1
    share = F.sum("n").over(Window.partitionBy("Age", "Sex")) / F.lit(total)
    covered = F.sum("share")
    return counts.withColumn("share", share).groupBy("site_code").agg(
        F.sum("n").alias("respondents"), (F.sum("pos") / F.sum("n")).alias("crude_prevalence"),
        (F.sum(F.col("share") * F.col("pos") / F.col("n")) / covered).alias("adjusted_prevalence"),
        F.least(covered, F.lit(1.0)).alias("covered_share"),
    )


def risk_factor_combinations(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sets of yes/no risk factors that at least ``min_share`` of the cohort have together, with their prevalence.

    Records become bit patterns and are counted per pattern.  Clearing bits, a few
    at a time, then adds each pattern's count to all sets it contains; there are
    never more rows than patterns that the factors can form.
    """
    rules = survey_rules(spark, data_dir)
    factors = sorted(c for c, rule in rules.items() if rule.kind == "binary")
    columns = [KEY, *dict.fromkeys([LABEL, COHORT_FLAG, *factors])]
    rows = cohort(cleaning.cleaned(current(spark, data_dir, columns), rules)).where(F.col(LABEL).isNotNull())
    bits = sum((F.when(exactly(c, 1.0), 1 << i).otherwise(0) for i, c in enumerate(factors)), F.lit(0))

    def counted(df, pos):
        return df.groupBy("held").agg(F.sum("n").alias("n"), F.sum(pos).alias("pos"))

    sets = written(counted(rows.select(bits.alias("held"), F.lit(1).alias("n"), LABEL), LABEL), "factor-patterns")
    total, positives = sets.agg(F.sum("n"), F.sum("pos")).first()
    for low in range(0, len(factors), 4):
        block = sum(1 << i for i in range(low, min(low + 4, len(factors))))
        parts = F.array(*[F.lit(i << low) for i in range(16) if i << low <= block])
        held = F.col("held")
        inside = F.filter(parts, lambda part: part.bitwiseAND(held) == part)
        smaller = F.transform(inside, lambda part: held.bitwiseAND(F.lit(~block)).bitwiseOR(part))
        sets = counted(sets.select(F.explode(smaller).alias("held"), "n", "pos"), "pos")
    prevalence = F.col("pos") / F.col("n")
    return sets.where((F.col("held") != 0) & (F.col("n") / F.lit(total or 1) >= min_share)).select(
        cleaning.names_where({c: F.col("held").bitwiseAND(F.lit(1 << i)) != 0 for i, c in enumerate(factors)}).alias("factors"),
        F.col("n").alias("respondents"), F.col("pos").cast("long").alias("positives"), prevalence.alias("prevalence"),
        (prevalence / F.lit(positives / total) if positives else F.lit(None).cast("double")).alias("lift"),
    )


def intake_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each site's intake submissions have moved from its survey records, per indicator.

    ``distance`` is the greatest gap between the two sides' cumulative shares of
    answers.  Both sides are counted per site, indicator and value before they meet.
    """
    rules = survey_rules(spark, data_dir)
    upserts = judged_intake(spark, data_dir).where("reason IS NULL AND op_norm = 'upsert'").select("site_code", *INDICATORS)

    def value_counts(records, side):
        long = cleaning.cleaned(records, rules).unpivot(["site_code"], INDICATORS, "column_name", "value")
        return long.groupBy("site_code", "column_name", "value").agg(F.count(F.lit(1)).alias(side))

    survey = value_counts(current(spark, data_dir, [KEY, "site_code", *INDICATORS]).drop(KEY), "survey")
    both = survey.unionByName(value_counts(upserts, "intake"), allowMissingColumns=True).groupBy(
        "site_code", "column_name", "value").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("survey", "intake")])
    known = F.col("value").isNotNull()
    of = Window.partitionBy("site_code", "column_name")
    # Nulls come first and count nothing, so running sums cover known answers only.
    upto = of.orderBy(F.col("value").asc_nulls_first())

    def part(side):
        n = F.when(known, F.col(side)).otherwise(0)
        return F.try_divide(F.sum(n).over(upto), F.sum(n).over(of))

    gaps = both.withColumn("gap", F.abs(part("survey") - part("intake")))
    sums = gaps.groupBy("site_code", "column_name").agg(
        *[F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"n_{c}") for c in ("survey", "intake")],
        F.sum("survey").alias("all_survey"), F.sum("intake").alias("all_intake"), F.max("gap").alias("distance"))
    missing = {c: F.try_divide(F.col(f"all_{c}") - F.col(f"n_{c}"), F.col(f"all_{c}")) for c in ("survey", "intake")}
    return sums.where("all_intake > 0").select(
        "site_code", "column_name", "n_survey", "n_intake", missing["survey"].alias("missing_survey"),
        missing["intake"].alias("missing_intake"), "distance")


def choose_model_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved model, how well it ranks the labelled cohort and the probability cut of greatest F1."""
    specs = model_specs(read_table(spark, data_dir, "models"))
    return best_cuts(labelled_cohort(spark, data_dir, ALL_FEATURES), specs)


def recalibrate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved model, the intercept and slope that bring its probabilities to the rates observed."""
    specs = model_specs(read_table(spark, data_dir, "models"))
    with persisted(labelled_cohort(spark, data_dir, ALL_FEATURES)) as rows:
        found = corrections(rows, specs)
    return spark.createDataFrame(
        found, "model_id long, rows long, observed double, predicted double, intercept double, slope double")


def complete_cohort(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Cleaned cohort records whose label and 20 factors are all known, with columns to ``keep`` in front."""
    rules, keep = survey_rules(spark, data_dir), keep or []
    rows = cohort(current(spark, data_dir, [KEY, *INDICATORS]))
    # Accepted answers are clean as they stand, so each is judged once and none is rewritten.
    accepted = [rules[c].accepts(F.col(c)) for c in (COHORT_FLAG, LABEL, *FACTORS) if c in rules]
    rows = rows.where(F.forall(F.array(F.lit(True), *accepted), lambda ok: ok))
    unruled = [c for c in (LABEL, *FACTORS) if c not in rules]
    return rows.dropna(subset=[*keep, *unruled]).select(*keep, LABEL, *FACTORS)


def adjusted_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of each risk factor with the others held fixed, with its 95% confidence interval."""
    with persisted(complete_cohort(spark, data_dir)) as rows:
        n, fit = rows.count(), fit_maximum_likelihood(rows, LABEL, FACTORS)
    weights = [(c, n, fit and fit.weights.get(c), fit and fit.std_errors.get(c)) for c in FACTORS]
    w, error = F.col("weight"), F.col("std_error")
    return spark.createDataFrame(weights, "feature string, rows long, weight double, std_error double").select(
        "feature", "rows", F.exp(w).alias("odds_ratio"), "std_error",
        F.exp(w - 1.96 * error).alias("ci_low"), F.exp(w + 1.96 * error).alias("ci_high"))


def avoidable_disease_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of heart disease that would go if everyone gave the healthier answer, per factor and for all at once."""
    rules = survey_rules(spark, data_dir)
    chosen = [c for c in FACTORS if c in rules and rules[c].kind == "binary" and rules[c].group != "demographics"]
    with persisted(complete_cohort(spark, data_dir)) as rows:
        fit = fit_maximum_likelihood(rows, LABEL, FACTORS)
        if fit:
            found = _avoided(rows, fit, [c for c in chosen if c in fit.weights])
        else:
            ends = rows.agg(*[F.min(c) != F.max(c) for c in chosen]).first()
            found = [(c, None, None, None) for c, varies in [*zip(chosen, ends), ("all", True)] if varies]
    return spark.createDataFrame(found, "feature string, better_answer double, exposed long, avoided_share double")


def _avoided(rows: DataFrame, fit: LogisticFit, factors: list[str]) -> list[tuple]:
    better = {c: 0.0 if fit.weights[c] > 0 else 1.0 for c in factors}
    gain = {c: F.lit(fit.weights[c]) * (F.lit(better[c]) - F.col(c)) for c in factors}
    worse = {c: F.col(c) != better[c] for c in factors}
    gain["all"] = sum(gain.values(), F.lit(0.0))
    worse["all"] = F.exists(F.array(F.lit(False), *worse.values()), lambda w: w)
    # The margin is worked out once per record, not once per factor.
    margin = F.col("margin")
    sums = rows.withColumn("margin", fit.margin()).agg(F.sum(chance(margin)), *[
        s for c in gain for s in (F.sum(worse[c].cast("long")), F.sum(chance(margin + gain[c])))]).first()
    return [(c, better.get(c), sums[1 + 2 * i], 1 - sums[2 + 2 * i] / sums[0]) for i, c in enumerate(gain)]


def build_risk_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Whole points per answer, to be added up by hand; one point is worth one age band.

    Writes the points to ``out_dir/points`` and, to ``out_dir/risk``, how many respondents
    reach each total, how many of them are patients and what the model expects.
    """
    out_dir = out_dir or new_work_dir(spark, "risk-scorecard")
    rules = survey_rules(spark, data_dir)
    with staged_folder(spark, out_dir, overwrite) as stage, persisted(complete_cohort(spark, data_dir)) as rows:
        fit = fit_maximum_likelihood(rows, LABEL, FACTORS)
        points = {c: _points(c, fit, rules) for c in FACTORS}
        answers = F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"), points[c].alias("points")) for c in FACTORS]))
        rows.select(answers.alias("a")).groupBy("a.feature", "a.value", "a.points").agg(
            F.count(F.lit(1)).alias("respondents")
        ).select("feature", "value", "respondents", "points").write.parquet(f"{stage}/points")
        total = sum((F.coalesce(p, F.lit(0)) for p in points.values()), F.lit(0))
        risk = chance(fit.margin()) if fit else F.lit(None).cast("double")
        rows.groupBy(total.alias("total")).agg(
            F.count(F.lit(1)).alias("respondents"), F.sum(LABEL).cast("long").alias("positives"),
            F.avg(risk).alias("expected_risk")).write.parquet(f"{stage}/risk")
    return spark.read.parquet(f"{out_dir}/points")


def _points(factor: str, fit: LogisticFit | None, rules: dict[str, cleaning.Rule]) -> Column:
    """Points of a factor's answer above its harmless end; null without weight or codebook rule."""
    if not fit or not fit.weights.get("Age") or factor not in fit.weights or factor not in rules:
        return F.lit(None).cast("int")
    weight = fit.weights[factor]
    base = rules[factor].least if weight >= 0 else rules[factor].greatest
    return F.round(F.lit(weight / abs(fit.weights["Age"])) * (F.col(factor) - base)).cast("int")


def compare_with_boosted_trees(spark: SparkSession, data_dir: str, trees: int = 40, depth: int = 3) -> DataFrame:
    """A logistic model and boosted trees, fitted to the same 70% of respondents and judged on the other 30%."""
    rows = written(split_30_70(complete_cohort(spark, data_dir, [KEY]), [KEY], 2).drop(KEY), "learner-rows")
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    sizes = (train.count(), test.count())
    fit = fit_maximum_likelihood(train, LABEL, FACTORS)
    logistic = _judged(test.withColumn("p", chance(fit.margin()))) if fit else (None, None)
    boosted = (None, None)
    if train.select(LABEL).distinct().count() == 2:
        boosted = _judged(fit_boosted_trees(train, LABEL, FACTORS, trees, depth).scored(test))
    return spark.createDataFrame(
        [("logistic", *sizes, *logistic), ("boosted_trees", *sizes, *boosted)],
        "learner string, train_rows long, test_rows long, test_auc double, test_log_loss double")


def _judged(scored: DataFrame) -> tuple[float | None, float | None]:
    """AUC (null with one label only) and mean log loss of the probabilities ``p``."""
    right = F.when(F.col(LABEL) == 1, F.col("p")).otherwise(1 - F.col("p"))
    labels, loss = scored.agg(F.count_distinct(LABEL), F.avg(-F.log(F.greatest(right, F.lit(1e-300))))).first()
    # Without bins every distinct probability counts, and equal ones count half.
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol=LABEL, numBins=0)
    return (auc.evaluate(scored) if labels == 2 else None), loss


def fill_missing_answers(spark: SparkSession, data_dir: str, out_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """The cleaned survey with gaps in the 20 risk factors estimated from each respondent's other answers."""
    with persisted(cleaned_current(spark, data_dir, SURVEY_COLUMNS)) as rows:
        return _published(filled(rows, FACTORS, survey_rules(spark, data_dir)), out_path, overwrite, "filled-survey")
