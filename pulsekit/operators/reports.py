"""Survey data-quality and prevalence reports.

Each report is one or two aggregations over the current records (or the
delivered rows), keyed by small dimensions such as site, year or indicator.
Partial aggregation runs before every shuffle, so a site holding a large share
of rows is summed map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly, is_binary_label, is_present, label_status
from pulsekit.operators.records import VERSION, dedupe_exact
from pulsekit.session import lookup_join
from pulsekit.survey import COHORT_FLAG, FACTORS, INDICATORS, KEY, LABEL


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def label_validation(current: DataFrame) -> DataFrame:
    """Per site: records by outcome-label status, and invalid labels in the cohort."""
    status = label_status(LABEL)
    in_cohort = exactly(COHORT_FLAG, 1.0)
    return current.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(status == "0").alias("label_0"),
        _count_if(status == "1").alias("label_1"),
        _count_if(status == "missing").alias("label_missing"),
        _count_if(status == "invalid").alias("label_invalid"),
        _count_if(in_cohort & status.isin("missing", "invalid")).alias("cohort_invalid"),
    )


def domain_validation(current: DataFrame, codebook: DataFrame) -> DataFrame:
    """Check every indicator against the codebook's range and missing-answer codes.

    Each value falls in exactly one count, tested in order: null, NaN, missing
    code, out of range, not whole, valid.  The 22-row codebook is broadcast.
    """
    columns = [c for c in INDICATORS if c in current.columns]
    long = current.select(*columns).unpivot([], columns, "column_name", "value")
    book = codebook.select("column_name", "min_value", "max_value", "missing_codes")
    v = F.col("value")
    kind = (
        F.when(v.isNull(), "null")
        .when(F.isnan(v), "nan")
        .when(F.coalesce(F.array_contains("missing_codes", v), F.lit(False)), "missing_code")
        .when((v < F.col("min_value")) | (v > F.col("max_value")), "out_of_range")
        .when(v != F.floor(v), "not_whole")
        .otherwise("valid")
    )
    counts = (
        lookup_join(long, book, "column_name")
        .select("column_name", kind.alias("kind"))
        .groupBy("column_name")
        .agg(*[_count_if(F.col("kind") == k).alias(f"n_{k}")
               for k in ("null", "nan", "missing_code", "out_of_range", "not_whole", "valid")])
    )
    names = ["n_null", "n_nan", "n_missing_code", "n_out_of_range", "n_not_whole", "n_valid"]
    return codebook.select("column_name", "factor_group").join(counts, "column_name", "left").select(
        "column_name", "factor_group", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names]
    )


def late_rows(respondents: DataFrame, late_after_days: float = 30.0) -> DataFrame:
    """Per site and survey year: first deliveries loaded long after the interview.

    Copies count once.  ``lag`` is ``loaded_ts - interview_ts``; a record is
    late when the lag exceeds ``late_after_days``.
    """
    first = dedupe_exact(
        respondents.select(KEY, VERSION, "site_code", "survey_year", "interview_ts", "loaded_ts")
        .where((F.col(VERSION) == 1) & F.col("interview_ts").isNotNull())
    )
    lag = (F.unix_micros("loaded_ts") - F.unix_micros("interview_ts")).cast("double") / 1e6
    return first.select("site_code", "survey_year", lag.alias("lag")).groupBy("site_code", "survey_year").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(F.col("lag") > late_after_days * 86400.0).alias("late_records"),
        (F.max("lag") / 86400.0).alias("max_lag_days"),
    )


def duplicate_ids(respondents: DataFrame) -> DataFrame:
    """Respondents delivered more than once: copies, corrections, load time range.

    Counted in two levels -- per (respondent, version), then per respondent --
    so distinct versions need no per-key set and a hot respondent is combined
    map-side.
    """
    per_version = respondents.groupBy(KEY, VERSION).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("loaded_ts").alias("lo"),
        F.max("loaded_ts").alias("hi"),
    )
    out = per_version.groupBy(KEY).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.max(VERSION).alias("max_version"),
        F.min("lo").alias("first_loaded_ts"),
        F.max("hi").alias("last_loaded_ts"),
    ).where(F.col("rows") > 1)
    return out.select(
        KEY, "rows", "versions", (F.col("rows") - F.col("versions")).alias("copies"),
        "max_version", "first_loaded_ts", "last_loaded_ts",
    )


def site_summary(sites: DataFrame, current: DataFrame) -> DataFrame:
    """Per site row: current records, cohort size and the cohort's prevalence."""
    in_cohort = exactly(COHORT_FLAG, 1.0)
    per_site = current.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(in_cohort).alias("cohort_records"),
        _count_if(in_cohort & exactly(LABEL, 1.0)).alias("cohort_positive"),
        _count_if(in_cohort & is_binary_label(LABEL)).alias("cohort_labelled"),
    )
    joined = sites.select("site_code", "site_name", "region", "active").join(per_site, "site_code", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "site_code", "site_name", "region", "active",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("cohort_records", zero).alias("cohort_records"),
        F.coalesce("cohort_positive", zero).alias("cohort_positive"),
        F.when(F.col("cohort_labelled") > 0, F.col("cohort_positive") / F.col("cohort_labelled")).alias("prevalence"),
    )


def value_counts(current: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Frequency of every value of every indicator; null and NaN are values too.

    Grouping normalises floating keys, so -0.0 and 0.0 count as one value and
    every NaN as one.
    """
    columns = columns or [c for c in INDICATORS if c in current.columns]
    long = current.select(*columns).unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def prevalence_by_level(cohort_rows: DataFrame, factors: list[str] | None = None) -> DataFrame:
    """Heart-disease prevalence at each observed value of each factor (labelled cohort)."""
    factors = factors or FACTORS
    labelled = cohort_rows.where(is_binary_label(LABEL))
    long = labelled.select(F.col(LABEL).alias("y"), *factors).unpivot(["y"], factors, "feature", "value")
    return long.where(is_present("value")).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("respondents"),
        _count_if(F.col("y") == 1.0).alias("positives"),
    ).withColumn("prevalence", F.col("positives") / F.col("respondents"))


def prevalence_by_site_year(current: DataFrame) -> DataFrame:
    """Cohort size and prevalence per (site, survey year); null year is a group."""
    in_cohort = exactly(COHORT_FLAG, 1.0)
    labelled = in_cohort & is_binary_label(LABEL)
    return current.groupBy("site_code", "survey_year").agg(
        F.count(F.lit(1)).alias("records"),
        _count_if(in_cohort).alias("cohort_records"),
        _count_if(labelled).alias("labelled"),
        _count_if(in_cohort & exactly(LABEL, 1.0)).alias("positives"),
    ).withColumn(
        "prevalence", F.when(F.col("labelled") > 0, F.col("positives") / F.col("labelled"))
    )


def bmi_quantiles_by_site(current: DataFrame, codebook: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid BMI per site.

    A value is valid when present, not one of the codebook's BMI missing codes
    and inside its range.  ``percentile_approx`` merges per-partition sketches,
    so its rank error is at most ``n / accuracy`` and no site is gathered whole.
    """
    rule = codebook.where(F.col("column_name") == "BMI").select("min_value", "max_value", "missing_codes").first()
    v = F.col("BMI")
    valid = is_present(v)
    if rule is not None:
        codes = [float(c) for c in (rule["missing_codes"] or [])]
        if codes:
            valid = valid & ~v.isin(*codes)
        valid = valid & (v >= F.lit(rule["min_value"])) & (v <= F.lit(rule["max_value"]))
    values = current.select("site_code", "BMI").where(valid)
    q = F.percentile_approx("BMI", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("site_code").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "site_code", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def distinct_respondents_by_site(respondents: DataFrame, events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct respondents per site across survey rows and intake events."""
    both = respondents.select("site_code", KEY).unionByName(events.select("site_code", KEY))
    return both.groupBy("site_code").agg(
        F.approx_count_distinct(KEY, rsd).cast("long").alias("approx_respondents")
    )


# Copies of an event in the order that decides which one stands for it.
COPY_ORDER = ["arrival_ts", "event_ts", "site_code", "op"]


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: the copy that arrived first, with the number of copies.

    An event counts once, at its earliest arrival, so every field comes from
    that copy: ``min(struct(arrival_ts, ...))`` picks it in one aggregation
    with map-side combining, whatever the copies hold.  All columns of
    ``events`` are kept; select those a job needs before calling this.
    """
    fields = COPY_ORDER + [c for c in events.columns if c not in (*COPY_ORDER, "event_id")]
    return events.groupBy("event_id").agg(
        F.min(F.struct(*fields)).alias("c"), F.count(F.lit(1)).alias("copies")
    ).select("event_id", *[F.col(f"c.{f}").alias(f) for f in fields], "copies")


def intake_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of delivery delay per site."""
    firsts = first_arrivals(events.select("event_id", *COPY_ORDER))
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")).cast("double") / 1e6
    q = F.percentile_approx("lag", [0.5, 0.95], accuracy)
    return firsts.select("site_code", lag.alias("lag")).groupBy("site_code").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("site_code", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
