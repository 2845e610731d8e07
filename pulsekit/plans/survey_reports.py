"""Jobs over the delivered survey records table (``respondents``).

Every job reads only the columns it needs, resolves current records where the
question is about respondents rather than deliveries, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import is_binary_label
from pulsekit.operators import correlation, reports
from pulsekit.operators.merge import deciding, event_candidates, merge_events
from pulsekit.operators.records import VERSION, current_cohort, current_records, dedupe_exact, latest_by, merge_current
from pulsekit.operators.reports import first_arrivals
from pulsekit.plans.intake_sql import MERGED_SURVEY_SQL
from pulsekit.session import lookup_join, new_work_dir, persisted, staged_folder
from pulsekit.sources.intake import judge_events
from pulsekit.sources.keyed_table import KeyedTable
from pulsekit.sources.tables import read_table
from pulsekit.survey import COHORT_FLAG, FACTORS, INDICATORS, KEY, LABEL

SURVEY_COLUMNS = [KEY, "site_code", "survey_year", *INDICATORS]


def respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "respondents")


def current(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current records projected to ``columns`` (the scan reads only those)."""
    cols = [KEY, VERSION] + [c for c in columns if c not in (KEY, VERSION)]
    return current_records(respondents(spark, data_dir).select(*cols)).select(*columns)


def dedupe_exact_rows(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      overwrite: bool = False) -> DataFrame:
    """Delivered records without re-delivered copies, written and read back."""
    out_path = out_path or new_work_dir(spark, "dedupe_exact_rows")
    write_deduped(spark, data_dir, out_path, overwrite)
    return spark.read.parquet(out_path)


def write_deduped(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Write the de-duplicated records table."""
    with staged_folder(spark, out_path, overwrite) as stage:
        dedupe_exact(respondents(spark, data_dir)).write.parquet(stage)


def latest_respondent_version(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the delivered records into the current-records table and return it, every column unchanged.

    New respondents come in and higher versions replace lower ones, never the
    other way round.  The table is a new one unless ``table_dir`` names one.
    """
    table = KeyedTable(spark, table_dir or new_work_dir(spark, "current-records"), KEY, current_records)
    deliveries = respondents(spark, data_dir)
    table.update(deliveries, table.next_step())
    return table.read().select(deliveries.columns)


def cohort_extract(spark: SparkSession, data_dir: str, out_path: str | None = None,
                   overwrite: bool = False) -> DataFrame:
    """The current cholesterol-checked cohort with survey columns only, written and read back."""
    out_path = out_path or new_work_dir(spark, "cohort_extract")
    write_cohort(spark, data_dir, out_path, overwrite)
    return spark.read.parquet(out_path)


def write_cohort(spark: SparkSession, data_dir: str, out_path: str, overwrite: bool = False) -> None:
    """Write the cohort table; an existing table is replaced only on request."""
    with staged_folder(spark, out_path, overwrite) as stage:
        current_cohort(respondents(spark, data_dir), SURVEY_COLUMNS).write.parquet(stage)


def label_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.label_validation(current(spark, data_dir, [KEY, "site_code", LABEL, COHORT_FLAG]))


def domain_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, [KEY, *INDICATORS])
    return reports.domain_validation(cur, read_table(spark, data_dir, "codebook"))


def late_row_report(spark: SparkSession, data_dir: str, late_after_days: float = 30.0) -> DataFrame:
    return reports.late_rows(respondents(spark, data_dir), late_after_days)


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_ids(respondents(spark, data_dir).select(KEY, VERSION, "loaded_ts"))


def site_intake_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, [KEY, "site_code", LABEL, COHORT_FLAG])
    return reports.site_summary(read_table(spark, data_dir, "sites"), cur)


def factor_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.value_counts(current(spark, data_dir, [KEY, *INDICATORS]).drop(KEY))


def prevalence_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_cohort(respondents(spark, data_dir), [KEY, LABEL, *FACTORS])
    return reports.prevalence_by_level(rows)


def prevalence_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, [KEY, "site_code", "survey_year", LABEL, COHORT_FLAG])
    return reports.prevalence_by_site_year(cur)


def _factor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook").select(
        F.col("column_name").alias("feature"), "factor_group"
    )


def screen_with_groups(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """The 20-factor screen of ``rows`` with each factor's codebook group."""
    screen = correlation.spearman_screen(rows, LABEL, FACTORS)
    return lookup_join(screen, _factor_groups(spark, data_dir), "feature", "left").select(
        "factor_group", "feature", "n_pairs", "rho"
    )


def risk_factor_report_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman screen of the 20 factors over the current cohort."""
    rows = current_cohort(respondents(spark, data_dir), [KEY, LABEL, *FACTORS])
    return screen_with_groups(spark, data_dir, rows)


def spearman_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_cohort(respondents(spark, data_dir), [KEY, "site_code", LABEL, *FACTORS])
    return correlation.spearman_screen(rows, LABEL, FACTORS, by=["site_code"])


def spearman_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = current_cohort(respondents(spark, data_dir), [KEY, "survey_year", LABEL, *FACTORS])
    return correlation.spearman_screen(rows, LABEL, FACTORS, by=["survey_year"])


def factor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [c for c in INDICATORS if c != COHORT_FLAG]
    rows = current_cohort(respondents(spark, data_dir), [KEY, *columns])
    return correlation.correlation_matrix(rows, columns)


def approx_bmi_quantiles_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current(spark, data_dir, [KEY, "site_code", "BMI"])
    return reports.bmi_quantiles_by_site(cur, read_table(spark, data_dir, "codebook"))


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_respondents_by_site(
        respondents(spark, data_dir), read_table(spark, data_dir, "intake_events")
    )


def approx_intake_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.intake_lag_quantiles(read_table(spark, data_dir, "intake_events"))


def labelled_cohort(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current cohort records whose label is exactly 0 or 1."""
    rows = current_cohort(respondents(spark, data_dir), [KEY, LABEL, *[c for c in columns if c not in (KEY, LABEL)]])
    return rows.where(is_binary_label(LABEL))


def merge_intake_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       overwrite: bool = False) -> DataFrame:
    """Apply every valid intake event, write the merged survey and the quarantine, and return the survey."""
    return write_merged_survey(spark, data_dir, out_dir or new_work_dir(spark, "merge_intake_batch"), overwrite)


def judged_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intake event once, with its reason to be rejected (if any) and its typed values."""
    return judge_events(first_arrivals(read_table(spark, data_dir, "intake_events")))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each states what a job above returns, so tests can check the Spark plan
# against an independent engine.

_CURRENT = """cur AS (
  SELECT * FROM respondents
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY record_version DESC) = 1)"""

_FACTOR_LIST = ", ".join(FACTORS)
_INDICATOR_LIST = ", ".join(INDICATORS)
_LABEL_AND_FACTORS = ", ".join([c for c in INDICATORS if c != COHORT_FLAG])

DEDUPED_RECORDS_SQL = "SELECT DISTINCT ON (respondent_id, record_version) * FROM respondents"

CURRENT_RECORDS_SQL = f"WITH {_CURRENT} SELECT * FROM cur"

COHORT_SQL = f"""WITH {_CURRENT}
SELECT respondent_id, site_code, survey_year, {_INDICATOR_LIST} FROM cur WHERE CholCheck = 1"""

LABEL_STATUS_BY_SITE_SQL = f"""WITH {_CURRENT}, s AS (
  SELECT site_code, CholCheck,
    CASE WHEN HeartDiseaseorAttack IS NULL OR isnan(HeartDiseaseorAttack) THEN 'missing'
         WHEN HeartDiseaseorAttack = 0 THEN '0' WHEN HeartDiseaseorAttack = 1 THEN '1'
         ELSE 'invalid' END AS st FROM cur)
SELECT site_code, count(*) AS records,
  count(*) FILTER (WHERE st = '0') AS label_0, count(*) FILTER (WHERE st = '1') AS label_1,
  count(*) FILTER (WHERE st = 'missing') AS label_missing, count(*) FILTER (WHERE st = 'invalid') AS label_invalid,
  count(*) FILTER (WHERE CholCheck = 1 AND st IN ('missing', 'invalid')) AS cohort_invalid
FROM s GROUP BY site_code"""

DOMAIN_CHECK_SQL = f"""WITH {_CURRENT},
long AS (SELECT * FROM (SELECT respondent_id, {_INDICATOR_LIST} FROM cur) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_INDICATOR_LIST}
        ))),
k AS (SELECT l.column_name,
  CASE WHEN value IS NULL THEN 'null' WHEN isnan(value) THEN 'nan'
       WHEN list_contains(missing_codes, value) THEN 'missing_code'
       WHEN value < min_value OR value > max_value THEN 'out_of_range'
       WHEN value <> floor(value) THEN 'not_whole' ELSE 'valid' END AS verdict
  FROM long l JOIN codebook c USING (column_name))
SELECT c.column_name, c.factor_group,
  count(verdict) FILTER (WHERE verdict = 'null') AS n_null, count(verdict) FILTER (WHERE verdict = 'nan') AS n_nan,
  count(verdict) FILTER (WHERE verdict = 'missing_code') AS n_missing_code,
  count(verdict) FILTER (WHERE verdict = 'out_of_range') AS n_out_of_range,
  count(verdict) FILTER (WHERE verdict = 'not_whole') AS n_not_whole,
  count(verdict) FILTER (WHERE verdict = 'valid') AS n_valid
FROM codebook c LEFT JOIN k USING (column_name) GROUP BY c.column_name, c.factor_group"""

LATE_FIRST_DELIVERIES_SQL = """WITH d AS (
  SELECT DISTINCT ON (respondent_id, record_version) * FROM respondents
  WHERE record_version = 1 AND interview_ts IS NOT NULL),
l AS (SELECT site_code, survey_year, (epoch_us(loaded_ts) - epoch_us(interview_ts)) / 1e6 AS lag FROM d)
SELECT site_code, survey_year, count(*) AS records, count(*) FILTER (WHERE lag > 30 * 86400.0) AS late_records,
  max(lag) / 86400.0 AS max_lag_days FROM l GROUP BY site_code, survey_year"""

DUPLICATE_IDS_SQL = """SELECT respondent_id, count(*) AS rows, count(DISTINCT record_version) AS versions,
  count(*) - count(DISTINCT record_version) AS copies, max(record_version) AS max_version,
  min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
FROM respondents GROUP BY respondent_id HAVING count(*) > 1"""

SITE_SUMMARY_SQL = f"""WITH {_CURRENT}, a AS (
  SELECT site_code, count(*) AS records, count(*) FILTER (WHERE CholCheck = 1) AS cohort_records,
    count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack = 1) AS cohort_positive,
    count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1)) AS labelled
  FROM cur GROUP BY site_code)
SELECT s.site_code, s.site_name, s.region, s.active, coalesce(a.records, 0) AS records,
  coalesce(a.cohort_records, 0) AS cohort_records, coalesce(a.cohort_positive, 0) AS cohort_positive,
  CASE WHEN a.labelled > 0 THEN a.cohort_positive / a.labelled END AS prevalence
FROM sites s LEFT JOIN a USING (site_code)"""

VALUE_FREQUENCIES_SQL = f"""WITH {_CURRENT}
SELECT column_name, value, count(*) AS n FROM (
  SELECT * FROM (SELECT respondent_id, {_INDICATOR_LIST} FROM cur) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_INDICATOR_LIST}
 ))) GROUP BY column_name, value"""

PREVALENCE_BY_LEVEL_SQL = f"""WITH {_CURRENT},
l AS (SELECT * FROM (SELECT HeartDiseaseorAttack AS y, {_FACTOR_LIST} FROM cur
               WHERE CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1)) UNPIVOT (value FOR feature IN ({_FACTOR_LIST})))
SELECT feature, value, count(*) AS respondents, count(*) FILTER (WHERE y = 1) AS positives,
  count(*) FILTER (WHERE y = 1) / count(*) AS prevalence
FROM l WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY feature, value"""

PREVALENCE_BY_SITE_YEAR_SQL = f"""WITH {_CURRENT}
SELECT site_code, survey_year, count(*) AS records, count(*) FILTER (WHERE CholCheck = 1) AS cohort_records,
  count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1)) AS labelled,
  count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1)) > 0 THEN
    count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack = 1)
    / count(*) FILTER (WHERE CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1)) END AS prevalence
FROM cur GROUP BY site_code, survey_year"""


def spearman_sql(group: str | None) -> str:
    """Spearman screen of the 20 factors against the label, optionally per group columns.

    ``group`` is one column name or several separated by commas.
    """
    groups = [c.strip() for c in group.split(",")] if group else []
    g = "".join(f"{c}, " for c in groups)
    part = g + "feature"
    return f"""WITH {_CURRENT},
l AS (SELECT * FROM (SELECT {g}HeartDiseaseorAttack AS y, {_FACTOR_LIST} FROM cur WHERE CholCheck = 1) UNPIVOT INCLUDE NULLS (x FOR feature IN ({_FACTOR_LIST}))),
p AS (SELECT {g}feature, x, y FROM l
      WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
r AS (SELECT {g}feature,
  rank() OVER (PARTITION BY {part} ORDER BY x) + (count(*) OVER (PARTITION BY {part}, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY {part} ORDER BY y) + (count(*) OVER (PARTITION BY {part}, y) - 1) / 2.0 AS ry FROM p),
s AS (SELECT {g}feature, count(*) AS n_pairs,
  CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
  FROM r GROUP BY {part}),
keys AS (SELECT DISTINCT {g}feature FROM l)
SELECT {"".join(f"keys.{c}, " for c in groups)}keys.feature, coalesce(s.n_pairs, 0) AS n_pairs, s.rho
FROM keys LEFT JOIN s ON keys.feature = s.feature{"".join(f" AND keys.{c} IS NOT DISTINCT FROM s.{c}" for c in groups)}"""


FACTOR_SCREEN_SQL = f"""WITH screen AS ({spearman_sql(None)})
SELECT c.factor_group, screen.feature, screen.n_pairs, screen.rho
FROM screen LEFT JOIN codebook c ON c.column_name = screen.feature"""

FACTOR_SCREEN_BY_SITE_SQL = spearman_sql("site_code")
FACTOR_SCREEN_BY_YEAR_SQL = spearman_sql("survey_year")

PAIRWISE_SPEARMAN_SQL = f"""WITH {_CURRENT},
l AS (SELECT * FROM (SELECT respondent_id, {_LABEL_AND_FACTORS} FROM cur WHERE CholCheck = 1) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_LABEL_AND_FACTORS}))),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS x, b.v AS y
  FROM l a JOIN l b ON a.respondent_id = b.respondent_id AND a.feature < b.feature),
p AS (SELECT * FROM pairs WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
r AS (SELECT feature_a, feature_b,
  rank() OVER (PARTITION BY feature_a, feature_b ORDER BY x)
    + (count(*) OVER (PARTITION BY feature_a, feature_b, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY feature_a, feature_b ORDER BY y)
    + (count(*) OVER (PARTITION BY feature_a, feature_b, y) - 1) / 2.0 AS ry FROM p),
s AS (SELECT feature_a, feature_b, count(*) AS n_pairs,
  CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
  FROM r GROUP BY feature_a, feature_b),
keys AS (SELECT DISTINCT feature_a, feature_b FROM pairs)
SELECT feature_a, feature_b, coalesce(s.n_pairs, 0) AS n_pairs, s.rho FROM keys LEFT JOIN s USING (feature_a, feature_b)"""

DISTINCT_RESPONDENTS_BY_SITE_SQL = """SELECT site_code, count(DISTINCT respondent_id) AS approx_respondents FROM (
  SELECT site_code, respondent_id FROM respondents UNION ALL SELECT site_code, respondent_id FROM intake_events)
GROUP BY site_code"""


def spearman_by_site_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-factor screen per (site, survey year) cohort, to watch factors drift.

    Same exact ranks as the overall screen, with the group added to every
    window partition; a null survey year is its own group.
    """
    rows = current_cohort(respondents(spark, data_dir), [KEY, "site_code", "survey_year", LABEL, *FACTORS])
    return correlation.spearman_screen(rows, LABEL, FACTORS, by=["site_code", "survey_year"])


FACTOR_SCREEN_BY_SITE_YEAR_SQL = spearman_sql("site_code, survey_year")


def write_current_records(spark: SparkSession, deliveries: DataFrame, out_path: str,
                          existing_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the current-records table after merging ``deliveries`` into the one at ``existing_path``.

    The merged table goes to ``out_path`` (a new folder, so readers of the
    previous table are never disturbed); it is returned as read back.
    """
    merged = current_records(deliveries) if existing_path is None else merge_current(
        spark.read.parquet(existing_path), deliveries)
    with staged_folder(spark, out_path, overwrite) as stage:
        merged.write.parquet(stage)
    return spark.read.parquet(out_path)


def write_merged_survey(spark: SparkSession, data_dir: str, out_dir: str, overwrite: bool = False) -> DataFrame:
    """Write the survey table after applying intake events, and the quarantined events.

    ``out_dir/survey`` holds the merged table (untouched respondents exactly
    as they were) and ``out_dir/quarantine`` the events with an unknown op or
    an unreadable payload, with their reason.
    """
    resp = respondents(spark, data_dir).select(KEY, VERSION, "site_code", *INDICATORS)
    with staged_folder(spark, out_dir, overwrite) as stage, persisted(judged_intake(spark, data_dir)) as judged:
        merge_events(resp, judged).write.parquet(f"{stage}/survey")
        rejected = judged.where(F.col("reason").isNotNull()).select("event_id", "arrival_ts", "op", "reason")
        rejected.write.parquet(f"{stage}/quarantine")
    return spark.read.parquet(f"{out_dir}/survey")


def intake_vs_survey_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators where a respondent's deciding intake upsert differs from the survey record.

    One row per (respondent, indicator) that differs, with both values; null
    and NaN compare as values (NaN equals NaN, null equals null).  Only the
    survey rows of respondents with an upsert are resolved.
    """
    upserts = deciding(event_candidates(judged_intake(spark, data_dir))).where("op_norm = 'upsert'")
    intake = upserts.select(KEY, F.col("event_id").alias("last_event_id"), *[F.col(c).alias(f"i_{c}") for c in INDICATORS])
    survey = respondents(spark, data_dir).select(KEY, VERSION, *INDICATORS)
    both = latest_by(survey.join(intake, KEY), [KEY], [VERSION])
    diffs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("survey_value"), F.col(f"i_{c}").alias("intake_value"))
        for c in INDICATORS
    ])

    def differs(d):
        same = d["survey_value"].eqNullSafe(d["intake_value"]) | (F.isnan(d["survey_value"]) & F.isnan(d["intake_value"]))
        return ~F.coalesce(same, F.lit(False))

    return both.select(KEY, "last_event_id", F.explode(F.filter(diffs, differs)).alias("d")).select(
        KEY, "last_event_id", "d.column_name", "d.survey_value", "d.intake_value"
    )


_MERGED = MERGED_SURVEY_SQL

INTAKE_SURVEY_DIFF_SQL = f"""WITH {_CURRENT},
s AS (SELECT * FROM (SELECT respondent_id, {_INDICATOR_LIST} FROM cur)
      UNPIVOT INCLUDE NULLS (survey_value FOR column_name IN ({_INDICATOR_LIST}))),
m AS ({_MERGED}),
i AS (SELECT * FROM (SELECT respondent_id, last_event_id, {_INDICATOR_LIST} FROM m WHERE source = 'intake')
      UNPIVOT INCLUDE NULLS (intake_value FOR column_name IN ({_INDICATOR_LIST})))
SELECT i.respondent_id, i.last_event_id, i.column_name, s.survey_value, i.intake_value
FROM i JOIN s ON i.respondent_id = s.respondent_id AND i.column_name = s.column_name
WHERE NOT (s.survey_value IS NOT DISTINCT FROM i.intake_value
           OR (isnan(s.survey_value) AND isnan(i.intake_value)))"""


def spearman_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20-factor screen per site region, for regional comparison.

    Each current cohort record takes its site's region (sites are a small,
    counted lookup, broadcast); records of unknown sites and sites without a
    region form the null-region group.
    """
    rows = current_cohort(respondents(spark, data_dir), [KEY, "site_code", LABEL, *FACTORS])
    regions = read_table(spark, data_dir, "sites").select("site_code", "region")
    with_region = lookup_join(rows, regions, "site_code", "left")
    return correlation.spearman_screen(with_region, LABEL, FACTORS, by=["region"])


FACTOR_SCREEN_BY_REGION_SQL = spearman_sql("region").replace(
    "FROM cur WHERE CholCheck = 1)",
    "FROM cur LEFT JOIN (SELECT site_code AS s_code, region FROM sites) r ON r.s_code = cur.site_code "
    "WHERE CholCheck = 1)", 1)
