"""Reference SQL (DuckDB dialect) for the jobs over the cleaned survey."""

from __future__ import annotations

from pulsekit.plans.intake_sql import JUDGED
from pulsekit.plans.model_reports import SCORED_COHORT
from pulsekit.survey import INDICATORS

_IND = ", ".join(INDICATORS)


def _lost(c: str) -> str:
    """True where an indicator's value is impossible or stands for a missing answer."""
    rule = f"b['{c}']"
    return (f"coalesce({rule} IS NOT NULL AND (isnan({c}) OR list_contains({rule}.codes, {c}) OR {c} < {rule}.low "
            f"OR {c} > {rule}.high OR ({rule}.kind <> 'continuous' AND {c} <> floor({c}))), false)")


CLEAN_VALUES = ", ".join(f"CASE WHEN NOT {_lost(c)} THEN {c} END AS {c}" for c in INDICATORS)
_CLEARED = ", ".join(f"CASE WHEN {_lost(c)} THEN '{c}' END" for c in sorted(INDICATORS))

BOOK = """book AS (SELECT map(list(column_name), list({'low': min_value, 'high': max_value, 'codes': missing_codes, 'kind': kind})) AS b
  FROM codebook)"""

CLEAN = f"""{BOOK},
cur AS (SELECT * FROM respondents
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY record_version DESC) = 1),
clean AS (SELECT respondent_id, site_code, survey_year, {CLEAN_VALUES},
    list_filter([{_CLEARED}], lambda x: x IS NOT NULL) AS cleared FROM cur, book)"""

CLEAN_SURVEY_SQL = f"WITH {CLEAN} SELECT * FROM clean"

_CHANGED = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in sorted(INDICATORS))
_PACKED = ", ".join(f"'{c}': {c}" for c in INDICATORS)

RECORD_PERIODS_SQL = f"""WITH v AS (SELECT DISTINCT ON (respondent_id, record_version) * FROM respondents),
p AS (SELECT *, (SELECT min(g.loaded_ts) FROM v g
                 WHERE g.respondent_id = v.respondent_id AND g.record_version > v.record_version) AS valid_to FROM v),
h AS (SELECT *, lag({{{_PACKED}}}) OVER (PARTITION BY respondent_id ORDER BY record_version) AS before
      FROM p WHERE valid_to IS NULL OR loaded_ts < valid_to)
SELECT respondent_id, record_version, loaded_ts AS valid_from, valid_to, site_code, survey_year, {_IND},
  CASE WHEN before IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS changed FROM h"""

AGE_SEX_ADJUSTED_PREVALENCE_SQL = f"""WITH {CLEAN},
r AS (SELECT site_code, Age, Sex, HeartDiseaseorAttack AS y FROM clean
      WHERE CholCheck = 1 AND HeartDiseaseorAttack IS NOT NULL AND Age IS NOT NULL AND Sex IS NOT NULL),
shares AS (SELECT Age, Sex, count(*) / (SELECT count(*) FROM r) AS share FROM r GROUP BY Age, Sex),
s AS (SELECT site_code, Age, Sex, count(*) AS n, sum(y) AS pos FROM r GROUP BY site_code, Age, Sex)
SELECT site_code, CAST(sum(n) AS BIGINT) AS respondents, sum(pos) / sum(n) AS crude_prevalence,
  sum(share * pos / n) / sum(share) AS adjusted_prevalence, sum(share) AS covered_share
FROM s JOIN shares USING (Age, Sex) GROUP BY site_code"""

COMMON_FACTOR_SETS_SQL = f"""WITH RECURSIVE {CLEAN},
f AS (SELECT column_name AS f FROM codebook WHERE kind = 'binary'),
r AS (SELECT respondent_id, {_IND} FROM clean WHERE CholCheck = 1 AND HeartDiseaseorAttack IS NOT NULL),
held AS (SELECT respondent_id, f FROM (r UNPIVOT (v FOR f IN ({_IND}))) JOIN f USING (f) WHERE v = 1),
patterns AS (SELECT fs, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos FROM (
  SELECT r.respondent_id, any_value(r.HeartDiseaseorAttack) AS y,
    coalesce(list(f ORDER BY f) FILTER (WHERE f IS NOT NULL), []) AS fs
  FROM r LEFT JOIN held USING (respondent_id) GROUP BY r.respondent_id) GROUP BY fs),
t AS (SELECT sum(n) AS n, sum(pos) AS pos FROM patterns),
sets AS (
  SELECT [f] AS factors, sum(patterns.n) AS n, sum(patterns.pos) AS pos FROM f JOIN patterns ON list_contains(fs, f), t
  GROUP BY f, t.n HAVING sum(patterns.n) / t.n >= 0.01
  UNION ALL
  SELECT * FROM (SELECT list_append(factors, f) AS factors, sum(patterns.n) AS n, sum(patterns.pos) AS pos
    FROM sets JOIN f ON f > factors[-1] JOIN patterns ON list_has_all(fs, list_append(factors, f)), t
    GROUP BY factors, f, t.n HAVING sum(patterns.n) / t.n >= 0.01))
SELECT factors, CAST(sets.n AS BIGINT) AS respondents, CAST(sets.pos AS BIGINT) AS positives, sets.pos / sets.n AS prevalence,
  CASE WHEN t.pos > 0 THEN (sets.pos / sets.n) / (t.pos / t.n) END AS lift FROM sets, t"""

INTAKE_DRIFT_SQL = f"""WITH {JUDGED}, {CLEAN},
upserts AS (SELECT event_id, site_code, {CLEAN_VALUES} FROM parsed, book WHERE op_norm = 'upsert'),
l AS (SELECT site_code, column_name, v, 1 AS s, 0 AS i
      FROM (SELECT respondent_id, site_code, {_IND} FROM clean) UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_IND}))
      UNION ALL SELECT site_code, column_name, v, 0, 1 FROM upserts UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_IND}))),
k AS (SELECT site_code, column_name, count(v) FILTER (WHERE s = 1) AS n_survey, count(v) FILTER (WHERE i = 1) AS n_intake,
        sum(s) AS all_survey, sum(i) AS all_intake FROM l GROUP BY site_code, column_name),
c AS (SELECT DISTINCT site_code, column_name, sum(s) OVER w AS s, sum(i) OVER w AS i FROM l WHERE v IS NOT NULL
      WINDOW w AS (PARTITION BY site_code, column_name ORDER BY v))
SELECT k.site_code, k.column_name, any_value(n_survey) AS n_survey, any_value(n_intake) AS n_intake,
  any_value(CASE WHEN all_survey > 0 THEN (all_survey - n_survey) / all_survey END) AS missing_survey,
  any_value((all_intake - n_intake) / all_intake) AS missing_intake,
  max(CASE WHEN n_survey > 0 AND n_intake > 0 THEN abs(s / n_survey - i / n_intake) END) AS distance
FROM k LEFT JOIN c ON k.site_code = c.site_code AND k.column_name = c.column_name
WHERE all_intake > 0 GROUP BY k.site_code, k.column_name"""

BEST_CUTS_SQL = f"""WITH {SCORED_COHORT},
g AS (SELECT model_id, round(margin, 9) AS m, count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos
      FROM scored WHERE y IN (0, 1) GROUP BY model_id, round(margin, 9)),
c AS (SELECT *, sum(n) OVER d AS flagged, sum(pos) OVER d AS hits, sum(n) OVER (PARTITION BY model_id) AS rows,
        sum(pos) OVER (PARTITION BY model_id) AS p FROM g WINDOW d AS (PARTITION BY model_id ORDER BY m DESC)),
a AS (SELECT model_id, sum(pos * ((rows - p) - (flagged - hits) + (n - pos) / 2)) AS won FROM c GROUP BY model_id),
best AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY 2 * hits / (flagged + p) DESC, m DESC) = 1)
SELECT models.model_id, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(p, 0) AS BIGINT) AS positives,
  CASE WHEN p > 0 AND p < rows THEN won / (p * (rows - p)) END AS auc,
  CASE WHEN p > 0 THEN 1 / (1 + exp(-m)) END AS best_cut, CASE WHEN p > 0 THEN CAST(flagged AS BIGINT) END AS flagged,
  CASE WHEN p > 0 THEN hits / flagged END AS precision, CASE WHEN p > 0 THEN hits / p END AS recall,
  CASE WHEN p > 0 THEN 2 * hits / (flagged + p) END AS f1
FROM models LEFT JOIN best USING (model_id) LEFT JOIN a USING (model_id)"""
