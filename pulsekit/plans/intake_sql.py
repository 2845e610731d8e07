"""Reference SQL (DuckDB dialect) for the intake jobs, batch and streaming.

A stream's final result over all of its input is a plain query over the
whole intake table, so these state what the merge and every intake stream
report must hold once all events have arrived.
"""

from __future__ import annotations

from pulsekit.survey import INDICATORS

_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _payload_value(field: str) -> str:
    j = f"json_extract(payload, '$.{field}')"
    s = f"json_extract_string(payload, '$.{field}')"
    return (f"CASE WHEN json_type({j}) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST({j} AS DOUBLE) "
            f"WHEN json_type({j}) = 'VARCHAR' THEN CASE WHEN {s} = 'NaN' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({s}, '{_DECIMAL}') THEN CAST({s} AS DOUBLE) END END")


_VALUES = ",\n    ".join(f"CASE WHEN op_norm = 'upsert' THEN {_payload_value(c)} END AS {c}" for c in INDICATORS)

FIRST_ARRIVALS = """firsts AS (
  SELECT *, count(*) OVER (PARTITION BY event_id) AS copies FROM intake_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts NULLS FIRST, event_ts NULLS FIRST, site_code NULLS FIRST,
    op NULLS FIRST, respondent_id NULLS FIRST, schema_version NULLS FIRST, payload NULLS FIRST) = 1)"""

JUDGED = f"""{FIRST_ARRIVALS},
normed AS (SELECT *, lower(trim(op)) AS op_norm FROM firsts),
valid AS (
  SELECT * FROM normed WHERE op_norm = 'delete'
    OR (op_norm = 'upsert' AND payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT')),
parsed AS (SELECT event_id, respondent_id, site_code, op_norm, event_ts, arrival_ts,
    {_VALUES}
  FROM valid)"""

EVENT_FIRST_ARRIVALS_SQL = f"""WITH {FIRST_ARRIVALS}
SELECT event_id, respondent_id, site_code, op, event_ts, arrival_ts AS first_arrival_ts, copies FROM firsts"""

VALID_SUBMISSIONS_SQL = f"""WITH {JUDGED}
SELECT event_id, respondent_id, site_code, op_norm AS op, event_ts, arrival_ts, {", ".join(INDICATORS)} FROM parsed"""

_IND = ", ".join(INDICATORS)

MERGED_SURVEY_SQL = f"""WITH {JUDGED},
candidates AS (
  SELECT respondent_id, 0 AS src, NULL::TIMESTAMPTZ AS event_ts, NULL::BIGINT AS event_id, record_version AS version,
    'upsert' AS op_norm, site_code, {_IND}, 'survey' AS source FROM respondents
  UNION ALL
  SELECT respondent_id, 1, event_ts, event_id, NULL, op_norm, site_code, {_IND}, 'intake' FROM parsed),
best AS (SELECT * FROM candidates QUALIFY row_number() OVER (
  PARTITION BY respondent_id ORDER BY src DESC, event_ts DESC NULLS LAST, event_id DESC NULLS LAST, version DESC) = 1)
SELECT respondent_id, site_code, {_IND}, source, event_id AS last_event_id FROM best WHERE op_norm <> 'delete'"""

_LATENESS = f"""{FIRST_ARRIVALS},
timed AS (SELECT *, floor(epoch_us(event_ts) / 86400000000) AS day_no,
  epoch_us(arrival_ts) - ((floor(epoch_us(event_ts) / 86400000000) + 1) * 86400000000 + 48 * 3600000000) AS over_us
  FROM firsts)"""

DAILY_INTAKE_COUNTS_SQL = f"""WITH {_LATENESS}
SELECT site_code, CAST(DATE '1970-01-01' + CAST(day_no AS INTEGER) AS DATE) AS day, count(*) AS events,
  count(*) FILTER (WHERE lower(trim(op)) = 'upsert') AS upserts,
  count(*) FILTER (WHERE lower(trim(op)) = 'delete') AS deletes,
  count(*) FILTER (WHERE lower(trim(op)) NOT IN ('upsert', 'delete')) AS others
FROM timed WHERE over_us <= 0 GROUP BY site_code, day_no"""

LATE_EVENTS_SQL = f"""WITH {_LATENESS}
SELECT event_id, site_code, event_ts, arrival_ts, over_us / 3600000000.0 AS hours_late FROM timed WHERE over_us > 0"""

RUNNING_PREVALENCE_SQL = f"""WITH {JUDGED}
SELECT site_code, count(*) AS labelled, count(*) FILTER (WHERE HeartDiseaseorAttack = 1) AS positives,
  count(*) FILTER (WHERE HeartDiseaseorAttack = 1) / count(*) AS prevalence
FROM parsed WHERE op_norm = 'upsert' AND CholCheck = 1 AND HeartDiseaseorAttack IN (0, 1) GROUP BY site_code"""

SUBMISSION_SCORES_SQL = f"""WITH {JUDGED},
model AS (SELECT * FROM models WHERE model_name = 'diseases'
          ORDER BY version DESC, created_ts DESC, model_id DESC LIMIT 1),
w AS (SELECT model_id, coalesce(feature_names[i], ['Diabetes', 'Stroke'][weight_slots[i] + 1]) AS feature,
        weights[i] AS weight
      FROM (SELECT *, generate_subscripts(weight_slots, 1) AS i FROM model)),
subs AS (SELECT * FROM parsed WHERE op_norm = 'upsert' AND CholCheck = 1),
l AS (SELECT * FROM (SELECT event_id, {_IND} FROM subs) UNPIVOT INCLUDE NULLS (v FOR feature IN ({_IND}))),
s AS (SELECT l.event_id, sum(w.weight * CASE WHEN v > 0 AND NOT isnan(v) THEN v ELSE 0 END) AS s
      FROM l JOIN w USING (feature) GROUP BY l.event_id),
m AS (SELECT subs.event_id, subs.respondent_id, model.model_id, model.intercept + coalesce(s.s, 0) AS margin,
        coalesce(model.threshold, 0.5) AS cut
      FROM subs CROSS JOIN model LEFT JOIN s ON s.event_id = subs.event_id)
SELECT event_id, respondent_id, model_id, margin, 1 / (1 + exp(-margin)) AS probability,
  CASE WHEN 1 / (1 + exp(-margin)) > cut THEN 1.0 ELSE 0.0 END AS prediction FROM m"""

