"""Reference SQL (DuckDB dialect) for the CSV-line and LibSVM-line jobs."""

from __future__ import annotations

from pulsekit.survey import FACTORS, INDICATORS

_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_EXPECTED = ["respondent_id", *INDICATORS]
_EXPECTED_LIST = "[" + ", ".join(f"'{c}'" for c in _EXPECTED) + "]"

_LINES = f"""hdr AS (
  SELECT file_name, starts_with(regexp_replace(line, '\\r$', ''), chr(65279)) AS has_bom,
    list_transform(string_split(regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), ''), ','),
                   lambda x: trim(x)) AS names
  FROM csv_lines WHERE line_no = 1),
dat AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM csv_lines WHERE line_no > 1),
cells AS (
  SELECT d.file_name, d.line_no, h.names, len(h.names) AS n_columns, d.text = '' AS blank,
    list_transform(string_split(d.text, ','), lambda x: regexp_replace(trim(x), '^"(.*)"$', '\\1')) AS cells
  FROM dat d JOIN hdr h USING (file_name))"""


def _cell(name: str) -> str:
    return f"CASE WHEN list_position(names, '{name}') > 0 THEN cells[list_position(names, '{name}')] END"


def _value(name: str) -> str:
    c = _cell(name)
    return (f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} = 'NA' THEN NULL "
            f"WHEN lower({c}) = 'nan' THEN 'NaN'::DOUBLE "
            f"WHEN regexp_full_match({c}, '{_DECIMAL}') THEN CAST({c} AS DOUBLE) END")


_ID = _cell("respondent_id")

PARSED_LINES = f"""{_LINES},
judged AS (
  SELECT *, CASE WHEN len(cells) <> n_columns THEN 'cell_count'
                 WHEN {_ID} IS NULL OR NOT regexp_full_match({_ID}, '[+-]?[0-9]+') THEN 'respondent_id' END AS reason
  FROM cells WHERE NOT blank),
rows AS (
  SELECT CAST({_ID} AS BIGINT) AS respondent_id, file_name AS source_file, line_no AS source_line,
    {", ".join(f"{_value(c)} AS {c}" for c in INDICATORS)}
  FROM judged WHERE reason IS NULL),
survey AS (SELECT * FROM rows
  QUALIFY row_number() OVER (PARTITION BY respondent_id ORDER BY source_file DESC, source_line DESC) = 1)"""

CSV_SURVEY_ROWS_SQL = f"WITH {PARSED_LINES} SELECT * FROM survey"

_FACTOR_LIST = ", ".join(FACTORS)

CSV_FACTOR_SCREEN_SQL = f"""WITH {PARSED_LINES},
l AS (SELECT * FROM (SELECT HeartDiseaseorAttack AS y, {_FACTOR_LIST} FROM survey WHERE CholCheck = 1)
      UNPIVOT INCLUDE NULLS (x FOR feature IN ({_FACTOR_LIST}))),
p AS (SELECT feature, x, y FROM l WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
r AS (SELECT feature,
  rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2.0 AS rx,
  rank() OVER (PARTITION BY feature ORDER BY y) + (count(*) OVER (PARTITION BY feature, y) - 1) / 2.0 AS ry FROM p),
s AS (SELECT feature, count(*) AS n_pairs,
  CASE WHEN var_pop(rx) > 0 AND var_pop(ry) > 0 THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
  FROM r GROUP BY feature),
keys AS (SELECT DISTINCT feature FROM l)
SELECT c.factor_group, keys.feature, coalesce(s.n_pairs, 0) AS n_pairs, s.rho
FROM keys LEFT JOIN s USING (feature) LEFT JOIN codebook c ON c.column_name = keys.feature"""

CSV_BAD_CELLS_SQL = f"""WITH {_LINES},
good AS (SELECT * FROM cells WHERE NOT blank AND len(cells) = n_columns),
z AS (SELECT file_name, line_no, unnest(names) AS column_name, unnest(cells) AS cell FROM good)
SELECT file_name, line_no, column_name, cell FROM z
WHERE list_contains({_EXPECTED_LIST}, column_name) AND CASE
  WHEN column_name = 'respondent_id' THEN cell <> '' AND NOT regexp_full_match(cell, '[+-]?[0-9]+')
  ELSE NOT (cell = '' OR cell = 'NA' OR lower(cell) = 'nan' OR regexp_full_match(cell, '{_DECIMAL}')) END"""

CSV_HEADER_AUDIT_SQL = f"""WITH {_LINES},
counts AS (SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE len(cells) <> n_columns) AS malformed_lines
           FROM cells WHERE NOT blank GROUP BY file_name)
SELECT h.file_name, len(h.names)::INTEGER AS n_columns,
  list_sort(list_filter({_EXPECTED_LIST}, lambda x: NOT list_contains(h.names, x))) AS missing_columns,
  list_sort(list_distinct(list_filter(h.names, lambda x: NOT list_contains({_EXPECTED_LIST}, x)))) AS extra_columns,
  h.has_bom, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.malformed_lines, 0) AS malformed_lines
FROM hdr h LEFT JOIN counts c USING (file_name)"""

_LIBSVM = f"""j AS (
  SELECT file_name, line_no, trim(line) AS t, regexp_extract(file_name, '(^|/)exports/([^/]+)/', 2) AS export
  FROM libsvm_lines),
w AS (SELECT *, CASE export WHEN 'all_features' THEN 21 WHEN 'diseases' THEN 2 END AS width,
        list_transform(regexp_extract_all(t, ' +([0-9]+):', 1), lambda x: TRY_CAST(x AS INTEGER)) AS idx,
        list_transform(regexp_extract_all(t, ':([^ ]+)', 1), lambda x: TRY_CAST(x AS DOUBLE)) AS vals
      FROM j),
v AS (SELECT *, t = '' AS blank,
        width IS NOT NULL AND regexp_full_match(t, '{_DECIMAL}( +[0-9]+:{_DECIMAL})*')
        AND coalesce(list_min(idx) >= 1 AND list_max(idx) <= width, TRUE)
        AND NOT list_contains(list_transform(idx, lambda x: x IS NULL), TRUE)
        AND idx = list_sort(list_distinct(idx)) AS ok
      FROM w)"""

LIBSVM_VECTORS_SQL = f"""WITH {_LIBSVM},
z AS (SELECT *, list_filter(list_zip(idx, vals), lambda e: e[2] <> 0) AS kept FROM v WHERE NOT blank AND ok)
SELECT file_name, line_no, export, CAST(regexp_extract(t, '^([^ ]+)', 1) AS DOUBLE) AS label, width AS num_features,
  list_transform(kept, lambda e: e[1] - 1) AS slots, list_transform(kept, lambda e: e[2]) AS values FROM z"""

LIBSVM_AUDIT_SQL = f"""WITH {_LIBSVM}
SELECT file_name, any_value(export) AS export, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
  count(*) FILTER (WHERE NOT blank AND NOT ok) AS invalid_lines, count(*) FILTER (WHERE NOT blank AND ok) AS valid_lines,
  max(list_max(idx)) FILTER (WHERE NOT blank AND ok) AS max_index,
  coalesce(sum(len(list_filter(vals, lambda x: x = 0))) FILTER (WHERE NOT blank AND ok), 0) AS zero_entries,
  count(*) FILTER (WHERE NOT blank AND ok
                   AND TRY_CAST(regexp_extract(t, '^([^ ]+)', 1) AS DOUBLE) NOT IN (0, 1)) AS non_binary_labels
FROM v GROUP BY file_name"""


def _csv_cohort_lines() -> str:
    from pulsekit.plans.training_jobs import libsvm_lines_sql
    return f"WITH {PARSED_LINES} " + libsvm_lines_sql("survey", "CholCheck = 1")


CSV_COHORT_LIBSVM_SQL = _csv_cohort_lines()
