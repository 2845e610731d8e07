"""CSV and LibSVM line parsing against straightforward Python readings of the rules.

The Python versions below walk the lines one by one on the driver; they are
test-only oracles over the sf0.01 tables and small hand-built inputs.
"""

from __future__ import annotations

import math
import re

import duckdb
import pytest

from pulsekit.plans import file_jobs
from pulsekit.sources import csv_lines as csv
from pulsekit.sources import libsvm

DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")
INT = re.compile(r"^[+-]?[0-9]+$")


def _rows(path):
    return duckdb.connect().execute(f"SELECT file_name, line_no, line FROM '{path}' ORDER BY 1, 2").fetchall()


def _cell_value(c):
    if c == "" or c == "NA":
        return None
    if c.lower() == "nan":
        return float("nan")
    return float(c) if DEC.match(c) else None


def python_ingest(raw):
    headers = {}
    for f, n, line in raw:
        if n == 1:
            line = line[:-1] if line.endswith("\r") else line
            line = line[1:] if line.startswith("\ufeff") else line
            headers[f] = [x.strip(" ") for x in line.split(",")]
    best, quarantined = {}, set()
    for f, n, line in raw:
        if n == 1 or f not in headers:
            continue
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        cells = []
        for x in line.split(","):
            x = x.strip(" ")
            if len(x) >= 2 and x[0] == '"' and x[-1] == '"':
                x = x[1:-1]
            cells.append(x)
        h = headers[f]
        rid = cells[h.index("respondent_id")] if "respondent_id" in h and len(cells) == len(h) else None
        if len(cells) != len(h) or rid is None or not INT.match(rid):
            quarantined.add((f, n))
            continue
        vals = {c: (_cell_value(cells[h.index(c)]) if c in h else None) for c in csv.EXPECTED[1:]}
        key = int(rid)
        if key not in best or (f, n) > best[key][:2]:
            best[key] = (f, n, vals)
    return best, quarantined


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_ingest_matches_python_reading(spark, sf001):
    raw = _rows(f"{sf001}/csv_lines.parquet")
    best, quarantined = python_ingest(raw)
    lines = file_jobs.csv_table(spark, sf001)
    rows = csv.survey_rows(lines).collect()
    assert len(rows) == len(best)
    for r in rows:
        f, n, vals = best[r["respondent_id"]]
        assert (r["source_file"], r["source_line"]) == (f, n)
        for c, v in vals.items():
            assert _same(r[c], v), (r["respondent_id"], c, r[c], v)
    q = {(r["file_name"], r["line_no"]) for r in csv.parse_lines(lines)[1].collect()}
    assert q == quarantined


def test_csv_rules_on_odd_lines(spark):
    # Made-up CSV lines covering the cell rules.
    lines = [
        ("a.csv", 1, "\ufeffrespondent_id, BMI ,Stroke,Notes\r"),
        ("a.csv", 2, '7, "27.5" ,nan,x'),
        ("a.csv", 3, "8,NA,,y\r"),
        ("a.csv", 4, ""),
        ("a.csv", 5, "9,1,2"),
        ("a.csv", 6, "1.5,1,2,z"),
        ("a.csv", 7, "7,yes,-1e1,x"),
        ("b.csv", 1, "respondent_id,Stroke"),
        ("b.csv", 2, "7,1.0"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = {r["respondent_id"]: r for r in csv.survey_rows(df).collect()}
    assert set(rows) == {7, 8}
    assert rows[7]["source_file"] == "b.csv" and rows[7]["Stroke"] == 1.0 and rows[7]["BMI"] is None
    assert rows[8]["BMI"] is None and rows[8]["Stroke"] is None
    q = {(r["line_no"], r["reason"]) for r in csv.parse_lines(df)[1].collect()}
    assert q == {(5, "cell_count"), (6, "respondent_id")}
    bad = {(r["line_no"], r["column_name"], r["cell"]) for r in csv.bad_cells(df).collect()}
    assert bad == {(6, "respondent_id", "1.5"), (7, "BMI", "yes")}
    audit = {r["file_name"]: r for r in csv.header_audit(df).collect()}
    assert audit["a.csv"]["has_bom"] and audit["a.csv"]["extra_columns"] == ["Notes"]
    assert audit["a.csv"]["data_lines"] == 5 and audit["a.csv"]["malformed_lines"] == 1
    assert "HeartDiseaseorAttack" in audit["b.csv"]["missing_columns"]
    assert audit["b.csv"]["missing_columns"] == sorted(audit["b.csv"]["missing_columns"])


NUM = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def python_libsvm(line, width):
    t = line.strip(" ")
    if t == "":
        return "blank", None
    toks = re.split(" +", t)
    if not re.fullmatch(NUM, toks[0]):
        return "invalid", None
    idx, vals = [], []
    for tok in toks[1:]:
        m = re.fullmatch(rf"([0-9]+):({NUM})", tok)
        if not m:
            return "invalid", None
        idx.append(int(m.group(1)))
        vals.append(float(m.group(2)))
    if any(i < 1 or i > width for i in idx) or any(b <= a for a, b in zip(idx, idx[1:])):
        return "invalid", None
    return "valid", (float(toks[0]), [i - 1 for i, v in zip(idx, vals) if v != 0], [v for v in vals if v != 0])


def test_libsvm_matches_python_reading(spark, sf001):
    raw = _rows(f"{sf001}/libsvm_lines.parquet")
    widths = {"all_features": 21, "diseases": 2}
    expected = {}
    for f, n, line in raw:
        export = re.search(r"(^|/)exports/([^/]+)/", f).group(2)
        kind, parsed = python_libsvm(line, widths[export])
        if kind == "valid":
            expected[(f, n)] = parsed
    valid, _ = libsvm.parse_export_lines(file_jobs.libsvm_table(spark, sf001))
    got = {(r["file_name"], r["line_no"]): (r["label"], r["slots"], r["values"]) for r in valid.collect()}
    assert got == expected


@pytest.mark.parametrize("line,ok", [
    ("1.0 1:2.0 2:1.0", True), ("0", True), ("  0.0 2:1  ", True), ("1 2:1 1:1", False),
    ("1 0:1", False), ("1 3:1", False), ("1 1:x", False), ("x 1:1", False), ("1 1:1 1:2", False),
    ("2.0 1:0.0", True), ("1  1:1   2:5e-1", True),
])
def test_libsvm_line_rules(spark, line, ok):
    df = spark.createDataFrame([("exports/diseases/run=000/part-00000", 1, line)], "file_name string, line_no bigint, line string")
    valid, quarantine = libsvm.parse_export_lines(df)
    assert (valid.count() == 1) is ok
    assert (quarantine.count() == 1) is (not ok)


def test_plain_decimals_and_trailing_tab(spark):
    from pyspark.sql import functions as F

    from pulsekit.sources.libsvm import format_value, parse_export_lines

    values = spark.createDataFrame([(12345678.0,), (0.0005,), (27.5,), (1e7,)], "v double")
    assert [r[0] for r in values.select(format_value(F.col("v"))).collect()] == ["12345678.0", "0.0005", "27.5", "10000000.0"]
    lines = spark.createDataFrame([("exports/diseases/run=001/part-0", 1, "1.0 1:2.0\t")], "file_name string, line_no long, line string")
    valid, quarantine = parse_export_lines(lines)
    assert valid.count() == 1 and quarantine.count() == 0


def test_quoted_header_and_file_without_header(spark):
    from pulsekit.sources import csv_lines as csv

    rows = [("a", 1, '"respondent_id", "BMI"'), ("a", 2, "7,25.0"), ("b", 2, "8,26.0")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    good, bad = csv.parse_lines(lines)
    assert [(r.respondent_id, r.BMI) for r in good.collect()] == [(7, 25.0)]
    assert [(r.file_name, r.line_no) for r in bad.collect()] == [("b", 2)]
    assert {r.file_name: r.malformed_lines for r in csv.header_audit(lines).collect()} == {"a": 0, "b": 1}


def test_written_values_keep_every_digit(spark):
    from pyspark.sql import functions as F

    from pulsekit.sources.libsvm import format_value
    numbers = [1e-20, 1.2345678901234567e-4, -2.5e-7, 1e7, 12345678.9, -1.2345678901234567e10, 1.5e300, 5e-324, 1e22, 0.5, 0.0]
    values = spark.createDataFrame([(x,) for x in numbers], "v double")
    texts = [r[0] for r in values.select(format_value(F.col("v"))).collect()]
    assert [float(t) for t in texts] == numbers and not any("E" in t for t in texts)
    assert texts[2:5] == ["-0.00000025", "10000000.0", "12345678.9"]
