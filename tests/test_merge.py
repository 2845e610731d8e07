"""The intake merge against a plain pandas reading of its rules."""

from __future__ import annotations

import json
import math
import re

import duckdb
from pyspark.sql import functions as F

from pulsekit.operators.merge import merge_events
from pulsekit.plans import survey_reports as S
from pulsekit.sources import keyed_table
from pulsekit.sources.intake import judge_events
from pulsekit.survey import INDICATORS

DEC = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _value(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        if v == "NaN":
            return float("nan")
        return float(v) if DEC.match(v) else None
    return None


def python_merge(data_dir):
    con = duckdb.connect()
    cols = ", ".join(INDICATORS)
    out = {}
    best_version = {}
    for rid, version, site, *vals in con.execute(
            f"SELECT respondent_id, record_version, site_code, {cols} FROM '{data_dir}/respondents.parquet'").fetchall():
        if rid not in best_version or version > best_version[rid]:
            best_version[rid] = version
            out[rid] = {"site_code": site, **dict(zip(INDICATORS, vals)), "source": "survey", "last_event_id": None}
    rows = con.execute(f"SELECT event_id, respondent_id, site_code, op, event_ts, payload "
                       f"FROM '{data_dir}/intake_events.parquet'").fetchall()
    seen = {}
    for r in rows:
        seen.setdefault(r[0], r)
    from collections import namedtuple
    Event = namedtuple("Event", "event_id respondent_id site_code op event_ts payload")
    decide = {}
    for e in (Event(*r) for r in seen.values()):
        op = e.op.strip(" ").lower()
        if op == "upsert":
            try:
                payload = json.loads(e.payload) if e.payload is not None else None
            except ValueError:
                payload = None
            if not isinstance(payload, dict):
                continue
        elif op != "delete":
            continue
        else:
            payload = None
        key = (e.event_ts, e.event_id)
        if e.respondent_id not in decide or key > decide[e.respondent_id][0]:
            decide[e.respondent_id] = (key, op, e.site_code, payload, e.event_id)
    for rid, (_, op, site, payload, eid) in decide.items():
        if op == "delete":
            out.pop(rid, None)
        else:
            out[rid] = {"site_code": site, **{c: _value(payload.get(c)) for c in INDICATORS},
                        "source": "intake", "last_event_id": eid}
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_merge_matches_python(spark, sf001):
    want = python_merge(sf001)
    got = {r["respondent_id"]: r.asDict() for r in S.merge_intake_batch(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for rid, w in want.items():
        g = got[rid]
        for c in ["site_code", "source", *INDICATORS]:
            assert _same(w[c], g[c]), (rid, c, w[c], g[c])
        assert (w["last_event_id"] is None and g["last_event_id"] is None) or int(w["last_event_id"]) == g["last_event_id"]


def test_event_rules(spark):
    # Made-up intake events covering the validation rules.
    events = [
        (1, 10, "A", " UPSERT", '{"BMI": "27", "Stroke": 1, "Smoker": "NaN", "Sex": "yes", "free_text": "x"}'),
        (2, 11, "A", "merge", '{"BMI": 20}'),
        (3, 12, "A", "upsert", '{"BMI": 2'),
        (4, 13, "A", "upsert", "null"),
        (5, 14, "A", "Delete", None),
        (6, 15, "A", "upsert", "{}"),
        (7, 16, "A", "upsert", "[1, 2]"),
    ]
    df = spark.createDataFrame(
        [(i, r, s, o, 2, p) for i, r, s, o, p in events],
        "event_id long, respondent_id long, site_code string, op string, schema_version int, payload string",
    )
    got = {r["event_id"]: r for r in judge_events(df).collect()}
    assert got[1]["reason"] is None and got[1]["BMI"] == 27.0 and got[1]["Stroke"] == 1.0
    assert math.isnan(got[1]["Smoker"]) and got[1]["Sex"] is None and got[1]["op_norm"] == "upsert"
    assert got[2]["reason"] == "unknown_op"
    assert got[3]["reason"] == got[4]["reason"] == got[7]["reason"] == "unreadable_payload"
    assert got[5]["reason"] is None and got[5]["BMI"] is None
    assert got[6]["reason"] is None


def test_merge_priority(spark):
    resp = spark.createDataFrame(
        [(1, 1, "A", 1.0), (1, 2, "A", 2.0), (2, 1, "B", 3.0)],
        "respondent_id long, record_version int, site_code string, BMI double",
    )
    for c in INDICATORS:
        if c != "BMI":
            resp = resp.withColumn(c, resp.BMI * 0)
    ev = spark.createDataFrame(
        [(10, 1, "C", "upsert", "2016-01-02 00:00:00", '{"BMI": 9}'),
         (11, 1, "C", "delete", "2016-01-01 00:00:00", None),
         (12, 2, "D", "delete", "2016-01-01 00:00:00", None),
         (13, 3, "E", "upsert", "2016-01-01 00:00:00", '{"BMI": 5}')],
        "event_id long, respondent_id long, site_code string, op string, event_ts string, payload string",
    ).withColumn("event_ts", F.col("event_ts").cast("timestamp"))
    out = {r["respondent_id"]: r for r in merge_events(resp.select("respondent_id", "record_version", "site_code", *INDICATORS), judge_events(ev)).collect()}
    assert set(out) == {1, 3}
    assert out[1]["BMI"] == 9.0 and out[1]["source"] == "intake" and out[1]["last_event_id"] == 10
    assert out[3]["site_code"] == "E"


def test_current_records_merge_laws(spark, scratch):
    from pulsekit.operators.records import merge_current
    schema = "respondent_id long, record_version int, BMI double"
    existing = spark.createDataFrame([(1, 2, 20.0), (2, 1, 30.0)], schema)
    new = spark.createDataFrame([(1, 1, 99.0), (2, 3, 31.0), (3, 1, 40.0), (3, 1, 40.0)], schema)
    out = {r["respondent_id"]: (r["record_version"], r["BMI"]) for r in merge_current(existing, new).collect()}
    assert out == {1: (2, 20.0), 2: (3, 31.0), 3: (1, 40.0)}
    again = merge_current(merge_current(existing, new), new)
    assert {r["respondent_id"]: (r["record_version"], r["BMI"]) for r in again.collect()} == out
    S.write_current_records(spark, new, f"{scratch}/cur")
    merged = S.write_current_records(spark, existing, f"{scratch}/cur2", existing_path=f"{scratch}/cur")
    assert merged.count() == 3


def test_merged_survey_and_quarantine_written(spark, sf001, scratch):
    table = S.write_merged_survey(spark, sf001, f"{scratch}/merged")
    assert table.count() == S.merge_intake_batch(spark, sf001).count()
    q = spark.read.parquet(f"{scratch}/merged/quarantine")
    assert q.count() > 0 and q.where(F.col("reason").isNull()).count() == 0


def test_larger_tables_have_more_parts_of_one_task_each(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "ROWS_PER_PART", 20)
    table = keyed_table.KeyedTable(spark, f"{scratch}/table", "id", lambda rows: rows)
    table.update(spark.range(1000), 0)
    assert table.parts == 50 and table.read().count() == 1000
    spread = spark.read.parquet(f"{scratch}/table/rows/step=0").groupBy("part").count().agg({"count": "max"}).first()[0]
    assert spread < 60
