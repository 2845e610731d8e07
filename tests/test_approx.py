"""Approximate reports stay within their stated error of exact answers."""

from __future__ import annotations

import math

import pytest

from pulsekit.plans import survey_reports as S
from tests.frames import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def _rank_ok(values, q, p, n):
    """q is present and its ascending rank lies within max(1, 0.001 n) of ceil(p n)."""
    target = math.ceil(p * n)
    slack = max(1, 0.001 * n)
    lo = sum(1 for v in values if v < q) + 1
    hi = sum(1 for v in values if v <= q)
    return q in values and lo - slack <= target <= hi + slack


def test_bmi_quantiles(spark, sf001, con):
    vals = {}
    for site, bmi in con.execute("""
        WITH cur AS (SELECT * FROM respondents QUALIFY row_number() OVER
                     (PARTITION BY respondent_id ORDER BY record_version DESC) = 1),
        rule AS (SELECT * FROM codebook WHERE column_name = 'BMI')
        SELECT site_code, BMI FROM cur, rule WHERE BMI IS NOT NULL AND NOT isnan(BMI)
          AND NOT list_contains(missing_codes, BMI) AND BMI BETWEEN min_value AND max_value""").fetchall():
        vals.setdefault(site, []).append(bmi)
    got = S.approx_bmi_quantiles_by_site(spark, sf001).collect()
    assert {r["site_code"] for r in got} == set(vals)
    for r in got:
        v = vals[r["site_code"]]
        assert r["n"] == len(v)
        for p, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(v, r[col], p, len(v)), (r["site_code"], col)


def test_intake_lag_quantiles(spark, sf001, con):
    lags = {}
    for site, lag in con.execute("""
        SELECT arg_min_null(site_code, arrival_ts), (epoch_us(min(arrival_ts)) - epoch_us(arg_min_null(event_ts, arrival_ts))) / 1e6
        FROM intake_events GROUP BY event_id""").fetchall():
        lags.setdefault(site, []).append(lag)
    for r in S.approx_intake_lag_quantiles(spark, sf001).collect():
        v = lags[r["site_code"]]
        assert r["n"] == len(v)
        assert _rank_ok(v, r["p50"], 0.5, len(v)) and _rank_ok(v, r["p95"], 0.95, len(v))


def test_distinct_respondents(spark, sf001, con):
    exact = dict(con.execute(S.DISTINCT_RESPONDENTS_BY_SITE_SQL).fetchall())
    got = {r["site_code"]: r["approx_respondents"] for r in S.approx_distinct_respondents(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for site, n in exact.items():
        assert abs(got[site] - n) <= (0.03 * n if n >= 1000 else 30), (site, got[site], n)
