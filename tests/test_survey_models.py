"""The scorecard, the boosted-tree comparison and gap filling against independent figures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from pulsekit.operators import boosting
from pulsekit.operators.boosting import fit_boosted_trees
from pulsekit.operators.filling import filled
from pulsekit.plans import clean_survey as C
from pulsekit.session import persisted
from pulsekit.survey import FACTORS, INDICATORS, KEY, LABEL
from tests.test_training import newton


def _chance(x, w):
    return 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))


def test_scorecard_points_and_risk(spark, sf001, scratch):
    got = C.build_risk_scorecard(spark, sf001, f"{scratch}/card").collect()
    rules = C.survey_rules(spark, sf001)
    rows = np.array([list(r) for r in C.complete_cohort(spark, sf001).collect()], dtype=float)
    y, x = rows[:, 0], rows[:, 1:]
    w = newton(x, y, intercept=True)
    points = np.zeros_like(x)
    for i, c in enumerate(FACTORS):
        base = rules[c].least if w[i] >= 0 else rules[c].greatest
        points[:, i] = np.floor(w[i] * (x[:, i] - base) / abs(w[FACTORS.index("Age")]) + 0.5)
    expected = {(c, v): ((x[:, i] == v).sum(), points[x[:, i] == v, i][0]) for i, c in enumerate(FACTORS) for v in set(x[:, i])}
    assert {(r["feature"], r["value"]): (r["respondents"], r["points"]) for r in got} == expected
    totals = points.sum(axis=1)
    for r in spark.read.parquet(f"{scratch}/card/risk").collect():
        own = totals == r["total"]
        assert (r["respondents"], r["positives"]) == (own.sum(), y[own].sum())
        assert r["expected_risk"] == pytest.approx(_chance(x[own], w).mean())


def test_both_learners_are_judged_on_the_same_records(spark, sf001):
    logistic, boosted = C.compare_with_boosted_trees(spark, sf001).collect()
    rows = C.split_30_70(C.complete_cohort(spark, sf001, [KEY]), [KEY], 2).select("part", LABEL, *FACTORS).collect()
    test = np.array([r["part"] == "test" for r in rows])
    data = np.array([list(r)[1:] for r in rows], dtype=float)
    y, x = data[:, 0], data[:, 1:]
    p = _chance(x[test], newton(x[~test], y[~test], intercept=True))
    own = y[test]
    wins = np.searchsorted(np.sort(p[own == 0]), p[own == 1]).sum() / ((own == 0).sum() * (own == 1).sum())
    loss = -np.where(own == 1, np.log(p), np.log(1 - p)).mean()
    assert logistic[1:3] == boosted[1:3] == ((~test).sum(), test.sum())
    assert logistic[3:] == pytest.approx((wins, loss), abs=1e-6)
    share = y[~test].mean()
    assert boosted["test_auc"] > wins - 0.02
    assert boosted["test_log_loss"] < -np.where(own == 1, np.log(share), np.log(1 - share)).mean()


def _mixed_rows(spark, n):
    return spark.range(n, numPartitions=3).select(
        (F.xxhash64("id") % 2 + F.col("id") % 7 > 3).cast("double").alias("y"), (F.col("id") % 7).cast("double").alias("a"),
        (F.xxhash64(F.lit("b"), "id") % 2 == 0).cast("double").alias("b"), (F.hash("id") / 1000).alias("c"), F.lit(1.0).alias("d"))


def test_boosted_trees_agree_with_sparks_own(spark):
    rows, factors = _mixed_rows(spark, 3000).persist(), ["a", "b", "c", "d"]
    ours = fit_boosted_trees(rows, "y", factors, 5, 3).scored(rows).collect()
    own = GBTClassifier(labelCol="y", maxIter=5, maxDepth=3, seed=1).fit(VectorAssembler(inputCols=factors, outputCol="features").transform(rows))
    theirs = own.transform(VectorAssembler(inputCols=factors, outputCol="features").transform(rows)).select("y", "probability").collect()
    rows.unpersist()
    assert [r["y"] for r in ours] == [r["y"] for r in theirs]
    assert [r["p"] for r in ours] == pytest.approx([r["probability"][1] for r in theirs], abs=1e-9)


def test_boosted_trees_keep_a_byte_per_answer(spark):
    factors = ["a", "b", "c", "d"]
    rows = _mixed_rows(spark, 2000)
    blocks = boosting._coded(rows, "y", factors, boosting._cuts(rows, factors)).collect()
    assert sum(len(signs) for signs, _ in blocks) == 2000
    assert sum(len(codes) for _, codes in blocks) == 2000 * len(factors)


def test_factors_with_many_values_are_cut_into_like_shares(spark):
    rows = _mixed_rows(spark, 20_000)
    (cuts,) = boosting._cuts(rows, ["c"])
    shares = np.bincount(np.searchsorted(cuts, [r["c"] for r in rows.select("c").collect()])) / 20_000
    assert len(shares) == boosting.RANGES and shares == pytest.approx(1 / boosting.RANGES, abs=0.003)


def test_filling_beats_the_most_frequent_answer(spark, sf001):
    rules = C.survey_rules(spark, sf001)
    binary = [c for c in FACTORS if rules[c].kind == "binary"]
    whole = C.cleaned_current(spark, sf001, [KEY, *INDICATORS])
    # Hides a fifth of the answers that are known.
    hidden = whole.withColumns({c: F.when(F.xxhash64(F.lit(c), KEY) % 5 != 0, F.col(c)) for c in FACTORS})
    with persisted(hidden) as rows:
        guesses = filled(rows, FACTORS, rules)
        both = guesses.alias("g").join(whole.alias("w"), KEY)
        wrong = both.select(*[
            F.count_if(F.array_contains("g.filled", c) & (F.col(f"g.{c}") != F.col(f"w.{c}"))).alias(c) for c in binary]).first()
        often = rows.select(*[F.mode(c).alias(c) for c in binary]).first()
        mode_wrong = both.select(*[
            F.count_if(F.array_contains("g.filled", c) & (F.lit(often[c]) != F.col(f"w.{c}"))).alias(c) for c in binary]).first()
        kept = guesses.alias("g").join(rows.alias("h"), KEY).where(" OR ".join(
            [f"(h.{c} IS NOT NULL AND NOT g.{c} <=> h.{c})" for c in INDICATORS] + [f"g.{c} IS NULL" for c in FACTORS]))
        assert kept.count() == 0
        assert C.cleaning.cleaned_with_changes(guesses.drop("filled"), rules).where("size(cleared) > 0").count() == 0
    assert sum(wrong) < sum(mode_wrong), (sum(wrong), sum(mode_wrong))


def test_filling_small_tables(spark):
    rows = [(1, None, 2.0, None), (2, 1.0, None, None), (3, None, None, None)]
    got = filled(spark.createDataFrame(rows, "id int, a double, b double, c double"), ["a", "b", "c"], {}).collect()
    assert [tuple(r) for r in got] == [(1, 1.0, 2.0, None, ["a"]), (2, 1.0, 2.0, None, ["b"]), (3, 1.0, 2.0, None, ["a", "b"])]
    empty = spark.createDataFrame([], "id int, a double")
    assert filled(empty, ["a"], {}).count() == 0
