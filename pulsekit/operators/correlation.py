"""Spearman rank correlation as a distributed aggregation.

Spearman's rho is the Pearson correlation of average ranks (tied values share
the mean of their ranks).  Rows are first counted per ``(group, feature, x, y)``
with map-side combining, and only the distinct pairs go on:

* ``a = 2 * (rows with value <= x) - (rows with value = x) - N`` is twice the
  centred average rank of ``x`` -- an exact integer;
* ``b`` is the same for ``y``;
* ``rho = sum(n*a*b) / sqrt(sum(n*a^2) * sum(n*b^2))``.

Survey answers take few distinct values, so a window per ``(group, feature)``
usually ranks them in one small task.  The pair counts are written before
ranking; if one feature has more than ``PAIRS_AT_ONCE`` distinct pairs, all values
are instead sorted into ranges of about that many, ranked inside each range, and
raised by the rows of the ranges below.  Both ways give the same exact ranks.

Rows with a null or NaN value in either series are kept with weight 0, so
every ``(group, feature)`` seen in the input gets an output row (``n_pairs``
0, ``rho`` null) without joining against a list of expected keys.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.functions.values import is_present
from pulsekit.session import written

# Distinct value pairs of one feature that one task may rank.
PAIRS_AT_ONCE = 1_000_000


def _weighted_pairs(long: DataFrame, part: list[str]) -> DataFrame:
    """Count rows per (part, x, y); invalid pairs keep a zero-weight bucket."""
    ok = is_present("x") & is_present("y")
    return long.select(
        *part,
        F.when(ok, F.col("x")).alias("x"),
        F.when(ok, F.col("y")).alias("y"),
        ok.cast("long").alias("w"),
    ).groupBy(*part, "x", "y").agg(F.sum("w").alias("n"))


def _centred_rank(value: str, part: list[str]) -> Column:
    """Twice the centred average rank of ``value`` within ``part`` (exact)."""
    ordered = Window.partitionBy(*part).orderBy(F.col(value).asc_nulls_first())
    upto = F.sum("n").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same = F.sum("n").over(ordered.rangeBetween(Window.currentRow, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(*part))
    return (F.lit(2) * upto - same - total).cast("double")


def _join_keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a value (a null group is still a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def ranks_by_range(counted: DataFrame, part: list[str], values_at_once: int) -> DataFrame:
    """``(part..., side, value, r)``: twice the centred average rank of every x and y value.

    No task holds all values of a part.  They are sorted into ranges over parts and
    values together, so a large part spans several ranges and small ones share one.
    """
    key = [*part, "side"]
    sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("value")) for side in ("x", "y")]))
    values = (
        counted.where("n > 0").select(*part, "n", sides.alias("v")).select(*part, "v.side", "v.value", "n")
        .groupBy(*key, "value").agg(F.sum("n").alias("m"))
    )
    # Twice as many values as pairs at most; the written column fixes each value's range.
    ranges = 1 + 2 * counted.count() // values_at_once
    ranged = written(values.repartitionByRange(ranges, *key, "value").withColumn("range", F.spark_partition_id()), "value-ranges")
    inside = Window.partitionBy(*key, "range").orderBy("value")
    below = Window.partitionBy(*key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*key, "range").agg(F.sum("m").alias("rows")).select(
        *key, "range", F.coalesce(F.sum("rows").over(below), F.lit(0)).alias("offset"),
        F.sum("rows").over(Window.partitionBy(*key)).alias("total"),
    )
    local = ranged.select("*", F.sum("m").over(inside).alias("upto"))
    r = 2 * (F.col("offset") + F.col("upto")) - F.col("m") - F.col("total")
    return _join_keys_null_safe(local, offsets, [*key, "range"]).select(*key, "value", r.cast("double").alias("r"))


def rank_correlation(long: DataFrame, part: list[str], pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Spearman rho per ``part`` from a long frame of ``(part..., x, y)`` rows.

    Returns ``(part..., n_pairs, rho)``; rho is null when fewer than two valid
    pairs remain or either series is constant, and clipped to [-1, 1] against
    rounding.
    """
    counted = written(_weighted_pairs(long, part), "pair-counts")
    largest = counted.groupBy(*part).count().agg(F.max("count")).first()[0] or 0
    if largest > pairs_at_once:
        ranks = ranks_by_range(counted, part, pairs_at_once)
        ranked = counted
        for side, out in (("x", "a"), ("y", "b")):
            own = ranks.where(F.col("side") == side).select(*part, F.col("value").alias(side), F.col("r").alias(out))
            ranked = _join_keys_null_safe(ranked, own, [*part, side], "left")
        ranked = ranked.select(*part, "n", "a", "b")
    else:
        ranked = counted.select(
            *part, "n", _centred_rank("x", part).alias("a"), _centred_rank("y", part).alias("b")
        )
    n = F.col("n").cast("double")
    sums = ranked.groupBy(*part).agg(
        F.sum("n").alias("n_pairs"),
        F.sum(n * F.col("a") * F.col("b")).alias("sab"),
        F.sum(n * F.col("a") * F.col("a")).alias("saa"),
        F.sum(n * F.col("b") * F.col("b")).alias("sbb"),
    )
    rho = F.when(
        (F.col("saa") > 0) & (F.col("sbb") > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")))),
    )
    return sums.select(*part, F.col("n_pairs").cast("long").alias("n_pairs"), rho.alias("rho"))


def spearman(df: DataFrame, x: str, y: str, by: list[str] | None = None) -> DataFrame:
    """Spearman rho of two columns, optionally per group: ``(by..., n_pairs, rho)``."""
    by = by or []
    long = df.select(*by, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    return rank_correlation(long, by)


def spearman_screen(
    df: DataFrame, label: str, features: list[str], by: list[str] | None = None, pairs_at_once: int = PAIRS_AT_ONCE
) -> DataFrame:
    """Rho of each feature against the label: ``(by..., feature, n_pairs, rho)``.

    The table is unpivoted once, so all features share one scan and one plan.
    """
    by = by or []
    long = df.select(
        *by, F.col(label).cast("double").alias("y"), *[F.col(c).cast("double").alias(c) for c in features]
    ).unpivot([*by, "y"], features, "feature", "x")
    return rank_correlation(long, [*by, "feature"], pairs_at_once)


def correlation_matrix(df: DataFrame, columns: list[str], pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Rho for every unordered pair of columns: ``(feature_a, feature_b, n_pairs, rho)``.

    Pairs follow case-sensitive name order (``feature_a < feature_b``).  Each
    row's values go into one array; exploding a pair index and looking both
    values up by position turns the row into one entry per pair.  The plan's
    size does not grow with the number of pairs (an unrolled projection per
    pair would make code generation itself the bottleneck), and the partial
    aggregation of the pair count collapses the entries inside the same stage.
    """
    names = sorted(columns)
    pairs = list(combinations(names, 2))
    first = F.array(*[F.lit(names.index(a) + 1) for a, _ in pairs])
    second = F.array(*[F.lit(names.index(b) + 1) for _, b in pairs])
    values = F.array(*[F.col(c).cast("double") for c in names])
    k = F.col("k") + 1
    long = df.select(values.alias("v"), F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("k")).select(
        "k", F.element_at("v", F.element_at(first, k)).alias("x"), F.element_at("v", F.element_at(second, k)).alias("y")
    )
    out = rank_correlation(long, ["k"], pairs_at_once)
    label_a = F.array(*[F.lit(a) for a, _ in pairs])
    label_b = F.array(*[F.lit(b) for _, b in pairs])
    return out.select(
        F.element_at(label_a, k).alias("feature_a"), F.element_at(label_b, k).alias("feature_b"), "n_pairs", "rho"
    )
