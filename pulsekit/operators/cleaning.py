"""Cleaning survey answers by the codebook, and releasing them without singling anyone out.

The codebook says for each indicator which range its answers have, which numbers
stand for a missing answer, and whether fractions make sense.  Its few rules
become column expressions, so cleaning is a projection without any join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.session import written
from pulsekit.survey import INDICATORS

# What might single a respondent out, in the order in which a release gives it up.
TRAITS = ["site_code", "survey_year", "Income", "Education", "Age", "Sex"]


@dataclass
class Rule:
    """What the codebook says about one indicator's answers."""

    kind: str
    group: str
    least: float
    greatest: float
    missing_codes: list[float]

    def accepts(self, v: Column) -> Column:
        """Whether the value is a possible answer; NaN counts as above every range."""
        possible = v.between(self.least, self.greatest)
        if self.missing_codes:
            possible = possible & ~v.isin(self.missing_codes)
        if self.kind != "continuous":
            possible = possible & (v == F.rint(v))
        return possible

    def clean(self, v: Column) -> Column:
        """The value, or null where it is no possible answer."""
        return F.when(self.accepts(v), v)


def cleaning_rules(codebook: DataFrame) -> dict[str, Rule]:
    """The codebook's rule of each survey indicator it knows (22 at most)."""
    known = codebook.where(F.col("column_name").isin(INDICATORS)).select(
        "column_name", "kind", "factor_group", "min_value", "max_value", "missing_codes")
    return {name: Rule(kind, group, low, high, list(codes)) for name, kind, group, low, high, codes in known.collect()}


def cleaned(records: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """The records with impossible and missing-code answers turned into null; other columns stay."""
    return records.withColumns({c: rules[c].clean(F.col(c)) for c in records.columns if c in rules})


def names_where(tests: dict[str, Column]) -> Column:
    """The names whose test is true, sorted by code point; an empty array if none is."""
    return F.array_compact(F.array(*[F.when(tests[c], F.lit(c)) for c in sorted(tests)]))


def cleaned_with_changes(records: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """The cleaned records, and in ``cleared`` the indicators that lost their value."""
    indicators = [c for c in records.columns if c in INDICATORS]
    lost = {c: F.col(c).isNotNull() & rules[c].clean(F.col(c)).isNull() if c in rules else F.lit(False)
            for c in indicators}
    return cleaned(records.withColumn("cleared", names_where(lost)), rules).select(*records.columns, "cleared")


def _traits_given_up(records: DataFrame, traits: list[str], k: int) -> DataFrame:
    """``(traits..., given_up)`` for each combination of traits that fewer than ``k`` records share.

    ``given_up`` is the number of traits its records lose; it is null where they are
    withheld.  Combinations that go on to the next step stand for fewer than ``k``
    records each, so a group compared there holds at most one of them per value of
    the trait just given up.
    """
    left = records.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < k)
    left = written(left, "rare-traits").withColumn("given_up", F.lit(None).cast("int"))
    for given_up in range(1, len(traits) + 1):
        # Settled combinations stay out of later groups: they count as a group of their own.
        open_still = F.col("given_up").isNull()
        group = Window.partitionBy(open_still, *[F.when(open_still, F.col(c)) for c in traits[given_up:]],
                                   *[F.when(~open_still, F.col(c)) for c in traits])
        left = left.withColumn("together", F.sum("n").over(group)).withColumn(
            "given_up", F.when(open_still & (F.col("together") >= k), given_up).otherwise(F.col("given_up")))
    return left.select(*traits, "given_up")


def anonymised(records: DataFrame, k: int = 10, traits: list[str] | None = None) -> DataFrame:
    """The records with as many traits nulled as it takes for ``k`` or more to share the rest.

    Records that agree in all traits (null equals null) stay as they are if they
    number at least ``k``.  Those left over give up the first trait and are grouped
    anew among themselves, then the second, and so on.  Fewer than ``k`` that remain
    after the last trait are withheld.
    """
    traits = traits or TRAITS
    rare = _traits_given_up(records, traits, k).select(
        *[F.col(c).alias(f"_{c}") for c in traits], "given_up", F.lit(True).alias("rare"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in traits]
    judged = records.join(rare, same, "left").where(F.col("rare").isNull() | F.col("given_up").isNotNull())
    kept = {c: F.when(F.coalesce("given_up", F.lit(0)) <= i, F.col(c)) for i, c in enumerate(traits)}
    return judged.withColumns(kept).select(*records.columns)
