"""The periods in which each delivered survey record was the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekit.operators.cleaning import names_where
from pulsekit.operators.records import VERSION, dedupe_exact
from pulsekit.survey import INDICATORS, KEY


def record_history(respondents: DataFrame) -> DataFrame:
    """One row per record version that was ever current, with its period and what it changed.

    A version is current from its load until a greater version is loaded.  One that
    was loaded no earlier than a greater version never was.  ``changed`` names the
    indicators that differ from the respondent's row before.
    """
    versions = dedupe_exact(respondents.select(KEY, VERSION, "loaded_ts", "site_code", "survey_year", *INDICATORS))
    # One sort serves both steps: greater versions stand before a row, the replaced one after it.
    newest_first = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc())
    greater = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    periods = versions.withColumn("valid_to", F.min("loaded_ts").over(greater)).where(
        F.col("valid_to").isNull() | (F.col("loaded_ts") < F.col("valid_to")))
    before = F.lead(F.struct(*INDICATORS)).over(newest_first)
    compared = periods.withColumn("before", before)
    differs = {c: F.col("before").isNotNull() & ~F.col(c).eqNullSafe(F.col(f"before.{c}")) for c in INDICATORS}
    return compared.select(
        KEY, VERSION, F.col("loaded_ts").alias("valid_from"), "valid_to", "site_code", "survey_year", *INDICATORS,
        names_where(differs).alias("changed"),
    )
