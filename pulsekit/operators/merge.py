"""Apply intake submissions and withdrawals to the current survey records.

The merge is one aggregation keyed by ``respondent_id`` over the union of the
delivered survey rows and the valid events.  Each input row carries a
priority tuple ``(source_rank, event_ts, event_id, record_version)``: survey
rows rank 0 and compete on version, events rank 1 and compete on
``(event_ts, event_id)``.  ``max`` of that struct therefore picks the deciding
event when one exists and the current survey record otherwise, with map-side
combining before the single shuffle -- no join, and no respondent ever
gathered whole.  A deciding delete removes the respondent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekit.operators.records import VERSION, latest_by
from pulsekit.survey import INDICATORS, KEY

ORDER = ["rank", "event_ts", "event_id", "version"]


def survey_candidates(respondents: DataFrame) -> DataFrame:
    """Delivered survey rows as candidates for a respondent's record."""
    return respondents.select(
        KEY, F.lit(0).alias("rank"), F.lit(None).cast("timestamp").alias("event_ts"),
        F.lit(None).cast("long").alias("event_id"), F.col(VERSION).alias("version"),
        F.lit("upsert").alias("op_norm"), "site_code", *INDICATORS, F.lit("survey").alias("source"),
    )


def event_candidates(judged_events: DataFrame) -> DataFrame:
    """Valid events as candidates for a respondent's record."""
    return judged_events.where(F.col("reason").isNull()).select(
        KEY, F.lit(1).alias("rank"), "event_ts", "event_id", F.lit(None).cast("int").alias("version"),
        "op_norm", "site_code", *INDICATORS, F.lit("intake").alias("source"),
    )


def deciding(candidates: DataFrame) -> DataFrame:
    """One candidate per respondent, withdrawals included: the one of highest priority."""
    return latest_by(candidates, [KEY], ORDER)


def remaining_records(decided: DataFrame) -> DataFrame:
    """The survey table: every decided respondent who did not withdraw."""
    return decided.where(F.col("op_norm") != "delete").select(
        KEY, "site_code", *INDICATORS, "source", F.col("event_id").alias("last_event_id")
    )


def merge_events(respondents: DataFrame, judged_events: DataFrame) -> DataFrame:
    """The survey table after applying valid events (see module docstring)."""
    return remaining_records(deciding(survey_candidates(respondents).unionByName(event_candidates(judged_events))))
