"""Intake events: submissions (upserts) and withdrawals (deletes) from sites.

An event's ``op`` is trimmed and lower-cased; it is valid when it is
``delete``, or ``upsert`` with a payload that is a JSON object.  The payload is
parsed once with ``from_json`` into text fields (a corrupt-record column
catches truncated text, ``null`` and non-objects); each indicator is then a
JSON number or decimal text as its value, the text ``NaN`` as NaN, and
anything else as null.  Copies of an event differ only in ``arrival_ts``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsekit.functions.values import parse_payload_value
from pulsekit.survey import INDICATORS

INTAKE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("respondent_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("schema_version", T.IntegerType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

_CORRUPT = "_unreadable"
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in INDICATORS] + [T.StructField(_CORRUPT, T.StringType())]
)

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def normalised_op(op: Column) -> Column:
    return F.lower(F.trim(op))


def judge_events(events: DataFrame) -> DataFrame:
    """Add ``op_norm``, ``reason`` (null when valid) and the parsed indicators.

    Deletes carry null indicators.  Other columns of ``events`` are kept.
    """
    parsed = F.from_json("payload", PAYLOAD_SCHEMA, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"})
    df = events.withColumn("op_norm", normalised_op(F.col("op"))).withColumn("_p", parsed)
    readable = F.col("_p").isNotNull() & F.col(f"_p.{_CORRUPT}").isNull()
    reason = (
        F.when(~F.col("op_norm").isin("upsert", "delete"), F.lit("unknown_op"))
        .when((F.col("op_norm") == "upsert") & ~F.coalesce(readable, F.lit(False)), F.lit("unreadable_payload"))
    )
    is_upsert = F.col("op_norm") == "upsert"
    values = [F.when(is_upsert, parse_payload_value(F.col(f"_p.{c}"))).alias(c) for c in INDICATORS]
    return df.select(*events.columns, "op_norm", reason.alias("reason"), *values)


def event_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def close_micros(ts: Column, allowance_hours: int = 48) -> Column:
    """Microsecond instant when the event's day closes: day end plus the allowance."""
    day = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return (day + 1) * F.lit(MICROS_PER_DAY) + F.lit(allowance_hours * MICROS_PER_HOUR)


def lateness(first_arrivals: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Add ``day``, ``late`` and ``hours_late`` to events at their earliest arrival."""
    over = F.unix_micros("arrival_ts") - close_micros(F.col("event_ts"), allowance_hours)
    return first_arrivals.select(
        "*", event_day(F.col("event_ts")).alias("day"), (over > 0).alias("late"),
        (over.cast("double") / F.lit(float(MICROS_PER_HOUR))).alias("hours_late"),
    )


def daily_counts(first_arrivals: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Events per site and day that arrived within the allowance, by operation."""
    on_time = lateness(first_arrivals, allowance_hours).where(~F.col("late"))
    op = normalised_op(F.col("op"))

    def cnt(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return on_time.groupBy("site_code", "day").agg(
        F.count(F.lit(1)).alias("events"),
        cnt(op == "upsert").alias("upserts"),
        cnt(op == "delete").alias("deletes"),
        cnt(~op.isin("upsert", "delete")).alias("others"),
    )


def late_events(first_arrivals: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Events whose earliest arrival is after their day's allowance, with hours late."""
    return lateness(first_arrivals, allowance_hours).where(F.col("late")).select(
        "event_id", "site_code", "event_ts", "arrival_ts", "hours_late"
    )
