"""Structured Streaming over intake events, whatever order their copies arrive in.

The core reads the landing folder of intake event files as a stream and keeps, per
``event_id``, the first copy (least ``arrival_ts``, then ``event_ts``, ``site_code``
and ``op``) and the number of copies.  The state is a streaming aggregation keyed
by ``event_id`` alone and has no watermark, so an event counts however late or
early its timestamp is.  It holds only the fields that the chosen outputs need.
State grows with the number of distinct events; it is spread over the shuffle
partitions, and the RocksDB state store keeps it on disk.

Files may be read in any order, so a batch can bring an earlier copy of an event
that was reported before.  That batch then writes a correction: sums get the old
copy's share with the opposite sign, and rows of single events are listed in
``replaced/``, which takes them back when the output is read.

Every batch writes into its own ``batch=<id>`` folders and overwrites them, so a
batch replayed after a failure replaces its own output: together with the
checkpoint this is exactly-once output across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly, is_binary_label
from pulsekit.operators.records import latest_by
from pulsekit.operators.reports import COPY_ORDER
from pulsekit.session import read_if_written
from pulsekit.sources.intake import INTAKE_SCHEMA, daily_counts, judge_events, late_events
from pulsekit.survey import COHORT_FLAG, INDICATORS, LABEL

#: Outputs besides the event changes, and the fields each needs of an event's first copy.
OUTPUTS = {
    "day_counts": [],
    "late": [],
    "prevalence": ["labelled", "positive"],
    "valid": ["respondent_id", "payload"],
    "quarantine": ["respondent_id", "payload"],
}
COUNTS = ["events", "upserts", "deletes", "others"]


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Intake event files under ``source`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(INTAKE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def with_outcome(events: DataFrame) -> DataFrame:
    """Add ``labelled`` (a valid upsert of a cholesterol-checked respondent with a 0/1 label) and ``positive``."""
    judged = judge_events(events)
    labelled = F.col("reason").isNull() & (F.col("op_norm") == "upsert") & exactly(COHORT_FLAG, 1.0) & is_binary_label(LABEL)
    return judged.select(*events.columns, labelled.alias("labelled"), (labelled & exactly(LABEL, 1.0)).alias("positive"))


def sum_by_site(events: DataFrame) -> DataFrame:
    """Per site: labelled submissions and positives among them."""
    return events.where("labelled").groupBy("site_code").agg(
        F.count(F.lit(1)).alias("labelled"), F.sum(F.col("positive").cast("long")).alias("positives")
    )


def labelled_by_site(events: DataFrame) -> DataFrame:
    """Per site: valid upserts of cholesterol-checked respondents with a 0/1 label, and positives."""
    return sum_by_site(with_outcome(events))


def first_copies(events: DataFrame, fields: list[str]) -> DataFrame:
    """Per event: the first copy's fields and the copy count, as a streaming aggregation.

    ``seen_ts`` is the timestamp of the micro-batch that brought the first copy
    (``current_timestamp`` is fixed per batch and replayed with it), ``first_seen``
    that of the batch that brought any copy, and ``batch_ts`` that of the batch
    emitting the row, so a batch can tell new, changed and repeated events apart.
    """
    kept = [*COPY_ORDER, *fields, "seen_ts"]
    return (
        events.withColumn("seen_ts", F.current_timestamp())
        .groupBy("event_id")
        .agg(F.min(F.struct(*kept)).alias("c"), F.count(F.lit(1)).alias("copies"), F.min("seen_ts").alias("first_seen"))
        .select("event_id", *[F.col(f"c.{f}").alias(f) for f in kept], "copies", "first_seen", F.current_timestamp().alias("batch_ts"))
    )


def _submissions(events: DataFrame) -> DataFrame:
    judged = judge_events(events)
    return judged.where(F.col("reason").isNull()).select(
        "event_id", "respondent_id", "site_code", F.col("op_norm").alias("op"), "event_ts", "arrival_ts", *INDICATORS, "seen_ts"
    )


def _rejected(events: DataFrame) -> DataFrame:
    judged = judge_events(events)
    return judged.where(F.col("reason").isNotNull()).select(
        "event_id", "respondent_id", "site_code", "op", "event_ts", "arrival_ts", "reason", "seen_ts"
    )


def _writer(out_dir: str, outputs: list[str], allowance_hours: int):
    def late(events: DataFrame) -> DataFrame:
        return late_events(events, allowance_hours).join(events.select("event_id", "seen_ts"), "event_id")

    sums: dict[str, tuple[Callable[[DataFrame], DataFrame], list[str]]] = {
        "day_counts": (lambda events: daily_counts(events, allowance_hours), COUNTS),
        "prevalence": (sum_by_site, ["labelled", "positives"]),
    }
    rows = {"late": late, "valid": _submissions, "quarantine": _rejected}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def write(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")

        write(batch, "changes")
        written = spark.read.schema(batch.schema).parquet(f"{out_dir}/changes/batch={batch_id}")
        current = written.where("seen_ts = batch_ts")
        changed = current.where("first_seen < batch_ts").select("event_id", "first_seen")
        since = changed.agg(F.min("first_seen")).first()[0] if outputs else None
        old = None
        if since is not None:
            earlier = spark.read.parquet(f"{out_dir}/changes").where((F.col("batch") < batch_id) & (F.col("batch_ts") >= F.lit(since)))
            old = latest_by(earlier.join(changed.select("event_id"), "event_id", "left_semi"), ["event_id"], ["batch"])
            write(old.select("event_id", "seen_ts"), "replaced")
        for name in outputs:
            if name in rows:
                write(rows[name](current), name)
                continue
            summed, columns = sums[name]
            delta = summed(current)
            if old is not None:
                delta = delta.unionByName(summed(old).withColumns({c: -F.col(c) for c in columns}))
            write(delta, name)
    return write_batch


def run_first_arrivals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, allowance_hours: int = 48, outputs: list[str] | None = None):
    """Start (or resume) the intake stream; returns the StreamingQuery.

    Every batch writes the events it changed (``changes/``) and the chosen
    ``outputs``, all by default: changes of the daily counts (``day_counts/``),
    events that arrived after their day closed (``late/``), changes of the
    per-site labelled and positive submissions (``prevalence/``), the valid
    submissions (``valid/``) and the others with their reason (``quarantine/``).
    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    outputs = list(OUTPUTS) if outputs is None else outputs
    fields = ["respondent_id", *dict.fromkeys(f for name in outputs for f in OUTPUTS[name] if f != "respondent_id")]
    events = event_stream(spark, source, max_files_per_trigger)
    if "labelled" in fields:
        events = with_outcome(events)
    writer = (first_copies(events, fields).writeStream.outputMode("update").foreachBatch(_writer(out_dir, outputs, allowance_hours))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_event_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The event table a stream has built so far: the latest change per event."""
    changes = spark.read.parquet(f"{out_dir}/changes").drop("first_seen", "batch_ts", "seen_ts")
    return latest_by(changes, ["event_id"], ["batch"]).drop("batch")


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (site, day): the sum of what every batch added and took back."""
    deltas = spark.read.parquet(f"{out_dir}/day_counts")
    sums = deltas.groupBy("site_code", "day").agg(*[F.sum(c).cast("long").alias(c) for c in COUNTS])
    return sums.where("events > 0")


def read_prevalence(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running prevalence per site, from the sums of what every batch added and took back."""
    deltas = spark.read.parquet(f"{out_dir}/prevalence")
    sums = deltas.groupBy("site_code").agg(
        F.sum("labelled").cast("long").alias("labelled"), F.sum("positives").cast("long").alias("positives")
    )
    return sums.where("labelled > 0").withColumn("prevalence", F.col("positives") / F.col("labelled"))


def _standing_rows(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """An output's rows of single events, without those that an earlier copy replaced."""
    rows, replaced = spark.read.parquet(f"{out_dir}/{name}"), read_if_written(spark, f"{out_dir}/replaced")
    if replaced is not None:
        rows = rows.join(replaced.drop("batch"), ["event_id", "seen_ts"], "left_anti")
    return rows.drop("batch", "seen_ts")


def read_valid_submissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Valid events as typed submissions, each once."""
    return _standing_rows(spark, out_dir, "valid")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events with an unknown op or unreadable payload, with the reason, each once."""
    return _standing_rows(spark, out_dir, "quarantine")


def read_late_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events that arrived after their day closed, each once."""
    return _standing_rows(spark, out_dir, "late")
