"""Score intake submissions as they arrive, each event exactly once.

Copies of an event differ only in arrival, and a score depends only on the
payload, so the first copy seen is as good as any.  The stream keeps valid
upserts of cholesterol-checked respondents, drops repeated event ids (one id per
event stays in the state, whatever its timestamp), scores with the model's column expression and appends to the
Parquet file sink, whose commit log and the checkpoint make the output
exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.functions.values import exactly
from pulsekit.operators.models import ModelSpec, score
from pulsekit.sources.intake import judge_events
from pulsekit.streaming.intake_stream import event_stream
from pulsekit.survey import COHORT_FLAG


def scored_submissions(events: DataFrame, spec: ModelSpec) -> DataFrame:
    judged = judge_events(events)
    kept = judged.where(F.col("reason").isNull() & (F.col("op_norm") == "upsert") & exactly(COHORT_FLAG, 1.0))
    return score(kept.dropDuplicates(["event_id"]), spec, ["event_id", "respondent_id"])


def run_scoring(spark: SparkSession, source: str, spec: ModelSpec, out_dir: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                available_now: bool = True):
    """Start (or resume) the scoring stream; returns the StreamingQuery."""
    stream = scored_submissions(event_stream(spark, source, max_files_per_trigger), spec)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
