"""Streaming jobs: run a stream over a data folder's landing files to completion.

Each job processes every file present and returns the report over what the stream
wrote.  Output and progress go to the folder ``work`` (a new one under the work
root by default); a job that gets the folder of an earlier run resumes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekit.operators.models import model_specs, newest_model_id
from pulsekit.operators.records import VERSION
from pulsekit.session import new_work_dir
from pulsekit.sources.tables import landing_glob, read_table
from pulsekit.streaming import csv_stream, intake_stream, scoring_stream, survey_stream
from pulsekit.survey import INDICATORS, KEY


def run_intake_stream(spark: SparkSession, source: str, outputs: list[str], work: str | None = None,
                      max_files_per_trigger: int | None = None) -> str:
    """Run the intake stream over ``source`` for some of its outputs; returns its output folder."""
    work = work or new_work_dir(spark, "intake-stream")
    intake_stream.run_first_arrivals(spark, source, f"{work}/out", f"{work}/checkpoint",
                                     max_files_per_trigger=max_files_per_trigger, outputs=outputs).awaitTermination()
    return f"{work}/out"


def stream_intake_dedupe(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each streamed event once, with its first arrival and number of copies."""
    out = run_intake_stream(spark, landing_glob(data_dir, "intake_events"), [], work)
    return intake_stream.read_event_table(spark, out).select(
        "event_id", "respondent_id", "site_code", "op", "event_ts",
        F.col("arrival_ts").alias("first_arrival_ts"), "copies",
    )


def stream_intake_validate(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Valid streamed events as typed submissions; invalid ones go to the stream's quarantine."""
    out = run_intake_stream(spark, landing_glob(data_dir, "intake_events"), ["valid", "quarantine"], work)
    return intake_stream.read_valid_submissions(spark, out)


def stream_intake_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The stored survey table, kept current by the streamed submissions and withdrawals."""
    work = work or new_work_dir(spark, "survey-stream")
    respondents = read_table(spark, data_dir, "respondents").select(KEY, VERSION, "site_code", *INDICATORS)
    survey_stream.run_survey_upserts(spark, landing_glob(data_dir, "intake_events"), respondents,
                                     f"{work}/out", f"{work}/checkpoint").awaitTermination()
    return survey_stream.read_survey(spark, f"{work}/out")


def stream_daily_intake_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streamed events per site and UTC day, closing each day 48 hours after it ends; later ones go to ``late/``."""
    out = run_intake_stream(spark, landing_glob(data_dir, "intake_events"), ["day_counts", "late"], work)
    return intake_stream.read_daily_counts(spark, out)


def stream_late_events(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Streamed events that arrived after their day closed, with hours late."""
    out = run_intake_stream(spark, landing_glob(data_dir, "intake_events"), ["late"], work)
    return intake_stream.read_late_events(spark, out)


def stream_score_submissions(spark: SparkSession, data_dir: str, model_id: int | None = None,
                             work: str | None = None) -> DataFrame:
    """Score each streamed valid upsert of a cholesterol-checked respondent, once per event."""
    models = read_table(spark, data_dir, "models")
    chosen = model_id if model_id is not None else newest_model_id(models, "diseases")
    spec = model_specs(models, [chosen])[0]
    work = work or new_work_dir(spark, "scoring-stream")
    q = scoring_stream.run_scoring(spark, landing_glob(data_dir, "intake_events"), spec,
                                   f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out")


def stream_running_prevalence_by_site(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per site: labelled cholesterol-checked submissions, positives and prevalence, kept as the stream runs."""
    out = run_intake_stream(spark, landing_glob(data_dir, "intake_events"), ["prevalence"], work)
    return intake_stream.read_prevalence(spark, out)


def stream_csv_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """CSV survey lines ingested as a stream; the final table equals the batch ingest."""
    work = work or new_work_dir(spark, "csv-stream")
    q = csv_stream.run_csv_ingest(spark, landing_glob(data_dir, "csv_lines"), f"{work}/out", f"{work}/checkpoint")
    q.awaitTermination()
    return csv_stream.read_survey_table(spark, f"{work}/out")
