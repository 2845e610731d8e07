"""Structured Streaming ingest of delivered CSV survey files.

Landing files hold CSV lines (``file_name, line_no, line``), each CSV file
arriving complete in one landing file.  Every micro-batch is parsed with the
batch CSV rules (header join, cell rules, quarantine) by ``foreachBatch`` and
written to ``rows/batch=<id>`` and ``quarantine/batch=<id>``, overwriting
those folders, so a replayed batch never duplicates output; the checkpoint
makes every landing file processed exactly once.  The survey table is the
last line per respondent over all batches, the same as the batch ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.session import persisted
from pulsekit.sources import csv_lines as csv

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def _writer(out_dir: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(csv.judge_lines(batch)) as judged:
            csv.good_rows(judged).write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch_id}")
            csv.malformed_lines(judged).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
    return write_batch


def run_csv_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the CSV ingest stream over ``source``; returns the StreamingQuery."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(_writer(out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_survey_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Survey rows ingested so far: one per respondent, last line wins."""
    return csv.resolve_respondents(spark.read.parquet(f"{out_dir}/rows").drop("batch"))
