"""Keep the stored survey table current with a stream of submissions and withdrawals.

The table starts from the current survey records.  Every micro-batch then decides
anew only the respondents it names, and rewrites only the parts of the table that
hold them.  A respondent's latest valid event wins, by its own time and id, so
late or repeated deliveries change nothing; a withdrawal stays in the table as a
mark, so that older events cannot bring the respondent back.  Copies of an event
may arrive at any time, but are taken to differ only in their arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pulsekit.operators.merge import deciding, event_candidates, remaining_records, survey_candidates
from pulsekit.operators.reports import first_arrivals
from pulsekit.session import persisted
from pulsekit.sources.intake import judge_events
from pulsekit.sources.keyed_table import KeyedTable
from pulsekit.streaming.intake_stream import event_stream
from pulsekit.survey import KEY


def survey_store(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, f"{out_dir}/table", KEY, deciding)


def run_survey_upserts(spark: SparkSession, source: str, respondents: DataFrame, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) applying intake events to the table in ``out_dir``; returns the StreamingQuery.

    Invalid events go to ``quarantine/``, with their reason.
    """
    table = survey_store(spark, out_dir)
    if not table.exists():
        table.update(survey_candidates(respondents), step=-1)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(judge_events(first_arrivals(batch))) as judged:
            rejected = judged.where("reason is not null").select("event_id", "arrival_ts", "op", "reason")
            rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
            survey_store(batch.sparkSession, out_dir).update(event_candidates(judged), step=batch_id)

    writer = (event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_survey(spark: SparkSession, out_dir: str) -> DataFrame:
    """The survey table as it stands after the last finished batch."""
    return remaining_records(survey_store(spark, out_dir).read())
