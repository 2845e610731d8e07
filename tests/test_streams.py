"""Streams: restart from a checkpoint, exactly-once output, batch-equal results."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsekit.plans import file_jobs, stream_jobs
from pulsekit.plans import survey_reports as S
from pulsekit.sources import csv_lines, intake
from pulsekit.operators.reports import first_arrivals
from pulsekit.streaming import csv_stream, intake_stream


def _land(df, folder, n, order_col):
    """Write ``df`` into ``n`` landing files in ``order_col`` order (one file per slice)."""
    # Test-sized input: a global ordering window is fine here.
    ranked = df.withColumn("_slice", F.ntile(n).over(Window.orderBy(order_col)))
    for i in range(1, n + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def test_intake_stream_restart_matches_batch(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/intake_events.parquet")
    landing = f"{scratch}/landing"
    _land(events, landing, 6, "arrival_ts")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    q = intake_stream.run_first_arrivals(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    # A second start from the same checkpoint sees no new files and adds no output.
    before = spark.read.parquet(f"{out}/changes").count()
    q2 = intake_stream.run_first_arrivals(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=2)
    q2.awaitTermination()
    assert spark.read.parquet(f"{out}/changes").count() == before
    table = intake_stream.read_event_table(spark, out)
    batch = first_arrivals(events)
    got = {r["event_id"]: (r["arrival_ts"], r["copies"]) for r in table.collect()}
    want = {r["event_id"]: (r["arrival_ts"], r["copies"]) for r in batch.collect()}
    assert got == want
    counts = {(r["site_code"], r["day"]): (r["events"], r["upserts"], r["deletes"], r["others"])
              for r in intake_stream.read_daily_counts(spark, out).collect()}
    expected = {(r["site_code"], r["day"]): (r["events"], r["upserts"], r["deletes"], r["others"])
                for r in intake.daily_counts(batch).collect()}
    assert counts == expected
    late = intake_stream.read_late_events(spark, out)
    assert late.count() == late.select("event_id").distinct().count()
    assert {r["event_id"] for r in late.collect()} == {r["event_id"] for r in intake.late_events(batch).collect()}
    prev = {r["site_code"]: (r["labelled"], r["positives"]) for r in intake_stream.read_prevalence(spark, out).collect()}
    want_prev = {r["site_code"]: (r["labelled"], r["positives"])
                 for r in intake_stream.labelled_by_site(batch).collect()}
    assert prev == want_prev
    valid = intake_stream.read_valid_submissions(spark, out)
    judged = intake.judge_events(batch)
    assert valid.count() == judged.where("reason IS NULL").count() == valid.select("event_id").distinct().count()
    quarantined = intake_stream.read_quarantine(spark, out)
    assert quarantined.count() == judged.where("reason IS NOT NULL").count()


def test_stream_reports_partition_events(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/intake_events.parquet")
    firsts = first_arrivals(events)
    counted = intake.daily_counts(firsts).agg(F.sum("events")).first()[0]
    late = intake.late_events(firsts).count()
    assert counted + late == firsts.count()
    assert intake.late_events(firsts).where(F.col("hours_late") <= 0).count() == 0
    counts = intake.daily_counts(firsts)
    assert counts.where(F.col("events") != F.col("upserts") + F.col("deletes") + F.col("others")).count() == 0


def test_csv_stream_equals_batch_ingest(spark, sf001, scratch):
    lines = file_jobs.csv_table(spark, sf001)
    landing = f"{scratch}/csv_landing"
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{landing}/f{i:03d}")
    out, ckpt = f"{scratch}/csv_out", f"{scratch}/csv_ckpt"
    csv_stream.run_csv_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    csv_stream.run_csv_ingest(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = csv_stream.read_survey_table(spark, out)
    batch = file_jobs.ingest_survey_csv(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_ingest_rerun_skips_ingested_files(spark, sf001, scratch):
    lines = file_jobs.csv_table(spark, sf001)
    out = f"{scratch}/ingest"
    first = file_jobs.ingest_csv_files(spark, lines, out).count()
    rows = spark.read.parquet(f"{out}/rows").count()
    again = file_jobs.ingest_csv_files(spark, lines, out).count()
    assert first == again and spark.read.parquet(f"{out}/rows").count() == rows
    assert os.path.isdir(f"{out}/quarantine")


def test_ingest_after_a_stopped_run_repeats_nothing(spark, sf0001, scratch):
    """Rows of a run that never recorded its files (a made-up leftover here) do not count."""
    lines = file_jobs.csv_table(spark, sf0001)
    out = f"{scratch}/stopped"
    rows, _ = csv_lines.parse_lines(lines)
    rows.withColumn("respondent_id", F.col("respondent_id") + 10**9).write.parquet(f"{out}/rows/run=run-stopped")
    found = file_jobs.ingest_csv_files(spark, lines, out)
    assert found.count() and found.exceptAll(file_jobs.ingest_survey_csv(spark, sf0001)).count() == 0


def test_stream_upsert_equals_batch_merge(spark, sf001):
    streamed = stream_jobs.stream_intake_upsert(spark, sf001)
    batch = S.merge_intake_batch(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_events_far_from_their_time_are_kept(spark, sf001, scratch):
    """Made-up events 94 days behind and 200 days ahead, in later files and after a restart."""
    base = spark.read.parquet(f"{sf001}/intake_events.parquet").limit(30).withColumn("event_id", F.col("event_id") + 10**9)
    landing, out, ckpt = f"{scratch}/far", f"{scratch}/far_out", f"{scratch}/far_ckpt"
    for part, days in enumerate([0, 200, -94, 0]):
        shift = F.make_dt_interval(F.lit(days))
        moved = base.withColumn("event_ts", F.col("event_ts") + shift).withColumn("event_id", F.col("event_id") + 10**6 * min(part, 2))
        moved.coalesce(1).write.parquet(f"{landing}/part{part}")
        if part in (1, 3):
            intake_stream.run_first_arrivals(spark, f"{landing}/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    events = spark.read.parquet(f"{landing}/*")
    table = intake_stream.read_event_table(spark, out)
    assert table.count() == events.select("event_id").distinct().count()
    assert table.agg(F.sum("copies")).first()[0] == events.count()


def test_scoring_stream_emits_each_event_once_across_restarts(spark, sf001, scratch):
    from pulsekit.operators.models import model_specs, newest_model_id
    from pulsekit.streaming import scoring_stream

    events = spark.read.parquet(f"{sf001}/intake_events.parquet")
    staged = f"{scratch}/staged_scores"
    _land(events, staged, 4, "arrival_ts")
    models = spark.read.parquet(f"{sf001}/models.parquet")
    spec = model_specs(models, [newest_model_id(models, "diseases")])[0]
    landing, out, ckpt = f"{scratch}/landing_scores", f"{scratch}/scores", f"{scratch}/scores_ckpt"
    parts = sorted(os.listdir(staged))
    for chunk in (parts[:2], parts[2:]):
        for p in chunk:
            spark.read.parquet(f"{staged}/{p}").write.parquet(f"{landing}/{p}")
        scoring_stream.run_scoring(spark, f"{landing}/*", spec, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("event_id").distinct().count()
    want = stream_jobs.stream_score_submissions(spark, sf001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

def _moves(spark, rows):
    """Made-up events: (event_id, site, op, event time, arrival time in hours after it, payload)."""
    frame = spark.createDataFrame(rows, "event_id long, site_code string, op string, event_ts string, hours double, payload string")
    return frame.select(
        "event_id", (F.col("event_id") % 7).alias("respondent_id"), "site_code", "op", F.lit(2).alias("schema_version"),
        F.col("event_ts").cast("timestamp").alias("event_ts"),
        F.timestamp_micros(F.unix_micros(F.col("event_ts").cast("timestamp")) + (F.col("hours") * 3_600_000_000).cast("long")).alias("arrival_ts"),
        "payload",
    )


def test_reading_order_and_restarts_do_not_change_the_reports(spark, scratch):
    """Copies of made-up events arrive in both orders over two runs, on time and late, with other fields on a tie."""
    yes, no = '{"CholCheck": 1, "HeartDiseaseorAttack": 1}', '{"CholCheck": 1, "HeartDiseaseorAttack": 0}'
    early = [(i, "A", "upsert", "2016-03-01 12:00:00", 1.0, yes) for i in range(20)]
    late = [(i, "A", "upsert", "2016-03-01 12:00:00", 200.0, yes) for i in range(20)]
    tied = [(50, "B", "upsert", "2016-03-01 12:00:00", 5.0, no), (50, "A", "merge", "2016-03-01 12:00:00", 5.0, yes)]
    alone = [(60, "B", "delete", "2016-03-02 12:00:00", 99.0, None), (61, "C", "upsert", "2016-03-02 12:00:00", 1.0, no)]
    files = [_moves(spark, late[:10] + early[10:] + tied[:1] + alone[:1]), _moves(spark, early[:10] + late[10:] + tied[1:] + alone[1:])]
    results = []
    for name, order in (("forth", files), ("back", files[::-1])):
        landing, out, ckpt = (f"{scratch}/{name}_{x}" for x in ("landing", "out", "ckpt"))
        for i, part in enumerate(order):
            part.coalesce(1).write.parquet(f"{landing}/part{i}")
            intake_stream.run_first_arrivals(spark, f"{landing}/*", out, ckpt).awaitTermination()
        results.append([sorted(map(str, read(spark, out).collect())) for read in (
            intake_stream.read_daily_counts, intake_stream.read_late_events, intake_stream.read_prevalence,
            intake_stream.read_valid_submissions, intake_stream.read_quarantine, intake_stream.read_event_table)])
    assert results[0] == results[1]
    events = first_arrivals(files[0].unionByName(files[1]))
    expected = [intake.daily_counts(events), intake.late_events(events)]
    assert results[0][:2] == [sorted(map(str, df.collect())) for df in expected]
    assert len(results[0][1]) == 1 and len(results[0][4]) == 1


def test_registered_streams_resume_from_their_folder(spark, sf0001, scratch):
    jobs = [stream_jobs.stream_intake_dedupe, stream_jobs.stream_intake_validate, stream_jobs.stream_intake_upsert,
            stream_jobs.stream_daily_intake_counts, stream_jobs.stream_late_events, stream_jobs.stream_running_prevalence_by_site]
    for job in jobs:
        work = f"{scratch}/{job.__name__}"
        first = sorted(map(str, job(spark, sf0001, work).collect()))
        files = sum(len(names) for *_, names in os.walk(f"{work}/out"))
        assert first and sorted(map(str, job(spark, sf0001, work).collect())) == first
        assert sum(len(names) for *_, names in os.walk(f"{work}/out")) == files


def test_stored_survey_equals_the_batch_merge_after_every_batch(spark, sf0001, scratch):
    from pulsekit.operators.merge import merge_events
    from pulsekit.streaming import survey_stream

    events = spark.read.parquet(f"{sf0001}/intake_events.parquet").limit(90)
    people = spark.read.parquet(f"{sf0001}/respondents.parquet")
    # Latest events first, so older ones come after a withdrawal; the last file touches one respondent only.
    staged, landing, out, ckpt = (f"{scratch}/{x}" for x in ("staged", "landing", "out", "ckpt"))
    _land(events.withColumn("order", -F.unix_micros("event_ts")), staged, 3, "order")
    events.limit(1).withColumn("order", F.lit(0).cast("long")).withColumn("event_id", F.lit(10**12)).coalesce(1).write.parquet(f"{staged}/part004")
    for i in range(1, 5):
        spark.read.parquet(f"{staged}/part{i:03d}").drop("order").write.parquet(f"{landing}/part{i:03d}")
        before = set(survey_stream.survey_store(spark, out)._folders().values())
        survey_stream.run_survey_upserts(spark, f"{landing}/*", people, out, ckpt, max_files_per_trigger=1).awaitTermination()
        seen = spark.read.parquet(f"{landing}/*")
        expected = merge_events(people, intake.judge_events(first_arrivals(seen)))
        found = survey_stream.read_survey(spark, out)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.select(found.columns).collect()))
    after = set(survey_stream.survey_store(spark, out)._folders().values())
    assert len(after - before) == 1 and len(after) > 20
