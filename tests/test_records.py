"""Record resolution laws and the table writers' overwrite rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsekit.operators.records import current_records, dedupe_exact
from pulsekit.plans import file_jobs, survey_reports as S


def test_cohort_laws(spark, sf001):
    cohort = S.cohort_extract(spark, sf001)
    assert cohort.where(F.col("CholCheck") != 1.0).count() == 0
    assert cohort.count() == cohort.select("respondent_id").distinct().count()


def test_dedupe_and_latest_are_idempotent(spark, sf001):
    rows = S.respondents(spark, sf001)
    once = dedupe_exact(rows)
    assert once.count() == once.distinct().count()

    def fingerprint(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()

    assert fingerprint(dedupe_exact(once)) == fingerprint(once)
    latest = current_records(rows)
    assert current_records(latest).exceptAll(latest).count() == 0
    lower = rows.where(F.col("record_version") > 1).withColumn("record_version", F.lit(0))
    assert current_records(latest.unionByName(lower)).exceptAll(latest).count() == 0


def test_jobs_leave_their_tables_and_quarantines(spark, sf001, scratch):
    for job in (S.dedupe_exact_rows, S.cohort_extract):
        table = job(spark, sf001, f"{scratch}/{job.__name__}")
        assert table.count() == spark.read.parquet(f"{scratch}/{job.__name__}").count() > 0
    for job, name in ((S.merge_intake_batch, "survey"), (file_jobs.read_libsvm_files, "vectors"), (file_jobs.ingest_survey_csv, "rows")):
        out = f"{scratch}/{job.__name__}"
        assert job(spark, sf001, out).count() > 0 and spark.read.parquet(f"{out}/{name}").count() > 0
        assert spark.read.parquet(f"{out}/quarantine").where("reason is not null").count() > 0


def test_csv_ingest_skips_files_on_a_rerun(spark, sf0001):
    def line_rows(table):
        folder = next(f for f in table.inputFiles() if "/rows/run=" in f).split("/rows/run=")[0]
        return folder, spark.read.parquet(f"{folder}/rows").count()

    first = line_rows(file_jobs.ingest_survey_csv(spark, sf0001))
    assert line_rows(file_jobs.ingest_survey_csv(spark, sf0001)) == first and first[1] > 0


def test_writers_refuse_existing_tables(spark, sf001, scratch):
    S.write_cohort(spark, sf001, f"{scratch}/cohort")
    with pytest.raises(Exception):
        S.write_cohort(spark, sf001, f"{scratch}/cohort")
    S.write_cohort(spark, sf001, f"{scratch}/cohort", overwrite=True)
    S.write_deduped(spark, sf001, f"{scratch}/deduped")
    assert spark.read.parquet(f"{scratch}/deduped").count() == S.dedupe_exact_rows(spark, sf001).count()


def test_current_records_table_takes_in_later_deliveries(spark, sf0001, scratch):
    table = f"{scratch}/current"
    rows = S.respondents(spark, sf0001)
    for name, own in (("first", "record_version = 1 or respondent_id % 3 = 0"), ("second", "record_version > 1 or respondent_id % 3 = 1")):
        rows.where(own).write.parquet(f"{scratch}/{name}/respondents.parquet")
        found = S.latest_respondent_version(spark, f"{scratch}/{name}", table)
    assert found.columns == rows.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, current_records(rows).collect()))


def test_outputs_are_whole_or_absent(spark, scratch):
    import os

    from pulsekit.session import staged_folder

    os.makedirs(f"{scratch}/kept/other")
    with pytest.raises(FileExistsError), staged_folder(spark, f"{scratch}/kept"):
        raise AssertionError("an existing folder was accepted")
    with pytest.raises(ZeroDivisionError), staged_folder(spark, f"{scratch}/new") as stage:
        spark.range(3).write.parquet(f"{stage}/a")
        1 / 0
    assert os.listdir(scratch) == ["kept"]
    with staged_folder(spark, f"{scratch}/kept", overwrite=True) as stage:
        spark.range(3).write.parquet(f"{stage}/a")
    assert os.listdir(f"{scratch}/kept") == ["a"]
    assert [os.listdir(f"{scratch}/{f}") for f in os.listdir(scratch) if f.startswith("kept.replaced")] == [["other"]]


def test_jobs_refuse_a_folder_that_holds_anything(spark, sf0001, scratch):
    import os

    from pulsekit.plans import model_reports, training_jobs

    os.makedirs(f"{scratch}/mine/notes")
    for job in (file_jobs.export_all_features_libsvm, training_jobs.export_current_cohort_libsvm, file_jobs.export_and_train_diseases,
                file_jobs.read_libsvm_files, S.merge_intake_batch, model_reports.save_and_reload_model):
        where = "path" if job is model_reports.save_and_reload_model else "out_dir"
        with pytest.raises(FileExistsError):
            job(spark, sf0001, **{where: f"{scratch}/mine"})
    assert os.listdir(f"{scratch}/mine") == ["notes"]
