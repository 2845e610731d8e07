"""Sparse encodings, LibSVM lines and their round trip through Spark's reader."""

from __future__ import annotations

from pulsekit.operators import encode
from pulsekit.plans.export_jobs import write_libsvm_export
from pulsekit.survey import HASHED_INPUTS

EDGES = [
    (1, 1.0, 1.0, 2.0, "1.0 1:2.0 2:1.0"),
    (2, 0.0, 0.0, 0.0, "0.0"),
    (3, 1.0, 1.0, 0.0, "1.0 2:1.0"),
    (4, 0.0, -1.0, 1.0, "0.0 1:1.0"),
    (5, 0.0, float("nan"), 1.0, "0.0 1:1.0"),
    (6, 0.0, None, 2.0, "0.0 1:2.0"),
    (7, 1.9, 0.0, 1.0, "1.0 1:1.0"),
]


def _edges(spark):
    rows = [(k, y, s, d) for k, y, s, d, _ in EDGES] + [(8, 2.0, 1.0, 1.0), (9, None, 1.0, 1.0), (10, float("nan"), 0.0, 0.0)]
    return spark.createDataFrame(rows, "respondent_id long, HeartDiseaseorAttack double, Stroke double, Diabetes double")


def test_lines_follow_name_order_and_drop_non_positive(spark):
    lines, quarantine = encode.libsvm_lines(_edges(spark), ["Diabetes", "Stroke"], ["respondent_id"])
    got = {r["respondent_id"]: r["line"] for r in lines.collect()}
    assert got == {k: line for k, *_, line in EDGES}
    reasons = {r["respondent_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {8: "non_binary_label", 9: "missing_label", 10: "missing_label"}


def test_labeled_arrays(spark):
    out = {r["respondent_id"]: r for r in encode.labeled_arrays(_edges(spark), ["Diabetes", "Stroke"], ["respondent_id"]).collect()}
    assert out[1]["slots"] == [0, 1] and out[1]["values"] == [2.0, 1.0]
    assert out[2]["slots"] == [] and out[2]["num_features"] == 2
    assert out[7]["label"] == 1.0 and 8 not in out and 9 not in out


def test_export_round_trip_keeps_width(spark, scratch):
    rows = _edges(spark).repartition(3)
    keyed = write_libsvm_export(spark, rows, ["Diabetes", "Stroke"], f"{scratch}/exp")
    assert keyed.count() == len(EDGES)
    back = spark.read.format("libsvm").option("numFeatures", 2).load(f"{scratch}/exp/libsvm")
    vecs = sorted((r["label"], tuple(r["features"].toArray())) for r in back.collect())
    want = sorted((1.0 if line.startswith("1") else 0.0,
                   tuple(float(dict(t.split(":") for t in line.split()[1:]).get(str(i), 0.0)) for i in (1, 2)))
                  for *_, line in EDGES)
    assert vecs == want
    assert all(len(r["features"]) == 2 for r in back.collect())
    try:
        write_libsvm_export(spark, rows, ["Diabetes", "Stroke"], f"{scratch}/exp")
        raise AssertionError("existing export folder was not refused")
    except Exception as e:
        assert "already exists" in str(e) or "PATH_ALREADY_EXISTS" in str(e)


def test_hashed_slots_come_from_the_hasher(spark):
    slots = encode.hashed_slots(spark, HASHED_INPUTS)
    assert slots == {"Diabetes": 88569, "BMI": 126612, "Smoker": 135269, "Stroke": 213529}
    df = spark.createDataFrame([(1, 1.0, 0.0, float("nan"), -2.0, None)],
                               "respondent_id long, HeartDiseaseorAttack double, Diabetes double, BMI double, Smoker double, Stroke double")
    r = encode.hashed_arrays(df, slots, ["respondent_id"]).first()
    assert r["slots"] == [126612, 135269] and r["values"][1] == -2.0 and r["num_features"] == 262144


def test_train_on_exported_folder(spark, sf001, scratch):
    from pulsekit.plans import file_jobs
    from pulsekit.survey import ALL_FEATURES
    file_jobs.export_all_features_libsvm(spark, sf001, out_dir=f"{scratch}/exp")
    out = file_jobs.train_libsvm_folder(spark, f"{scratch}/exp/libsvm", f"{scratch}/model", ALL_FEATURES)
    rows = out.orderBy("slot").collect()
    assert [r["feature"] for r in rows] == ALL_FEATURES
    assert rows[3]["weight"] == 0.0
    assert 0.5 < rows[0]["test_accuracy"] <= 1.0
    assert file_jobs.model_report(spark, f"{scratch}/model").count() == 21
