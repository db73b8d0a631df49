"""Headed CSV files in any column order, and outputs that survive a failed run."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from thoraxkit.plans import metadata_jobs, model_jobs
from thoraxkit.sources import files, headed_csv, versions

SCHEMA = StructType().add("id", "long").add("note", "string").add("size", "double").add("views", "integer")
NOTES = ['a,b "q" \\ \\" end\\', " lead\ttrail \n second\r\nthird\r", "  é 😀 '", '"', "\\", " ", '""', "#058Y", "\n"]


def test_csv_comes_back_exactly_from_any_column_order(spark, tmp_path):
    rows = [(i, note, 1 / (i + 3), -i) for i, note in enumerate(NOTES)] + [(90, "", float("nan"), None), (91, None, None, 7), (91, None, None, 7)]
    table = spark.createDataFrame(rows, SCHEMA)
    headed_csv.write_headed(table.where("id % 2 = 0"), f"{tmp_path}/in/a", "views")
    headed_csv.write_headed(table.where("id % 2 = 1").selectExpr("views", "note", "'more' AS extra", "size", "id"), f"{tmp_path}/in/b")
    loaded, rejected = headed_csv.load_headed(spark, f"{tmp_path}/in", SCHEMA, f"{tmp_path}/out")
    expected = sorted(repr((i, note or None, *rest)) for i, note, *rest in rows)
    assert sorted(repr(tuple(r)) for r in loaded.collect()) == expected
    assert rejected.count() == 0
    headed_csv.write_headed(loaded, f"{tmp_path}/again")
    again, _ = headed_csv.load_headed(spark, f"{tmp_path}/again", SCHEMA, f"{tmp_path}/out2")
    assert sorted(repr(tuple(r)) for r in again.collect()) == expected


def test_faulty_csv_lines_are_set_aside(spark, tmp_path):
    """The faulty lines are made up for the test."""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "some.csv").write_text("views,id,note,size\n1,1,good,2\n1,2,short\n1,3,long,2,3\nx,4,word,2\n1,5.5,fraction,2\n,,,\n")
    (tmp_path / "in" / "narrow.csv").write_text("id,note,size\n6,no views,1\n")
    (tmp_path / "in" / "nothing.csv").write_text("")
    loaded, rejected = headed_csv.load_headed(spark, str(tmp_path / "in"), SCHEMA, f"{tmp_path}/out")
    assert sorted((tuple(r) for r in loaded.collect()), key=repr) == [(1, "good", 2.0, 1), (None, None, None, None)]
    reasons = {(Path(r.file).name, r.line.replace('"', ""), r.reason) for r in rejected.collect()}
    assert reasons == {
        ("some.csv", "1,2,short", "missing or surplus field"),
        ("some.csv", "1,3,long,2,3", "missing or surplus field"),
        ("some.csv", "x,4,word,2", "views is no int"),
        ("some.csv", "1,5.5,fraction,2", "id is no bigint"),
        ("narrow.csv", "6,no views,1", "no column views"),
    }


def test_failed_publishing_leaves_the_splits_before(spark, tmp_path):
    prefix = str(tmp_path / "published")
    good = spark.createDataFrame([(1, "train"), (2, "test")], "n int, split string")
    files.publish_splits(good, prefix)
    with pytest.raises(Exception, match="broken on purpose"):
        files.publish_splits(good.withColumn("n", F.when(F.col("n") == 2, F.raise_error(F.lit("broken on purpose")).cast("int")).otherwise(0)), prefix)
    assert sorted(tuple(r) for r in versions.read_versions(spark, prefix, good.schema).collect()) == [(1, "train"), (2, "test")]
    files.publish_splits(good.where("n = 1"), prefix)
    assert versions.read_versions(spark, prefix, good.schema).count() == 1
    assert versions.read_versions(spark, prefix, good.schema, "1").count() == 2


LINES = "line_id long, image_index string, finding_labels string, patient_id long, patient_age string, patient_gender string, loaded_at timestamp"


def test_versions_keep_images_on_their_side(spark, tmp_path):
    day = [datetime.datetime(2026, 1, d, 12) for d in (1, 2, 3)]
    lines = [(i, f" {i}.png", "Mass", 1, "40", "M", day[0]) for i in range(11)]
    lines += [(20, "3.png", "Edema", 1, "40", "M", day[1]), (21, "4.png", "Mass", 1, "40", "M", day[1]), (22, "new.png", None, 2, None, "F", day[1])]
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    table = spark.createDataFrame(lines, LINES)
    table.where("line_id < 20").write.parquet(f"{base}/study_entries.parquet")
    expected = [(day[0].date(), 11, 11, 0, 8, 3), (day[1].date(), 12, 1, 1, 8, 4)]

    def report():
        return sorted(tuple(r) for r in metadata_jobs.versioned_splits(spark, base, out).collect())

    assert report() == expected[:1]
    schema = StructType.fromDDL(metadata_jobs.SPLIT_COLUMNS)
    sides = {r.image_index: r.split for r in versions.read_versions(spark, out, schema).collect()}
    table.where("line_id >= 20").write.mode("append").parquet(f"{base}/study_entries.parquet")
    assert report() == expected == report()
    now = {r.image_index: (r.split, r.finding_labels) for r in versions.read_versions(spark, out, schema).collect()}
    assert {k: now[k][0] for k in sides} == sides and now["3.png"][1] == "Edema"
    first = versions.read_versions(spark, out, schema, "2026-01-01").collect()
    assert {(r.image_index, r.finding_labels) for r in first} == {(f"{i}.png", "Mass") for i in range(11)}


def test_run_history_grows_by_new_runs(spark, tmp_path):
    base, out = str(tmp_path / "tables"), str(tmp_path / "out")
    columns = "run_id string, trial_id int, epoch int, epochs int, metric string, value double, logged_at timestamp"
    at = datetime.datetime(2026, 1, 1)

    def log(run, *rows):
        spark.createDataFrame([(run, 0, epoch, 3, metric, value, at) for epoch, metric, value in rows], columns).write.mode("append").parquet(f"{base}/tuning_trials.parquet")
        return sorted(tuple(r) for r in model_jobs.run_history(spark, base, out).select("run_id", "epoch", "train_loss", "val_accuracy", "stopped_early").collect())

    first = log("a", (1, "train_loss", 0.5), (1, "val_accuracy", 80.0), (2, "train_loss", 0.4))
    assert first == [("a", 1, 0.5, 80.0, True), ("a", 2, 0.4, None, True)]
    stored = {f: f.stat().st_mtime_ns for f in (tmp_path / "out").rglob("*.parquet")}
    assert log("b", (3, "train_loss", 0.3)) == [*first, ("b", 3, 0.3, None, False)]
    assert all(f.stat().st_mtime_ns == time for f, time in stored.items())


def test_exported_files_have_the_exact_bytes(spark, tmp_path):
    rows = [("a.png", "train", b"one"), ("b.png", "test", b""), ("../c", "train", b"x"), ("..", "train", b"x"), ("d.png", "train", None)]
    images = spark.createDataFrame([(k, s, None if c is None else bytearray(c)) for k, s, c in rows], "image_index string, split string, content binary")
    for root in (str(tmp_path), f"file://{tmp_path}"):
        assert {tuple(r) for r in files.export_files(images, f"{root}/files").collect()} == {("train", "a.png", 3), ("test", "b.png", 0)}
    assert {str(f.relative_to(tmp_path / "files")): f.read_bytes() for f in (tmp_path / "files").rglob("*") if f.is_file()} == {"train/a.png": b"one", "test/b.png": b""}


PLAIN_SESSION = """
import sys
from thoraxkit.plans import metadata_jobs
from thoraxkit.session import local_session
spark = local_session(2)
assert spark.sparkContext.getCheckpointDir() is None
assert metadata_jobs.label_index(spark, sys.argv[1]).count() and metadata_jobs.profile(spark, sys.argv[1]).count()
"""


def test_a_plain_local_session_can_run_jobs_that_write(tiny, tmp_path):
    (tmp_path / "conf").mkdir()
    root = Path(__file__).resolve().parent.parent
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": f"{root}:{os.environ.get('PYTHONPATH', '')}", "TMPDIR": str(tmp_path)}
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION, tiny], env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert not (tmp_path / "file:").exists()
