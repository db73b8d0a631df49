"""Outputs in a folder that the caller names: repeated loads, replaced splits, ingested rows."""

from __future__ import annotations

import hashlib
import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from thoraxkit.operators import entries, upsert
from thoraxkit.plans import metadata_jobs
from thoraxkit.sources import files

LINES = "line_id long, image_index string, finding_labels string, patient_id long, follow_up long, patient_age string, patient_gender string, view_position string"


def _lines(spark, rows):
    return spark.createDataFrame([(i, key, labels, 1, 0, "40", "M", "PA") for i, key, labels in rows], LINES)


def test_loading_again_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    first = _lines(spark, [(1, "a.png", "Mass"), (2, " b.png ", "Edema"), (2, " b.png ", "Edema")])
    later = _lines(spark, [(3, "a.png", "Hernia")])

    def table():
        return sorted((r.image_index, r.finding_labels, r.versions) for r in upsert.read_entries(spark, root).collect())

    upsert.upsert_lines(spark, later, root)
    upsert.upsert_lines(spark, first, root)
    expected = [("a.png", "Hernia", 2), ("b.png", "Edema", 1)]
    assert table() == expected
    upsert.upsert_lines(spark, first, root)
    assert table() == expected


def test_published_splits_are_replaced_whole(spark, tmp_path):
    prefix = str(tmp_path / "published")
    files.publish_splits(spark.createDataFrame([(1, "train"), (2, "test")], "n int, split string"), prefix)
    left = files.publish_splits(spark.createDataFrame([(3, "train")], "n int, split string"), prefix)
    assert [(r.n, r.split) for r in left.collect()] == [(3, "train")]


def test_ingest_joins_labels_and_bytes(spark):
    """A pointer to a manifest with a good, an empty, a missing and an unlabelled object."""
    stored = {"good": b"bytes", "empty": b"", "plain": b"other"}
    md5 = {name: hashlib.md5(data).hexdigest() for name, data in stored.items()} | {"gone": "0" * 32}
    body = json.dumps([{"md5": md5[n], "relpath": f"{n}.png"} for n in ("good", "empty", "gone", "plain")])
    manifest = hashlib.md5(body.encode()).hexdigest() + ".dir"
    pointers = spark.createDataFrame([("data.dvc", f"outs:\n- md5: {manifest}\n  size: 9\n  nfiles: 4\n  path: images\n")], "path string, body string")
    pointers = pointers.withColumn("modified_at", F.current_timestamp())
    manifests = spark.createDataFrame([(manifest, "p", body)], "object_md5 string, path string, body string")
    objects = spark.createDataFrame([(md5[n], len(d), bytearray(d)) for n, d in stored.items()], "object_md5 string, length long, content binary")
    studies = _lines(spark, [(1, "good.png", "Mass"), (2, "good.png", "Edema| Mass|Mass"), (3, "empty.png", "Mass"), (4, "gone.png", "Mass")])
    rows, rejects = entries.ingest(pointers, manifests, objects, studies)
    assert [(r.image_index, r.object_md5, r.labels, bytes(r.content)) for r in rows.collect()] == [("good.png", md5["good"], ["Edema", "Mass"], b"bytes")]
    assert sorted((r.relpath, r.status) for r in rejects.collect()) == [("empty.png", "empty"), ("gone.png", "missing")]


def test_many_metadata_files_are_loaded_at_once(spark, tmp_path, monkeypatch):
    """Line 3 is in two files."""
    base, root = str(tmp_path / "tables"), str(tmp_path / "out")
    rows = [(i, f"{i % 4}.png", f"label {i}") for i in range(12)]
    lines = _lines(spark, rows).withColumn("source_file", F.format_string("%02d.csv", "line_id"))
    again = _lines(spark, [(3, "3.png", "later")]).withColumn("source_file", F.lit("99.csv"))
    again.unionByName(lines).write.parquet(f"{base}/study_entries.parquet")
    loads = []
    monkeypatch.setattr(metadata_jobs, "upsert_lines", lambda *a: loads.append(upsert.upsert_lines(*a)))
    for _ in range(2):
        table = metadata_jobs.upsert_metadata(spark, base, root).collect()
        assert sorted((r.image_index, r.finding_labels, r.versions) for r in table) == [(f"{i}.png", f"label {i + 8}", 3) for i in range(4)]
    assert len(loads) == 2
    assert {r.finding_labels for r in spark.read.parquet(f"{root}/lines").where("line_id = 3").collect()} == {"label 3"}


def test_wide_rows_are_written_by_split_in_small_groups(spark, tmp_path):
    path = str(tmp_path / "wide")
    for n in (900, 600):
        rows = spark.range(n).select("id", F.when(F.col("id") % 3 == 0, "test").otherwise("train").alias("split"))
        wide = files.write_grown_splits(rows, lambda part: part.withColumn("pixels", F.sequence(F.col("id"), F.col("id") + 50_000)), path)
        assert {(r.split, r.n) for r in wide.groupBy("split").agg(F.count("pixels").alias("n")).collect()} == {("test", n // 3), ("train", n * 2 // 3)}
    groups = [pq.ParquetFile(f).metadata for f in (tmp_path / "wide").glob("split=*/*.parquet")]
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= 100
