"""Exact split sizes, stability under repartitioning and exact distributed ranks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from thoraxkit.operators import ranking, splits


def _keys(spark, n, parts=3):
    return spark.range(n, numPartitions=parts).select(F.format_string("k%06d", "id").alias("image_index"), F.col("id").alias("line_id"))


@pytest.mark.parametrize("n,expected", [(0, {}), (1, {"serving": 1}), (2, {"train": 1, "serving": 1}),
                                        (6241, {"train": 3744, "eval": 1248, "serving": 1249})])
def test_ordered_split_sizes(spark, n, expected):
    out = splits.ordered_split(_keys(spark, n))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == expected


def test_ordered_split_follows_order(spark):
    out = splits.ordered_split(_keys(spark, 100, parts=7)).collect()
    first = sorted(r["line_id"] for r in out if r["split"] == "train")
    assert first == list(range(60))


@pytest.mark.parametrize("n", [0, 1, 5, 100, 1001])
def test_holdout_sizes_and_stability(spark, n):
    a = splits.holdout_split(_keys(spark, n, 2).select("image_index"))
    b = splits.holdout_split(_keys(spark, n, 5).select("image_index").repartition(4))
    ra = {r["image_index"]: r["split"] for r in a.collect()}
    rb = {r["image_index"]: r["split"] for r in b.collect()}
    assert ra == rb
    assert len(ra) == n
    assert sum(1 for v in ra.values() if v == "test") == math.ceil(0.2 * n)


def test_random_split_sizes(spark):
    out = splits.random_split(_keys(spark, 90).select("image_index"))
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 62, "val": 9, "test": 19}


def test_positions_exact_with_a_hot_value(spark):
    # A third of the rows share one leading value; ties are broken by the second column.
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long").repartition(6)
    got = {(r["a"], r["b"]): r["_pos"] for r in ranking.with_position(df, ["a", "b"], buckets=16).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(got))}
    assert got == expected


def test_patient_split_keeps_patients_whole(spark):
    rows = [(f"s{i}", 1 if i % 3 == 0 else i % 50) for i in range(600)]
    df = spark.createDataFrame(rows, "image_index string, patient_id long")
    out = splits.patient_split(df)
    assert out.count() == 600
    assert splits.split_leakage(out).count() == 0
    patients = out.select("patient_id", "split").distinct()
    assert patients.where("split = 'test'").count() == math.ceil(0.2 * patients.count())


def test_positions_of_ids_with_a_large_gap(spark):
    ids = [*range(300), 10**12, *range(10**12 + 5, 10**12 + 200)]
    df = spark.createDataFrame([(i,) for i in reversed(ids)], "a long")
    got = {r["a"]: r["_pos"] for r in ranking.with_position(df, ["a"], buckets=8, even=False).collect()}
    assert got == {i: n for n, i in enumerate(ids, 1)}
    one = ranking.with_position(df.limit(1), ["a"], even=False).collect()
    assert [r["_pos"] for r in one] == [1]
