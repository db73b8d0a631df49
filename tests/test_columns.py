"""Column expressions: label parsing, integer casting, hashing, bins and cut-offs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from thoraxkit.functions import columns as C


def test_parse_label_names_edge_cases(spark):
    rows = [(1, None), (2, ""), (3, "  Mass | Edema |"), (4, "Mass|Mass"), (5, "\tNodule\t|x"), (6, "|")]
    df = spark.createDataFrame(rows, "id int, s string")
    got = dict(df.select("id", C.parse_label_names("s").alias("l")).collect())
    assert got == {1: None, 2: [], 3: ["Mass", "Edema"], 4: ["Mass", "Mass"], 5: ["Nodule", "x"], 6: []}


def test_label_ids_and_multi_hot(spark):
    df = spark.createDataFrame([(["Mass", "No Finding"],), (["Mass", "mass"],), (None,), ([],)], "l array<string>")
    out = df.select(C.label_ids("l").alias("ids"), C.multi_hot("l").alias("vec")).collect()
    assert out[0]["ids"] == [5, 0]
    assert out[0]["vec"][0] == 1 and out[0]["vec"][5] == 1 and sum(out[0]["vec"]) == 2
    assert out[1]["ids"] is None
    assert out[2]["ids"] is None and out[2]["vec"] is None
    assert out[3]["ids"] == [] and out[3]["vec"] == [0] * 15


def test_int_or_null(spark):
    vals = ["058Y", "-1", " 5 ", "+5", "unknown", "", "99999999999", "0", "100", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(C.int_or_null("s")).collect()]
    assert got == [None, -1, 5, None, None, None, None, 0, 100, None]


def test_seeded_hash_known_value(spark):
    v = spark.range(1).select(C.seeded_hash(42, F.lit("a"))).first()[0]
    assert v == 1121078715249576302


def test_age_group_is_right_closed(spark):
    zs = [-1.0, -0.999, 0.0, 1e-9, 1.0, 1.0001, None]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r[0] for r in df.select(C.age_group("z")).collect()]
    assert got == ["Younger", "Middle-Aged", "Middle-Aged", "Older", "Older", "Senior", None]


def test_threshold_inclusive_strict_and_nan(spark):
    df = spark.createDataFrame([([0.3, 0.5, float("nan"), 0.29],)], "p array<double>")
    inc = df.select(C.threshold_array("p", 0.3, True)).first()[0]
    strict = df.select(C.threshold_array("p", 0.5, False)).first()[0]
    assert inc == [1, 1, 0, 0]
    assert strict == [0, 0, 0, 0]


def test_sigmoid_of_zero_is_half(spark):
    df = spark.createDataFrame([([0.0, float("nan")],)], "x array<double>")
    p = df.select(C.sigmoid_array("x")).first()[0]
    assert p[0] == 0.5 and math.isnan(p[1])
