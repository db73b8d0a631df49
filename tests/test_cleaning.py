"""Dirty metadata lines, made up for the test, and what is left of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from thoraxkit.operators.cleaning import clean_metadata

LINES = "line_id long, image_index string, patient_id long, follow_up long, finding_labels string, patient_age string, patient_gender string"
ROWS = [
    (1, "a.png", 1, 0, "Mass|edema", "058Y", "M"),
    (2, " a.png ", 2, 5, "unheard of", "101", "U"),
    (3, "b.png", 3, 0, "No Finding| pleural thickening |MASS|mass", " 100 ", " f"),
    (4, "c.png", 3, 1, "no_finding|", "-1", None),
    (5, "d.png", 4, 0, None, "", "M"),
    (6, "e.png", 4, 1, "", None, "F"),
    (7, "f.png", 4, 2, "Hernia", "99999999999", "x"),
]
CLEAN = {
    "a.png": (2, 5, ["Mass", "Edema"], 58, "M"),
    "b.png": (3, 0, ["Mass", "Pleural_Thickening"], 100, "F"),
    "c.png": (3, 1, ["No Finding"], None, "F"),
    "d.png": (4, 0, None, None, "M"),
    "e.png": (4, 1, None, None, "F"),
    "f.png": (4, 2, ["Hernia"], None, None),
}


def test_values_come_from_the_latest_usable_line(spark):
    clean, log = clean_metadata(spark.createDataFrame(ROWS[::-1], LINES))
    assert {r.image_index: tuple(r)[1:] for r in clean.collect()} == CLEAN
    logged = {(r.line_id, r.column): (r.value, r.used, r.reason) for r in log.collect()}
    assert logged[1, "age"] == ("058Y", "58", "written differently")
    assert logged[1, "labels"] == ("Mass|edema", "Mass|Edema", "written differently")
    assert logged[2, "labels"] == ("unheard of", None, "unusable") and logged[2, "gender"] == ("U", None, "unusable")
    assert logged[4, "gender"] == (None, "F", "as in the patient's other images")
    assert (1, "gender") not in logged and (5, "labels") not in logged and (7, "labels") not in logged


def test_cleaning_again_changes_nothing(spark):
    clean, _ = clean_metadata(spark.createDataFrame(ROWS, LINES))
    again = clean.select(
        F.lit(1).alias("line_id"), "image_index", "patient_id", "follow_up", F.array_join("labels", "|").alias("finding_labels"), F.col("age").cast("string").alias("patient_age"), F.col("gender").alias("patient_gender")
    )
    assert {r.image_index: tuple(r)[1:] for r in clean_metadata(again)[0].collect()} == CLEAN


def test_images_are_put_together_once(spark):
    """Genders are filled only from patients that are known and agree, without grouping the lines again."""
    rows = [
        (1, "a.png", None, 0, "Mass", "1", "M"), (2, "b.png", None, 0, "Mass", "1", None),
        (3, "c.png", 5, 0, "Mass", "1", "M"), (4, "d.png", 5, 1, "Mass", "1", "F"), (5, "e.png", 5, 2, "Mass", "1", ""),
        (6, "f.png", 6, 0, "Mass", "1", "F"), (6, "f.png", 6, 0, "Mass", "1", "F"), (7, "g.png", 6, 1, "Mass", "1", "?"),
        (8, None, 6, 2, "Mass", "1", None), (9, "h.png", 7, 0, "Mass", "1", None),
    ]
    clean, log = clean_metadata(spark.createDataFrame(rows, LINES))
    genders = {"a.png": "M", "b.png": None, "c.png": "M", "d.png": "F", "e.png": None, "f.png": "F", "g.png": "F", None: "F", "h.png": None}
    assert clean.count() == len(genders) and {r.image_index: r.gender for r in clean.collect()} == genders
    assert {(r.line_id, r.used) for r in log.collect() if r.reason.startswith("as in")} == {(7, "F"), (8, "F")}
    assert not any("max_by" in df._jdf.queryExecution().optimizedPlan().toString() for df in (clean, log))
