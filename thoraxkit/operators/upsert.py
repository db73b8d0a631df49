"""Keyed upsert of metadata files into an entries table, without a table format.

The target is a folder of metadata lines to which each load appends those it doesn't
have yet, so a load costs as much as it brings and a repeated one changes nothing. The
entries are read from it: per key, the line with the largest line_id and the number of
lines seen. Loading files in any order or grouping gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thoraxkit.functions.columns import strip_ws
from thoraxkit.operators.keys import latest_with_count

ENTRY_COLUMNS = [
    "image_index", "finding_labels", "patient_id", "follow_up", "patient_age", "patient_gender", "view_position",
]
LINE_COLUMNS = ["line_id"] + ENTRY_COLUMNS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def upsert_lines(spark: SparkSession, batch: DataFrame, root: str) -> None:
    """Add the lines of a batch that ``root`` doesn't have yet. One load may run at a time."""
    path = f"{root}/lines"
    new = batch.withColumn("image_index", strip_ws("image_index")).select(*LINE_COLUMNS).dropDuplicates(["line_id"])
    if _exists(spark, path):
        new = new.join(spark.read.schema(new.schema).parquet(path).select("line_id"), "line_id", "left_anti")
    new.select(*LINE_COLUMNS).write.mode("append").parquet(path)


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per key: its latest line and, as ``versions``, how many it has."""
    lines = spark.read.parquet(f"{root}/lines")
    return latest_with_count(lines, ["image_index"], "line_id", "versions").select(*ENTRY_COLUMNS, "versions")
