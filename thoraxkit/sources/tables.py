"""Readers for the raw input tables and the metadata views derived from them.

Every reader takes the folder that holds the tables, so the same jobs run on
any copy of the data. Columns are selected early so Parquet reads only what a
job needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thoraxkit.functions.columns import strip_ws


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Metadata lines with the four columns the jobs use, key trimmed, repeats kept."""
    return table(spark, base, "study_entries").select(
        "line_id",
        strip_ws("image_index").alias("image_index"),
        "finding_labels",
        "patient_gender",
        "patient_age",
    )


def metadata_lines(spark: SparkSession, base: str) -> DataFrame:
    """All metadata lines with the key trimmed (every column kept)."""
    se = table(spark, base, "study_entries")
    return se.withColumn("image_index", strip_ws("image_index"))
