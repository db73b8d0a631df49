"""Drift of image embeddings over extraction time.

Each vector is exploded into (dimension, value) cells and summarized per
(month, dimension) with map-side partial aggregation, so the shuffle carries
at most months x dimensions rows per task. The comparison with the first
month runs over that summary: one window per dimension over its months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def embedding_drift(
    embeddings: DataFrame, vector: str = "embedding", at: str = "extracted_at", period: str = "month"
) -> DataFrame:
    """Per period and dimension: cells, mean and population deviation, and the
    shift against the first period with data.

    ``mean_shift`` is (mean - first mean) / first deviation and ``std_ratio``
    is deviation / first deviation; both are null when the first deviation
    is 0. Every non-null vector counts, including repeated extractions of an
    image, since each is an output of the extractor in its period.
    """
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd", "year": "yyyy"}[period]
    cells = embeddings.where(F.col(vector).isNotNull()).select(
        F.date_format(F.date_trunc(period, F.col(at)), fmt).alias("period"),
        F.posexplode(F.col(vector)).alias("dim", "value"),
    )
    stats = cells.groupBy("period", "dim").agg(
        F.count("value").alias("n"),
        F.avg(F.col("value").cast("double")).alias("mean"),
        F.stddev_pop(F.col("value").cast("double")).alias("std"),
    )
    first = Window.partitionBy("dim").orderBy("period").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    m0 = F.first("mean").over(first)
    s0 = F.first("std").over(first)
    usable = s0.isNotNull() & (s0 != 0)
    return stats.select(
        "period",
        F.col("dim").cast("int").alias("dim"),
        "n",
        "mean",
        "std",
        F.when(usable, (F.col("mean") - m0) / s0).alias("mean_shift"),
        F.when(usable, F.col("std") / s0).alias("std_ratio"),
    )
