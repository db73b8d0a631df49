"""A running profile of a table that grows by files.

The profile of each file is stored in a form that can be combined: sums and counts, and
sketches for distinct values and the median. A new file costs a pass over its own rows.
The profile of everything up to a file comes from the stored ones alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from thoraxkit.operators.profiling import unpivot_values

STORED = (
    "column string, rows long, missing long, letters long, total double, minimum double, maximum double, "
    "values binary, numbers binary, source_file string"
)
#: Sketch sizes: distinct counts are within 3 %, and the rank of the median within 0.5 %.
DISTINCT_SIZE = 14
MEDIAN_SIZE = 2048


def file_profiles(rows: DataFrame, columns: Sequence[str], file_col: str = "source_file") -> DataFrame:
    """One row per file and column, as ``STORED`` describes. NaN counts as missing."""
    kinds = {f.name: f.dataType for f in rows.schema}
    values = [F.nanvl(c, F.lit(None)).alias(c) if isinstance(kinds[c], (DoubleType, FloatType)) else F.col(c) for c in columns]
    long = unpivot_values(rows.select(F.col(file_col).alias("source_file"), *values), columns, ["source_file"])
    value, number = F.col("value"), F.col("num")
    profiles = long.groupBy("source_file", "column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("missing"),
        F.sum(F.when(number.isNull(), F.char_length(value))).cast("long").alias("letters"),
        F.sum(number).alias("total"),
        F.min(number).alias("minimum"),
        F.max(number).alias("maximum"),
        # The sketch leaves out empty text unless it has something before it.
        F.hll_sketch_agg(F.concat(F.lit("="), value), DISTINCT_SIZE).alias("values"),
        F.kll_sketch_agg_double(number, MEDIAN_SIZE).alias("numbers"),
    )
    return profiles.select(*(part.split()[0] for part in STORED.split(", ")))


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profiles under ``path``; none if there is no such folder yet."""
    try:
        return spark.read.schema(STORED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED)


def add_files(rows: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Store the profiles of those files that ``path`` lacks, and return all of them."""
    known = stored_profiles(rows.sparkSession, path).select("source_file").distinct()
    new = rows.join(F.broadcast(known), "source_file", "left_anti")
    file_profiles(new, columns).write.mode("append").partitionBy("source_file").parquet(path)
    return stored_profiles(rows.sparkSession, path)


def running_profile(profiles: DataFrame) -> DataFrame:
    """Per file and column, the profile of this file and all with a smaller name together.

    ``mean_length`` is for text and the other statistics are for numbers; what doesn't
    apply, or has no value yet, is null.
    """
    so_far = Window.partitionBy("column").orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.sum(c).over(so_far) for c in ("rows", "missing", "letters", "total")}
    values, numbers = F.hll_union_agg("values").over(so_far), F.kll_merge_agg_double("numbers").over(so_far)
    together = profiles.select(
        "source_file", "column", *[s.alias(c) for c, s in sums.items()], F.min("minimum").over(so_far).alias("minimum"), F.max("maximum").over(so_far).alias("maximum"), values.alias("values"), numbers.alias("numbers")
    )
    present = F.col("rows") - F.col("missing")
    return together.select(
        "source_file",
        "column",
        "rows",
        "missing",
        F.hll_sketch_estimate("values").alias("distinct"),
        F.when(present > 0, F.col("letters") / present).alias("mean_length"),
        F.when(present > 0, F.col("total") / present).alias("mean"),
        "minimum",
        F.when(F.col("minimum").isNotNull(), F.kll_sketch_get_quantile_double("numbers", F.lit(0.5))).alias("median"),
        "maximum",
    )
