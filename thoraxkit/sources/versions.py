"""Tables that are published in versions and switch from one to the next at once.

Each version is written to a folder of its own. Only when all of it is there, one line in
the list of versions makes it current. A run that fails before that leaves the version
before it current and readable, and nothing is ever written over.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LISTED = "number long, version string, attempt string, published_at timestamp"
PLACE = ("version", "attempt")


def published(spark: SparkSession, prefix: str) -> DataFrame:
    """The complete versions under ``prefix``: ``number`` from 1, ``version``, ``attempt`` and ``published_at``."""
    try:
        return spark.read.schema(LISTED).json(f"{prefix.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LISTED)


def publish(rows: DataFrame, prefix: str, version: str | None = None, partition_by: Sequence[str] = ("split",)) -> str:
    """Write ``rows`` as a new version, make it the current one and return its name, by default its number."""
    spark, prefix = rows.sparkSession, prefix.rstrip("/")
    number = (published(spark, prefix).agg(F.max("number")).first()[0] or 0) + 1
    version, attempt = version or str(number), uuid.uuid4().hex
    writer = rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(*partition_by)
    writer.parquet(f"{prefix}/data/version={version}/attempt={attempt}")
    listed = spark.range(1).select(
        F.lit(number).alias("number"), F.lit(version).alias("version"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("published_at")
    )
    listed.coalesce(1).write.mode("append").json(f"{prefix}/published")
    return version


def read_versions(spark: SparkSession, prefix: str, schema: StructType, version: str | None = None) -> DataFrame:
    """The current version, or the one asked for, as it was published. Fails if there is none."""
    known = published(spark, prefix)
    if version is not None:
        known = known.where(F.col("version") == version)
    found = known.orderBy(F.col("number").desc(), "attempt").first()
    if found is None:
        raise FileNotFoundError(f"no version {version or ''} is published under {prefix}")
    return spark.read.schema(schema).parquet(f"{prefix.rstrip('/')}/data/version={found.version}/attempt={found.attempt}")


def read_all_versions(spark: SparkSession, prefix: str, schema: StructType) -> DataFrame:
    """The rows of all published versions, with the column ``version``."""
    listed = published(spark, prefix).select(*PLACE)
    places = [f"{prefix.rstrip('/')}/data/version={r.version}/attempt={r.attempt}" for r in listed.collect()]
    placed = StructType([*schema, *(StructField(c, StringType()) for c in PLACE)])
    if not places:
        return spark.createDataFrame([], placed).drop("attempt")
    return spark.read.schema(placed).option("basePath", f"{prefix.rstrip('/')}/data").parquet(*places).drop("attempt")
