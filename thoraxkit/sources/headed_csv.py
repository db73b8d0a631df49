"""Load headed CSV files whose columns stand in any order.

Files from different sources order their columns differently and may have more of them.
Spark takes the columns of all files from one header, so files are first grouped by
theirs. Each group is read with its own order, as text, and lines that don't fit are
set aside with the reason instead of stopping the load.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Quoted text may hold anything, line breaks included; a quote within it is doubled.
FORMAT = {"header": True, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "encoding": "UTF-8"}
HEADERS_AT_ONCE = 16


def write_headed(rows: DataFrame, path: str, file_col: str | None = None) -> None:
    """Add ``rows`` to ``path`` as headed CSV that ``load_headed`` reads back exactly.

    With ``file_col``, rows that differ there go to different files.
    """
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "quoteAll": True, "emptyValue": ""}
    writer = (rows.withColumn("file", F.col(file_col)) if file_col else rows).write.mode("append")
    writer = writer.partitionBy("file") if file_col else writer
    writer.options(**{k: v for k, v in FORMAT.items() if k != "multiLine"}, **kept).csv(path)


def _by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by the columns that their first lines name.

    Only the start of each file is read for this.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv*").load(path)
    files = [r.path for r in listed.where(F.col("length") > 0).select("path").orderBy("path").collect()]

    def header(file: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**FORMAT).csv(file).columns)

    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for file, names in zip(files, pool.map(header, files)):
            groups[names].append(file)
    return groups


def _lines(spark: SparkSession, names: tuple[str, ...], files: list[str], schema: StructType) -> DataFrame:
    """The lines of files with the columns ``names``: ``file``, ``reason``, ``line`` and the typed columns."""
    text = StructType([StructField(f"_{i}", StringType()) for i in range(len(names))] + [StructField("_line", StringType())])
    reader = spark.read.options(**FORMAT).options(columnNameOfCorruptRecord="_line", columnPruning=False)
    rows = reader.schema(text).csv(files)
    found = {f.name: F.col(f"_{names.index(f.name)}") for f in schema if f.name in names}
    missing = [f.name for f in schema if f.name not in names]
    values, wrong = [], []
    for field in schema:
        raw = found.get(field.name, F.lit(None).cast("string"))
        value = F.when(raw != "", raw)
        if field.dataType != StringType():
            typed = value.try_cast(field.dataType)
            wrong.append(F.when(value.isNotNull() & typed.isNull(), F.lit(f"{field.name} is no {field.dataType.simpleString()}")))
            value = typed
        values.append(value.alias(field.name))
    reason = F.coalesce(
        F.lit(f"no column {', '.join(missing)}" if missing else None).cast("string"),
        F.when(F.col("_line").isNotNull(), "missing or surplus field"),
        *wrong,
    )
    fields = F.to_csv(F.struct(*[f"_{i}" for i in range(len(names))]), {"quoteAll": "true", "escape": '"'})
    return rows.select(F.col("_metadata.file_path").alias("file"), reason.alias("reason"), F.coalesce("_line", fields).alias("line"), *values)


def load_headed(spark: SparkSession, path: str, schema: StructType, output: str) -> tuple[DataFrame, DataFrame]:
    """The rows of all CSV files under ``path``, and the ``file``, ``line`` and ``reason`` of rejected lines.

    Columns are found by the names in ``schema`` and further ones ignored. Text comes back
    as it was written; empty text is null. A line goes to the rejects if it lacks a field
    or has one too many, if a number doesn't parse, or if its file lacks a column. Both
    tables are stored under ``output``, whose earlier content they replace, so the files
    are parsed once. A file is read by one task, since line breaks may be quoted.
    """
    groups = _by_header(spark, path)
    parts = [_lines(spark, names, files, schema) for names, files in groups.items()]
    nothing = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in ("file", "reason", "line")] + list(schema)))
    lines = reduce(DataFrame.unionByName, parts, nothing)
    good = F.col("reason").isNull()
    lines.withColumn("line", F.when(~good, F.col("line"))).withColumn("rejected", ~good).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("rejected").parquet(output)
    stored = spark.read.schema(StructType([*nothing.schema, StructField("rejected", StringType())])).parquet(output)
    return (
        stored.where(F.col("rejected") == "false").select(*schema.names),
        stored.where(F.col("rejected") == "true").select("file", "line", "reason"),
    )
