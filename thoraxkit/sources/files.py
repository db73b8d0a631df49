"""File sinks and sources for the pipeline's intermediate tables.

Writers take an output folder and write with Spark's own writers, one file
per task; nothing is gathered on the driver. Re-running a writer with the
same folder replaces its output (``overwrite``), which Spark commits only
after every task succeeded.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thoraxkit.functions.columns import strip_ws
from thoraxkit.sources import versions


def list_literal(c) -> "F.Column":
    """An array written as a list literal: ``[0, 1]`` or ``["Mass", "Edema"]``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.to_json(col), r",(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)", ", ")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV; array columns are written as list literals."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(list_literal(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(*cols).write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.option("header", True).option("escape", '"')
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def parse_list_literal(c, element_type: str = "string"):
    """Parse a JSON or single-quoted list literal; anything else gives null."""
    col = F.col(c) if isinstance(c, str) else c
    text = strip_ws(col)
    return F.when(text.startswith("[") & text.endswith("]"), F.from_json(text, f"array<{element_type}>"))


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write zstd Parquet (optionally partitioned) and return the table read back."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


#: Bytes of a row group of wide rows. Readers unpack up to a whole group at a time.
WIDE_ROW_GROUP = 4 << 20


def write_grown_splits(rows: DataFrame, grow: Callable[[DataFrame], DataFrame], path: str, splits: Sequence[str] = ("train", "test")) -> DataFrame:
    """Write what ``grow`` makes of each split of ``rows``, partitioned by split, and return it read back.

    For steps whose results are much larger than ``rows``, such as pixels. A partitioned
    write of all splits at once would first sort the results.
    """
    mode = "overwrite"
    for split in splits:
        grown = grow(rows.where(F.col("split") == split)).withColumn("split", F.lit(split))
        w = grown.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", "zstd")
        w.option("parquet.block.size", WIDE_ROW_GROUP).partitionBy("split").parquet(path)
        mode = "append"
    return rows.sparkSession.read.schema(grown.schema).parquet(path).select(*grown.columns)


def write_ids(ids: DataFrame, path: str, col: str = "image_index") -> None:
    """One id per line."""
    ids.select(F.col(col).cast("string")).write.mode("overwrite").text(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Distinct non-empty trimmed lines as ``image_index``."""
    lines = spark.read.text(path)
    ids = lines.select(strip_ws("value").alias("image_index"))
    return ids.where(F.col("image_index") != "").distinct()


def write_label_index(index: DataFrame, path: str) -> None:
    """JSON lines ``{label, image_index, ord}``, range-partitioned and sorted by (label, ord)."""
    parts = max(1, index.sparkSession.sparkContext.defaultParallelism)
    out = index.repartitionByRange(parts, "label", "ord").sortWithinPartitions("label", "ord")
    out.write.mode("overwrite").json(path)


def read_label_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("label string, image_index string, ord long").json(path)


EXPECTATION_SCHEMA = "column string, type string, required boolean, domain array<string>"


def write_expectations(exp: DataFrame, path: str) -> None:
    exp.coalesce(1).write.mode("overwrite").json(path)


def read_expectations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPECTATION_SCHEMA).json(path)


def publish_splits(df: DataFrame, prefix: str, split: str = "split") -> DataFrame:
    """Publish Parquet partitioned by split under one prefix in place of what was there.

    Returns the written table read back, so reports describe what landed. If a run fails,
    the splits published before stay current; see ``versions`` for how to read them.
    """
    version = versions.publish(df, prefix, partition_by=[split])
    return versions.read_versions(df.sparkSession, prefix, df.schema, version)


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as tasks can open it, and the path on it."""
    if address.startswith("/"):
        return fs.LocalFileSystem(), address
    return fs.FileSystem.from_uri(re.sub("^file:/(?=[^/])", "file:///", address))


def key_is_safe(key) -> "F.Column":
    k = F.col(key) if isinstance(key, str) else key
    return k.isNotNull() & ~k.rlike(r"[/\\]") & ~k.isin(".", "..") & (k != "")


def export_files(df: DataFrame, root: str, key: str = "image_index", split: str = "split", content: str = "content") -> DataFrame:
    """Write each row's bytes to ``root/<split>/<key>`` and report the files written.

    Each task writes its own rows under temporary names and then renames them, so a retried
    task or another run gives the same files with the same bytes. Rows without content and
    those whose key or split can't be a file name are not written. ``root`` may be on any
    file system that Arrow can open: a shared folder, HDFS or an object store.
    """
    ok = df.where(key_is_safe(key) & key_is_safe(split) & F.col(content).isNotNull())
    ok = ok.select(F.col(split).alias("split"), F.col(key).alias("image_index"), F.col(content).alias("content"))

    def write(batches):
        system, folder = file_system(root)
        made = set()
        for batch in batches:
            sizes = []
            for side, name, data in zip(batch["split"], batch["image_index"], batch["content"]):
                if side not in made:
                    system.create_dir(f"{folder}/{side}", recursive=True)
                    made.add(side)
                target = f"{folder}/{side}/{name}"
                written = f"{target}.{uuid.uuid4().hex}"
                with system.open_output_stream(written) as out:
                    out.write(bytes(data))
                system.move(written, target)
                sizes.append(system.get_file_info(target).size)
            yield pd.DataFrame({"split": batch["split"], "image_index": batch["image_index"], "bytes": sizes})

    return ok.mapInPandas(write, "split string, image_index string, bytes long")


def rejected_keys(df: DataFrame, key: str = "image_index") -> DataFrame:
    """Rows whose key cannot be used as a file name."""
    return df.where(~F.coalesce(key_is_safe(key), F.lit(False))).select(key)
