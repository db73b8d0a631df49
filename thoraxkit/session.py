"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "thoraxkit") -> SparkSession:
    """A local session configured like the tests and benchmarks expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh private folder; a cluster
    session without a shared folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        # The context names a local folder as a URI with a single slash.
        return re.sub("^file:(?=/[^/])", "", str(root)).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="thoraxkit-")
    sc.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    root = checkpoint_root(spark)
    path = f"{root}/thoraxkit/{name}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and continue from a reliable checkpoint of it.

    For inputs that a job reads several times: the rows are cached while
    the checkpoint is written into the shared checkpoint folder, so they are
    computed once, and later reads plan against the checkpoint instead of
    the lineage that produced them.
    """
    checkpoint_root(df.sparkSession)
    staged = df.persist()
    out = staged.checkpoint(eager=True)
    staged.unpersist()
    return out
