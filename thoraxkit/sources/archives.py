"""Compressed tar shards of images: extract wanted members into a table.

One task reads one shard and streams its members in bounded batches, so a
shard never has to fit in memory and shards spread over the cluster. The
wanted ids are applied afterwards as a semi join, so any number of ids
works without broadcasting them.
"""

from __future__ import annotations

import os
import tarfile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.sources.files import file_system

MEMBER_SCHEMA = "shard string, name string, content binary"


def _extract(batch_rows: int):
    def run(batches):
        for pdf in batches:
            for path in pdf["path"]:
                rows = []
                system, at = file_system(path)
                with system.open_input_file(at) as shard, tarfile.open(fileobj=shard, mode="r:*") as tf:
                    for member in tf:
                        if not member.isfile():
                            continue
                        fh = tf.extractfile(member)
                        if fh is None:
                            continue
                        rows.append((path, os.path.basename(member.name), fh.read()))
                        if len(rows) >= batch_rows:
                            yield pd.DataFrame(rows, columns=["shard", "name", "content"])
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["shard", "name", "content"])

    return run


def read_archives(shards: DataFrame, wanted: DataFrame | None = None, batch_rows: int = 256) -> DataFrame:
    """Members of the tar shards listed in ``shards.path``; only ``wanted.name`` if given."""
    paths = shards.select("path").distinct()
    n = max(1, paths.count())
    members = paths.repartition(n, "path").mapInPandas(_extract(batch_rows), MEMBER_SCHEMA)
    if wanted is not None:
        members = members.join(wanted.select("name").distinct(), "name", "left_semi")
    return members.select("name", "content", "shard")
