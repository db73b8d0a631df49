"""Keyed de-duplication and merging.

``latest_per_key`` and ``first_per_key`` use ``max_by``/``min_by`` over a
struct of the row, a declarative aggregate with map-side partial
aggregation: repeated keys are combined before the shuffle, and a key with
many versions costs no more than one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: str | Column, pick) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    if not rest:
        return df.select(*keys).distinct()
    packed = pick(F.struct(*[F.col(c) for c in rest]), order_col).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def latest_per_key(df: DataFrame, keys: Sequence[str] | str, order: str | Column) -> DataFrame:
    """Keep the row with the largest ``order`` per key (the last one wins)."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick_per_key(df, keys, order, F.max_by)


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: str | Column) -> DataFrame:
    """Keep the row with the smallest ``order`` per key (the first one wins)."""
    keys = [keys] if isinstance(keys, str) else keys
    return _pick_per_key(df, keys, order, F.min_by)


def latest_with_count(df: DataFrame, keys: Sequence[str], order: str, count_name: str) -> DataFrame:
    """Latest row per key plus how many rows the key had."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_row")
    return df.groupBy(*keys).agg(packed, F.count(F.lit(1)).alias(count_name)).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest], count_name
    )


def merge_datasets(datasets: Sequence[DataFrame], key: str, order: str) -> DataFrame:
    """Union keyed datasets in priority order; a later dataset wins a shared key.

    Within one dataset the row with the largest ``order`` stands for the key.
    One shuffle on the key, with partial aggregation before it.
    """
    tagged = None
    for prio, ds in enumerate(datasets):
        part = ds.withColumn("_prio", F.lit(prio))
        tagged = part if tagged is None else tagged.unionByName(part)
    cols = [c for c in tagged.columns if c not in (key, "_prio")]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("_prio"), F.col(order))).alias("_row")
    return tagged.groupBy(key).agg(win).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_by_priority_column(df: DataFrame, key: str, priority: str, order: str) -> DataFrame:
    """Like ``merge_datasets`` when the dataset rank is a column: highest
    (priority, order) wins per key."""
    cols = [c for c in df.columns if c != key]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(priority), F.col(order))).alias("_row")
    return df.groupBy(key).agg(win).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def union_ids(*selections: DataFrame, col: str = "image_index") -> DataFrame:
    """Distinct union of id selections (case-sensitive)."""
    out = None
    for s in selections:
        part = s.select(F.col(col).alias("image_index"))
        out = part if out is None else out.unionByName(part)
    return out.where(F.col("image_index").isNotNull()).distinct()
