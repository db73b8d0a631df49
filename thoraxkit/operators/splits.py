"""Exact-size splits: ordered, seeded holdout, three-way and by patient.

Sizes follow the original pipeline exactly (computed in double precision,
so 0.7 x 90 floors to 62); membership of shuffled splits comes from a
seeded hash of the key, so it is reproducible under any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.functions.columns import seeded_hash
from thoraxkit.operators.ranking import with_position

HOLDOUT_SEED = 42
RANDOM_SPLIT_SEED = 7
PATIENT_SPLIT_SEED = 43


def _assign(pos, n, fractions: Sequence[float], names: Sequence[str], floor_sizes: bool = True):
    """Names by position: the first floor(f1 N) rows, the next floor(f2 N), ... the rest."""
    expr = None
    edge = F.lit(0.0)
    for f, name in zip(fractions, names[:-1]):
        size = F.floor(F.lit(float(f)) * n.cast("double")) if floor_sizes else F.ceil(F.lit(float(f)) * n.cast("double"))
        edge = edge + size
        expr = F.when(pos <= edge, F.lit(name)) if expr is None else expr.when(pos <= edge, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def ordered_split(
    df: DataFrame,
    order: str = "line_id",
    fractions: Sequence[float] = (0.6, 0.2),
    names: Sequence[str] = ("train", "eval", "serving"),
) -> DataFrame:
    """Unshuffled split: the first floor(0.6 N) rows by ``order`` train, the next floor(0.2 N) eval, the rest serving."""
    placed = with_position(df, [order], even=False)
    return placed.withColumn("split", _assign(F.col("_pos"), F.col("_n"), fractions, names)).drop("_pos", "_n")


def hashed_order(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.withColumn("_h", seeded_hash(seed, key))


def holdout_split(df: DataFrame, key: str = "image_index", test_fraction: float = 0.2, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Seeded holdout: exactly ceil(test_fraction N) rows are 'test', the rest 'train'."""
    placed = with_position(hashed_order(df, key, seed), ["_h", key])
    size = F.ceil(F.lit(float(test_fraction)) * F.col("_n").cast("double"))
    split = F.when(F.col("_pos") <= size, F.lit("test")).otherwise(F.lit("train"))
    return placed.withColumn("split", split).drop("_pos", "_n", "_h")


def random_split(
    df: DataFrame,
    key: str = "image_index",
    fractions: Sequence[float] = (0.7, 0.1),
    names: Sequence[str] = ("train", "val", "test"),
    seed: int = RANDOM_SPLIT_SEED,
) -> DataFrame:
    """Shuffled split with floored sizes per fraction and the remainder in the last split."""
    placed = with_position(hashed_order(df, key, seed), ["_h", key])
    return placed.withColumn("split", _assign(F.col("_pos"), F.col("_n"), fractions, names)).drop("_pos", "_n", "_h")


def patient_split(
    studies: DataFrame, patient: str = "patient_id", test_fraction: float = 0.2, seed: int = PATIENT_SPLIT_SEED
) -> DataFrame:
    """Holdout by patient: ceil(test_fraction P) of the P patients go wholly to test.

    Patients are ranked once (one row each), then the split is joined back
    on patient_id; AQE's skew handling splits the partition of a patient who
    holds a large share of the studies.
    """
    patients = studies.select(patient).where(F.col(patient).isNotNull()).distinct()
    chosen = holdout_split(patients, patient, test_fraction, seed)
    return studies.join(chosen, patient, "inner")


def split_leakage(split_rows: DataFrame, patient: str = "patient_id") -> DataFrame:
    """Patients whose studies fall in two or more splits."""
    agg = split_rows.groupBy(patient).agg(
        F.array_sort(F.collect_set("split")).alias("splits"), F.count(F.lit(1)).alias("studies")
    )
    return agg.where(F.size("splits") > 1)


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Rows per split plus a total row with split null."""
    return split_rows.rollup("split").agg(F.count(F.lit(1)).alias("rows"))
