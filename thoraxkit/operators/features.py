"""Demographic features: fitted age scaler, gender categories and model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.operators.evaluation import attach_scalars


def fit_scaler(train: DataFrame, age: str = "age") -> DataFrame:
    """One row: column, n, mean and population deviation (0 becomes 1) of non-null ages."""
    agg = train.where(F.col(age).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.avg(age).alias("mean"), F.stddev_pop(age).alias("_std")
    )
    std = F.when((F.col("_std") == 0) | F.col("_std").isNull(), F.lit(1.0)).otherwise(F.col("_std"))
    return agg.select(F.lit(age).alias("column"), "n", "mean", std.alias("std"))


def fit_categories(train: DataFrame, column: str = "gender") -> DataFrame:
    """One row: the distinct non-null values sorted ascending (bounded by the value domain)."""
    return train.agg(F.array_sort(F.collect_set(column)).alias("categories")).select(
        F.lit(column).alias("column"), F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    )


def standardize(df: DataFrame, scaler: DataFrame, age: str = "age", out: str = "age_z") -> DataFrame:
    """(age - mean) / std from a fitted one-row scaler; null age stays null."""
    s = scaler.select(F.col("mean").alias("_mean"), F.col("std").alias("_std"))
    z = (F.col(age) - F.col("_mean")) / F.col("_std")
    return attach_scalars(df, s).withColumn(out, z).drop("_mean", "_std")


def one_hot(df: DataFrame, categories: DataFrame, column: str = "gender", out: str = "gender_vec",
            null_unseen: bool = True) -> DataFrame:
    """One double per fitted category, 1.0 at the value's position.

    With ``null_unseen`` an unseen or null value gives a null vector and
    ``unseen = true``; otherwise it gives all zeros.
    """
    cats = categories.select(F.col("categories").alias("_cats"))
    j = attach_scalars(df, cats)
    vec = F.transform(F.col("_cats"), lambda c: F.when(F.col(column) == c, 1.0).otherwise(0.0))
    seen = F.coalesce(F.array_contains(F.col("_cats"), F.col(column)), F.lit(False))
    if null_unseen:
        return j.withColumn(out, F.when(seen, vec)).withColumn("unseen", ~seen).drop("_cats")
    return j.withColumn(out, vec).drop("_cats")


def decode_one_hot(df: DataFrame, categories: DataFrame, vec: str = "gender_vec", out: str = "gender") -> DataFrame:
    """The category at the first 1.0 of the vector; null if none."""
    cats = categories.select(F.col("categories").alias("_cats"))
    j = attach_scalars(df, cats)
    pos = F.array_position(F.col(vec), F.lit(1.0))
    return j.withColumn(out, F.when(pos > 0, F.element_at(F.col("_cats"), pos.cast("int")))).drop("_cats")


def assemble(df: DataFrame, embedding: str = "embedding", out: str = "features") -> DataFrame:
    """Model input: embedding values as doubles, then age_z, then the gender vector."""
    emb = F.transform(F.col(embedding), lambda x: x.cast("double"))
    return df.withColumn(out, F.concat(emb, F.array(F.col("age_z")), F.col("gender_vec")))


def append_augmented(train: DataFrame, selected: DataFrame, key: str = "image_index", copies: int = 2) -> DataFrame:
    """Add ``copies`` rows keyed aug_<n>_<key> per selected key, copying the other columns.

    Every row is looked up once and gives its copies itself, so ``train`` is computed once.
    """
    chosen = selected.select(key).distinct().withColumn("_chosen", F.lit(True))
    augmented = [F.concat(F.lit(f"aug_{n}_"), F.col(key)) for n in range(copies)]
    keys = F.when(F.col("_chosen"), F.array(key, *augmented)).otherwise(F.array(key))
    rows = train.join(chosen, key, "left").withColumn("_key", F.explode(keys))
    return rows.select(*[F.col("_key").alias(c) if c == key else F.col(c) for c in train.columns])
