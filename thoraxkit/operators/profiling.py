"""Column profiles, inferred expectations, validation against them, and drift review.

Columns are unpivoted into long form ``(split, column, value)`` once, so
every statistic is a grouped aggregate keyed by (split, column) or
(split, column, value) with map-side partial aggregation. Value domains
are only collected for columns whose exact distinct count is under a cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _type_name(dt: T.DataType) -> str:
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "integer"
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "float"
    if isinstance(dt, T.BinaryType):
        return "bytes"
    return dt.simpleString()


def unpivot_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Long form: keys, column, value as text, value as double (numeric columns only)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        dt = fields[c]
        if isinstance(dt, T.BinaryType):
            text = F.length(c).cast("string")
            num = F.length(c).cast("double")
        else:
            text = F.col(c).cast("string")
            num = F.col(c).cast("double") if isinstance(dt, NUMERIC) else F.lit(None).cast("double")
        parts.append(F.struct(F.lit(c).alias("column"), text.alias("value"), num.alias("num")))
    return df.select(*keys, F.inline(F.array(*parts)))


def profile(df: DataFrame, split: str = "split", top_k: int = 5, buckets: int = 10) -> DataFrame:
    """Per (split, column): count, missing, numeric summary, histograms, distinct count,
    top values and mean length, as one row each."""
    columns = [c for c in df.columns if c != split]
    long = unpivot_values(df, columns, [split])
    base = long.groupBy(split, "column").agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.avg("num").alias("mean"),
        F.stddev_pop("num").alias("std"),
        F.count_if(F.col("num") == 0).alias("zeros"),
        F.min("num").alias("min"),
        F.percentile_approx("num", 0.5, 10000).alias("median"),
        F.max("num").alias("max"),
        F.percentile_approx("num", [i / buckets for i in range(buckets + 1)], 10000).alias("quantiles"),
        F.avg(F.length("value")).alias("mean_length"),
    )
    width = (F.col("max") - F.col("min")) / buckets
    bucket = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("num") - F.col("min")) / width), F.lit(buckets - 1))
    ).cast("int")
    edges = base.select(split, "column", "min", "max")
    hist = (
        long.where(F.col("num").isNotNull())
        .join(F.broadcast(edges), [split, "column"])
        .withColumn("b", bucket)
        .groupBy(split, "column", "b")
        .agg(F.count(F.lit(1)).alias("c"))
        .groupBy(split, "column")
        .agg(F.map_from_entries(F.collect_list(F.struct("b", "c"))).alias("_h"))
        .select(
            split,
            "column",
            F.transform(
                F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: F.coalesce(F.try_element_at("_h", b), F.lit(0))
            ).alias("histogram"),
        )
    )
    values = long.where(F.col("value").isNotNull()).groupBy(split, "column", "value").agg(F.count(F.lit(1)).alias("c"))
    distinct = values.groupBy(split, "column").agg(F.count(F.lit(1)).alias("distinct"))
    w = Window.partitionBy(split, "column").orderBy(F.desc("c"), "value")
    top = (
        values.withColumn("r", F.row_number().over(w))
        .where(F.col("r") <= top_k)
        .groupBy(split, "column")
        .agg(F.array_sort(F.collect_list(F.struct("r", "value", "c"))).alias("_t"))
        .select(split, "column", F.transform("_t", lambda s: F.struct(s["value"].alias("value"), s["c"].alias("count"))).alias("top_values"))
    )
    return base.join(hist, [split, "column"], "left").join(distinct, [split, "column"], "left").join(top, [split, "column"], "left")


def infer_expectations(train: DataFrame, max_domain: int = 100) -> DataFrame:
    """Per column: type, required (no null in train), and the sorted value domain
    when the column has at most ``max_domain`` distinct non-null values."""
    columns = train.columns
    types = {f.name: _type_name(f.dataType) for f in train.schema.fields}
    long = unpivot_values(train, columns)
    nulls = long.groupBy("column").agg(F.count_if(F.col("value").isNull()).alias("_nulls"))
    values = long.where(F.col("value").isNotNull()).select("column", "value").distinct()
    card = values.groupBy("column").agg(F.count(F.lit(1)).alias("_card"))
    small = card.where(F.col("_card") <= max_domain).select("column")
    domains = (
        values.join(F.broadcast(small), "column", "left_semi")
        .groupBy("column")
        .agg(F.array_sort(F.collect_list("value")).alias("domain"))
    )
    type_map = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    out = nulls.join(card, "column", "left").join(domains, "column", "left")
    empty_domain = F.when(F.coalesce(F.col("_card"), F.lit(0)) == 0, F.array().cast("array<string>"))
    return out.select(
        "column",
        type_map[F.col("column")].alias("type"),
        (F.col("_nulls") == 0).alias("required"),
        F.coalesce(F.col("domain"), empty_domain).alias("domain"),
    )


def validate_expectations(df: DataFrame, split_name: str, expectations: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Findings for one split: missing_column, new_column, missing_required, out_of_domain.

    ``expected_columns`` is the (small, driver-side) list of expected column
    names; the domains table is bounded by columns x domain cap and is
    broadcast.
    """
    spark = df.sparkSession
    present = set(df.columns)
    structural = [(split_name, c, "missing_column", 0) for c in expected_columns if c not in present]
    structural += [(split_name, c, "new_column", 0) for c in df.columns if c not in set(expected_columns)]
    checked = [c for c in df.columns if c in set(expected_columns)]
    found = spark.createDataFrame(structural, "split string, column string, kind string, count long")
    if not checked:
        return found
    long = unpivot_values(df, checked)
    exp = expectations.select("column", "required", "domain")
    nulls = (
        long.where(F.col("value").isNull())
        .groupBy("column").agg(F.count(F.lit(1)).alias("count"))
        .join(F.broadcast(exp.where("required").select("column")), "column", "left_semi")
        .select(F.lit(split_name).alias("split"), "column", F.lit("missing_required").alias("kind"), "count")
    )
    domain_values = exp.where(F.col("domain").isNotNull()).select("column", F.explode("domain").alias("value"))
    with_domain = exp.where(F.col("domain").isNotNull()).select("column")
    outside = (
        long.where(F.col("value").isNotNull())
        .join(F.broadcast(with_domain), "column", "left_semi")
        .join(F.broadcast(domain_values), ["column", "value"], "left_anti")
        .groupBy("column").agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(split_name).alias("split"), "column", F.lit("out_of_domain").alias("kind"), "count")
    )
    return found.unionByName(nulls).unionByName(outside).where(
        (F.col("count") > 0) | F.col("kind").isin("missing_column", "new_column")
    )


def _top_key(count: str):
    """Sort key for the commonest value, ties to the smallest text; absent values last."""
    return F.struct(F.when(F.col(count) > 0, -F.col(count)).otherwise(F.lit(1)), F.col("value"))


def compare_profiles(df: DataFrame, columns: Sequence[str], numeric: Sequence[str], left: str = "train",
                     right: str = "eval", split: str = "split") -> DataFrame:
    """Side-by-side statistics of two splits per column with the largest share gap."""
    long = unpivot_values(df.where(F.col(split).isin(left, right)), columns, [split])
    stats = long.groupBy("column").agg(
        *[
            x
            for s in (left, right)
            for x in (
                F.count_if(F.col(split) == s).alias(f"{s}_rows"),
                F.count_if((F.col(split) == s) & F.col("value").isNull()).alias(f"{s}_nulls"),
                F.avg(F.when(F.col(split) == s, F.col("num"))).alias(f"{s}_mean"),
            )
        ]
    )
    counts = long.where(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count_if(F.col(split) == left).alias("cl"), F.count_if(F.col(split) == right).alias("cr")
    )
    totals = counts.groupBy("column").agg(F.sum("cl").alias("tl"), F.sum("cr").alias("tr"))
    shares = counts.join(totals, "column")
    share_l = F.when(F.col("tl") > 0, F.col("cl") / F.col("tl")).otherwise(0.0)
    share_r = F.when(F.col("tr") > 0, F.col("cr") / F.col("tr")).otherwise(0.0)
    tops = shares.groupBy("column").agg(
        F.min_by(F.when(F.col("cl") > 0, F.col("value")), _top_key("cl")).alias("top_l"),
        F.min_by(F.when(F.col("cr") > 0, F.col("value")), _top_key("cr")).alias("top_r"),
        F.max(F.abs(share_l - share_r)).alias("share_gap"),
    )
    out = stats.join(tops, "column", "left")
    is_num = F.col("column").isin(*numeric) if numeric else F.lit(False)

    def share(s: str):
        return F.when(F.col(f"{s}_rows") > 0, F.col(f"{s}_nulls") / F.col(f"{s}_rows"))

    return out.select(
        "column",
        F.col(f"{left}_rows").alias("train_rows"),
        F.col(f"{right}_rows").alias("eval_rows"),
        share(left).alias("train_missing_share"),
        share(right).alias("eval_missing_share"),
        F.when(is_num, F.col(f"{left}_mean")).alias("train_mean"),
        F.when(is_num, F.col(f"{right}_mean")).alias("eval_mean"),
        F.when(~is_num, F.col("top_l")).alias("top_value_train"),
        F.when(~is_num, F.col("top_r")).alias("top_value_eval"),
        F.when(~is_num, F.col("share_gap")).alias("share_gap"),
    )
