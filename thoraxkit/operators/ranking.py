"""Exact global row positions without a single-partition window.

``Window.orderBy`` with no partition sends every row to one task. Instead
each row gets an order-preserving bucket (a monotone function of the
leading numeric order column), rows are counted per bucket, the tiny
per-bucket table is prefix-summed and broadcast, and ``row_number`` runs
within each bucket. The result is the exact 1-based position in the total
order, computed by as many tasks as there are buckets, and it is fully
deterministic, so a retried task reproduces the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 16


def default_buckets(df: DataFrame) -> int:
    """A few buckets per shuffle partition, bounded so the offsets table stays small."""
    try:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        parts = 200
    return max(1, min(MAX_BUCKETS, parts * 4))


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    pos: str = "_pos",
    total: str = "_n",
    buckets: int | None = None,
    even: bool = True,
) -> DataFrame:
    """Add the exact 1-based position of each row in ``order`` and the row count.

    ``order[0]`` must be numeric; later columns break its ties. The order
    should be total (unique), or tied rows get an arbitrary relative order.

    Hashes are spread evenly, so buckets of equal width hold about equally many
    rows. For values that may have gaps or dense parts, such as ids, pass
    ``even=False``: the buckets are then cut at approximate quantiles, which takes
    one more pass over the leading column.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    n_b = buckets or default_buckets(df)
    lead = order_cols[0].cast("double")
    if even:
        bounds = df.agg(F.min(lead).alias("_rk_lo"), F.max(lead).alias("_rk_hi"))
        span = F.col("_rk_hi") - F.col("_rk_lo") + F.lit(1.0)
        bucket = F.least(F.floor((lead - F.col("_rk_lo")) / span * F.lit(float(n_b))), F.lit(n_b - 1)).cast("int")
        tagged = df.join(F.broadcast(bounds), how="cross").withColumn("_rk_b", bucket).drop("_rk_lo", "_rk_hi")
    else:
        cuts = df.select(lead.alias("_rk")).approxQuantile("_rk", [i / n_b for i in range(1, n_b)], 0.25 / n_b)
        splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
        tagged = df.withColumn("_rk", lead)
        if len(splits) > 2:
            cutter = Bucketizer(splits=splits, inputCol="_rk", outputCol="_rk_b", handleInvalid="keep")
            tagged = cutter.transform(tagged).drop("_rk")
        else:
            tagged = tagged.withColumnRenamed("_rk", "_rk_b")

    counts = tagged.groupBy("_rk_b").agg(F.count(F.lit(1)).alias("_rk_c"))
    # The offsets table has at most ``n_b`` rows, so one task prefix-sums it.
    before = Window.orderBy("_rk_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rk_b",
        F.coalesce(F.sum("_rk_c").over(before), F.lit(0)).alias("_rk_off"),
        F.sum("_rk_c").over(Window.partitionBy(F.lit(0))).alias(total),
    )
    placed = tagged.join(F.broadcast(offsets), "_rk_b")
    within = Window.partitionBy("_rk_b").orderBy(*order_cols)
    return placed.withColumn(pos, (F.col("_rk_off") + F.row_number().over(within)).cast("long")).drop("_rk_b", "_rk_off")


def values_at_ranks(counts: DataFrame, ranks: DataFrame, buckets: int | None = None) -> DataFrame:
    """``group`` and ``value``: what stands at a given rank of each group, from the highest down.

    ``counts`` has ``group`` (an integer from 0), ``value`` in 0..1 and how often it occurs
    there, ``n``. ``ranks`` has one ``rank`` per group, from 1, and there are few groups.

    Values are dealt into buckets of about equal size, and a table of counts per bucket
    tells in which one a rank falls. Only those buckets are put in order, so no group is
    ever sorted in one task.
    """
    n_b = buckets or default_buckets(counts)
    lead = F.col("group") + (F.lit(1.0) - F.col("value")) / 2
    placed = counts.withColumn("_lead", lead)
    cuts = placed.approxQuantile("_lead", [i / n_b for i in range(1, n_b)], 0.25 / n_b)
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    placed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket").transform(placed) if len(splits) > 2 else placed.withColumn("_bucket", F.lit(0.0))

    before = Window.partitionBy("group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("group", "_bucket").agg(F.sum("n").alias("_in")).withColumn("_before", F.coalesce(F.sum("_in").over(before), F.lit(0)))
    holding = sizes.join(F.broadcast(ranks), "group").where((F.col("_before") < F.col("rank")) & (F.col("rank") <= F.col("_before") + F.col("_in")))
    inside = placed.join(F.broadcast(holding.drop("_in")), ["group", "_bucket"])
    reached = F.col("_before") + F.sum("n").over(Window.partitionBy("group").orderBy(F.col("value").desc()))
    return inside.withColumn("_reached", reached).where(F.col("_reached") >= F.col("rank")).groupBy("group").agg(F.max("value").alias("value"))
