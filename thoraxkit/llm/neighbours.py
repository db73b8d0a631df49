"""Give every row a value of the next row in the order of an id.

One window over everything would sort all rows in a single task. Here the ids are
cut into about sqrt(N) ranges, each range is ordered by itself, and the first row
of every range is also sent to the range before it.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.llm.text import root_groups

LAST = (1 << 63) - 1


def in_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` with ``range`` and ``guest``, for windows over the order of ``id``.

    ``id`` is a long; null ids come last. A guest is the copy of a range's first
    row in the range before it, where it follows all others; the last range gets
    the first row of all. Windows by ``range`` in the order of (guest, id) see the
    next row of every row that isn't a guest.
    """
    rows = rows.withColumn("id", F.coalesce("id", F.lit(LAST)))
    ranges = root_groups(rows)
    cuts = sorted(set(rows.approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.25 / ranges))) if ranges > 1 else []
    if cuts:
        dealt = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="id", outputCol="range").transform(rows)
    else:
        dealt = rows.withColumn("range", F.lit(0.0))
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(Window.partitionBy(F.lit(0))))
    firsts = dealt.groupBy("range").agg(F.min("id").alias("id")).select("id", before.alias("before"))
    # One row per range, so about sqrt(N) of them.
    homes = F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    return (
        dealt.join(F.broadcast(firsts), "id", "left")
        .withColumn("home", F.explode(F.filter(homes, lambda h: h["range"].isNotNull())))
        .select(*rows.columns, "home.range", "home.guest")
        .withColumn("id", F.when(F.col("id") != LAST, F.col("id")))
    )
