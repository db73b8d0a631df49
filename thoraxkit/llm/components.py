"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: the first links every neighbour
above a node to the least node around it, the second does so for the neighbours
below. Each step keeps the components and the number of links doesn't grow. In
the end every node is linked to the least one of its component, after a number of
rounds that grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thoraxkit.session import checkpoint_root


def _star(links: DataFrame) -> DataFrame:
    """Link all ``v`` of a ``u``, and ``u`` itself, to the least of them."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least.withColumn("least", F.least("u", "least")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _star(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Expects the smaller end of each link in ``v``."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u").where(F.col("v") != F.col("least")).select(F.col("v").alias("u"), F.col("least").alias("v"))
    return moved.unionByName(least.select("u", F.col("least").alias("v")))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node, for every linked node.

    ``links`` has the two columns ``u`` and ``v`` of one type, in any order.
    Repeated links and links of a node to itself do no harm; a link with a null
    end is left out. A node without links isn't in the result.
    """
    checkpoint_root(links.sparkSession)
    ends = [F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")]
    links = links.dropna().where(F.col("u") != F.col("v")).select(*ends).distinct().checkpoint()
    state = None
    while True:
        links = _small_star(_large_star(links).distinct()).distinct().checkpoint()
        # The sum of hashes is that of the set of links, in whatever order it comes.
        row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
