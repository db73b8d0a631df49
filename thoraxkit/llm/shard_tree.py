"""Place rows into shards by descending a weighted tree of hash draws.

Shards stand in racks and racks in regions. At each level every child of the
current node draws an exponential number from the row's key and the child's
name, divided by the child's weight, and the smallest draw wins. A child is
chosen in proportion to its weight, and its draw depends on nothing but itself:
when weights change, a row moves only towards a subtree that gained weight or
out of one that lost it, and rows elsewhere stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thoraxkit.llm.text import root_groups


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A shard has a number, the others have children."""

    name: str
    own_weight: float = 1.0
    shard: int | None = None
    children: tuple[Node, ...] = field(default=())

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def regular_tree(regions: int, racks: int, shards: int) -> Node:
    """Equal regions of equal racks of equal shards, numbered from 0."""

    def rack(region: int, number: int) -> Node:
        first = (region * racks + number) * shards
        leaves = tuple(Node(f"shard{s}", shard=s) for s in range(first, first + shards))
        return Node(f"region{region}/rack{number}", children=leaves)

    return Node(
        "root",
        children=tuple(
            Node(f"region{r}", children=tuple(rack(r, k) for k in range(racks))) for r in range(regions)
        ),
    )


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` with one more shard, in a region of its own.

    Only that region gains weight, so every row that moves goes to the new shard.
    """
    leaf = Node(f"shard{shard}", weight, shard)
    region = Node(f"region-of-{shard}", children=(Node(f"rack-of-{shard}", children=(leaf,)),))
    return Node(tree.name, children=(*tree.children, region))


def _draw(key: Column, node: Node) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(node.name)), 11)
    uniform = (bits.cast("double") + 0.5) / float(1 << 53)
    return -F.ln(uniform) / F.lit(float(node.weight))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches in ``tree``; nodes of weight 0 get no rows."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    children: Sequence[Node] = [c for c in tree.children if c.weight > 0]
    if not children:
        raise ValueError(f"{tree.name} has no shard with a weight above 0")
    if len(children) == 1:
        return shard_of(key, children[0])
    draws = [F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("child")) for i, c in enumerate(children)]
    winner = F.least(*draws).getField("child")
    if all(c.shard is not None for c in children):
        return F.element_at(F.array(*[F.lit(c.shard) for c in children]), winner + 1)
    chosen = F.when(winner == 0, shard_of(key, children[0]))
    for i, child in enumerate(children[1:], 1):
        chosen = chosen.when(winner == i, shard_of(key, child))
    return chosen


def place(docs: DataFrame, tree: Node, id_col: str = "doc_id", grown: Node | None = None) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, and with ``grown`` also ``grown_shard``.

    The shard depends on the id and the tree alone, so a rerun, another row order
    or other rows change nothing. Slots number the rows of a shard from 0 without
    gaps. They are counted in groups of about sqrt(N) rows, whose offsets come
    from a table of as many groups, so a large shard isn't numbered by one task.
    Rows without an id hash like any other value and share a shard. Rows with
    equal ids share one too; which of them has the lower slot is open. Columns
    named like the results are replaced.
    """
    groups = root_groups(docs)
    key = F.col(id_col).cast("string")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        key.alias("key"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(groups)).alias("part"),
    )
    ids = docs.select(F.col(id_col).cast("string").alias("key"))
    counts = (
        ids.select(shard_of(F.col("key"), tree).alias("shard"), F.pmod(F.xxhash64(F.lit("slot"), "key"), F.lit(groups)).alias("part"))
        .groupBy("shard", "part")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "part").orderBy("key")
    slot = F.col("offset") + F.row_number().over(within) - 1
    results = {"shard": F.col("shard"), "slot": slot.cast("long")} | ({"grown_shard": F.col("grown_shard")} if grown else {})
    return rows.join(offsets, ["shard", "part"]).select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns if c not in results],
        *[value.alias(name) for name, value in results.items()],
    )
