"""Placement by a weighted tree: shares, gapless slots and confined movement."""

from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from thoraxkit.llm.shard_tree import Node, place, regular_tree, shard_of, with_new_shard

TREE = regular_tree(2, 2, 3)


def test_slots_have_no_gaps_and_a_new_shard_only_gains(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("old").alias("slot"), F.lit("x").alias("key"))
    rows = place(docs, TREE, grown=with_new_shard(TREE, 12)).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
        assert row.grown_shard in (row.shard, 12) and row.key == "x"
    assert sorted(slots) == list(range(12))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert 150 < sum(row.grown_shard == 12 for row in rows) < 320


def test_movement_stays_within_what_changed(spark):
    """With a heavier rack, rows leave other racks or regions only for that rack."""
    region = TREE.children[0]
    heavier = tuple(replace(leaf, own_weight=3.0) for leaf in region.children[0].children)
    racks = (Node(region.children[0].name, children=heavier), *region.children[1:])
    changed = Node("root", children=(Node(region.name, children=racks), *TREE.children[1:]))
    key = F.col("id").cast("string")
    rows = spark.range(4000).select(shard_of(key, TREE).alias("old"), shard_of(key, changed).alias("new")).collect()
    moved = Counter((r.old // 3, r.new // 3) for r in rows if r.old != r.new)
    assert moved and all(new in (0, 1) for _, new in moved)
    assert not any(old == 0 for old, _ in moved)
    weights = Counter(r.new // 3 for r in rows)
    assert weights[0] > 2 * weights[1]


def test_odd_ids(spark):
    docs = spark.createDataFrame([(None,), (None,), (5,), (5,)], "doc_id long")
    rows = place(docs, TREE).collect()
    assert len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == 4
    assert place(docs.limit(0), TREE).count() == 0
