"""Groups of documents that are nearly the same text.

Every document gets the minima of many universal hash functions over its set of
word shingles. One byte is kept of each minimum, and 8 bytes in a row are a band:
documents that agree on a band are candidates. Equal sets are merged first, so
exact copies cost no comparisons.

Two steps find the links among the candidates of a band:

1. Everyone is compared with one leader of the band. In a group of real copies
   this links nearly all of them at the price of one comparison each.
2. Where a band still has documents of several components, all members outside
   its largest component are compared with all members, in blocks of bounded
   size. A group of near copies can have very many pairs that are almost similar
   enough. So pairs are confirmed right in their block, and only links that join
   two components leave it.

All links are confirmed on the full shingle sets. What remains is the chance that
two similar documents share no band or have too few equal minima to be compared:
together 11 in a million at a similarity of 0.85, and less above it. Nearly all of
it is due to the bands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StructField, StructType

from thoraxkit.llm.components import components
from thoraxkit.llm.hashing import minima, mix
from thoraxkit.llm.shingles import shingle_sets
from thoraxkit.session import checkpoint_root

ROWS = 8
BANDS = 36
#: Documents, and bytes of their texts, that stand in one row or column of blocks.
BLOCK = 256
BLOCK_BYTES = 1 << 24
#: Deviations that an estimate from the minima may lie below the threshold.
SLACK = 6.0


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``n_shingles``, ``key`` of the shingle set and ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(shingles))
                sums = [shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(len(shingles))).sum(dtype=np.uint64)]
                keys.append(np.array(sums, dtype=np.uint64).tobytes())
                least = minima(shingles, ROWS * BANDS) if len(shingles) else np.zeros(0, np.uint8)
                signatures.append(least.tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "key", "signature"])

    schema = StructType(
        [docs.schema["id"], StructField("n_shingles", LongType()), StructField("key", BinaryType()), StructField("signature", BinaryType())]
    )
    return docs.select("id", "text").mapInArrow(sketch, schema)


def _least_matches(percent: int) -> int:
    """Equal minima that a pair at the threshold reaches but for ``SLACK`` deviations."""
    n, p = ROWS * BANDS, percent / 100
    return int(n * p - SLACK * (n * p * (1 - p)) ** 0.5)


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``pairs`` (u, v) whose full sets are similar enough.

    ``v`` may be the leader of very many: its text comes last, so that it isn't
    exchanged once for each of them.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = shingle_sets(batch.column(2).to_pylist(), width)
            right = shingle_sets(batch.column(3).to_pylist(), width)
            keep = []
            for a, b in zip(left, right):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = (
        pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("left")), "u")
        .join(texts.select(F.col("id").alias("v"), F.col("text").alias("right")), "v")
        .select("u", "v", "left", "right")
    )
    return both.mapInArrow(linked, both.select("u", "v").schema)


def _alike(percent: int):
    """Whether two signatures have enough equal minima."""
    least = _least_matches(percent)

    @F.pandas_udf(BooleanType())
    def alike(a, b):
        import pandas as pd

        left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
        right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
        return pd.Series((left == right).sum(axis=1) >= least)

    return alike


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come in order of their ``block``, never with a part of one only."""
    held = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([*held, batch])
        block = rows.column("block").to_numpy()
        cut = int(np.searchsorted(block, block[-1]))
        if cut:
            yield rows.slice(0, cut)
        held = rows.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _common(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of the sets ``others`` shares with the set ``one``. None is empty."""
    every = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, every), len(one) - 1)
    starts = np.cumsum([0, *(len(o) for o in others[:-1])])
    return np.add.reduceat((one[place] == every).astype(np.int64), starts)


def _likely_in_blocks(rows: pa.Table, percent: int) -> Iterator[tuple[int, int, dict[int, np.ndarray]]]:
    """Begin and end of each block of ``rows``, and for asking rows those that may be similar enough."""
    least = _least_matches(percent)
    bounds = np.flatnonzero(np.diff(rows.column("block").to_numpy())) + 1
    band, asks = (rows.column(c).to_numpy() for c in ("band", "asks"))
    component = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy()
    signature = np.frombuffer(b"".join(rows.column("signature").to_pylist()), np.uint8).reshape(len(rows), -1)
    for first, last in zip([0, *bounds], [*bounds, len(rows)]):
        at = np.arange(first, last)
        right, likely = at[~asks[at]], {}
        for one in at[asks[at]]:
            other = right[component[right] != component[one]]
            equal = signature[other] == signature[one]
            other, equal = other[m := equal.sum(axis=1) >= least], equal[m]
            # A pair that shares several bands counts in the first of them.
            other = other[equal.reshape(len(other), BANDS, ROWS).all(axis=2).argmax(axis=1) == band[first]]
            if len(other):
                likely[one] = other
        if likely:
            yield first, last, likely


def _across_components(members: DataFrame, sketched: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Links (u, v) that join the components of each band as far as its members are similar.

    ``members`` has band, slice, id, bytes of the text and component. Texts come only to
    those rows of a block for which signatures leave a candidate.
    """
    sizes = members.groupBy("band", "slice", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    bands = (
        sizes.groupBy("band", "slice")
        .agg(
            F.ceil(F.greatest(F.sum("n") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).alias("m"),
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.count(F.lit(1)).alias("parts"),
        )
        .where(F.col("parts") > 1)
        .drop("parts")
    )
    rows = members.drop("bytes").join(bands, ["band", "slice"]).withColumn("own", F.pmod(F.xxhash64("id"), "m"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1))
    fields = ["band", "slice", "id", "component"]
    # A member stands in one row of blocks and those outside the largest component in one column.
    as_member = rows.select(*fields, F.lit(False).alias("asks"), F.col("own").alias("i"), every.alias("j"))
    as_outsider = rows.where(F.col("component") != F.col("main")).select(*fields, F.lit(True).alias("asks"), every.alias("i"), F.col("own").alias("j"))
    placed = as_member.unionByName(as_outsider).select(F.xxhash64("band", "slice", "i", "j").alias("block"), "band", "asks", "id", "component")

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.repartition("block").sortWithinPartitions("block")

    def involved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            found = [np.concatenate([*likely.values(), list(likely)]) for _, _, likely in _likely_in_blocks(rows, percent)]
            if found:
                yield from rows.take(pa.array(np.unique(np.concatenate(found)))).combine_chunks().to_batches()

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_blocks(batches):
            ids, texts = (rows.column(c).combine_chunks() for c in ("id", "text"))
            component = rows.column("component").combine_chunks().dictionary_encode().indices.to_numpy().copy()
            links = []
            for first, last, likely in _likely_in_blocks(rows, percent):
                block = component[first:last]
                sets = list(shingle_sets(texts.slice(first, last - first).to_pylist(), width))
                for one, other in likely.items():
                    other = other[component[other] != component[one]]
                    if not len(other):
                        continue
                    mine, others = sets[one - first], [sets[o - first] for o in other]
                    common = _common(mine, others)
                    union = len(mine) + np.array([len(o) for o in others]) - common
                    for found in other[100 * common >= percent * union]:
                        if component[found] != component[one]:
                            links.append((one, found))
                            block[block == component[found]] = component[one]
            u, v = np.array(links, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(u)), ids.take(pa.array(v))], ["u", "v"])

    kind = members.schema["id"].dataType
    signed = in_blocks(placed.join(sketched.select("id", "signature"), "id").select(*placed.columns, "signature"))
    chosen = signed.mapInArrow(involved, signed.schema)
    return in_blocks(chosen.join(texts, "id").select(*signed.columns, "text")).mapInArrow(confirmed, StructType([StructField("u", kind), StructField("v", kind)]))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, width: int = 5
) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Two documents are linked if their sets of ``width``-word shingles have at
    least ``percent`` % of their union in common. ``component_id`` is the smallest
    id that links lead to, and ``kept`` marks the document that has it.

    A text of fewer words has its whole sequence as the only shingle. A null,
    empty or blank text has none and is linked with nothing. Rows with equal ids and
    texts share a component and are kept together. If the texts differ, a row belongs to
    the component of its own text or of another one with its id, so give such rows ids
    of their own. A row without an id has no component and is kept. An empty table gives
    an empty result.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = _sketch(docs, width).checkpoint()
    sets = (
        sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
        .groupBy("key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    slices = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(F.col("signature"), i * ROWS + 1, F.lit(ROWS)))
    banded = sets.select("id", F.posexplode(slices).alias("band", "slice"))
    leaders = (
        banded.groupBy("band", "slice")
        .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("leader"))
        .where(F.col("n") > 1)
        .select("band", "slice", "leader")
    )
    crowd = banded.join(leaders, ["band", "slice"]).checkpoint()
    involved = crowd.select("id").distinct()
    texts = docs.join(involved, "id", "left_semi").checkpoint()

    sketched = sets.select("id", "n_shingles", "signature")
    asked = crowd.where(F.col("id") != F.col("leader")).select(F.col("id").alias("u"), F.col("leader").alias("v")).distinct()
    likely = (
        asked.join(sketched.toDF("u", "n_u", "signature_u"), "u")
        .join(sketched.toDF("v", "n_v", "signature_v"), "v")
        .where(_sizes_allow(F.col("n_u"), F.col("n_v"), percent))
        .where(_alike(percent)("signature_u", "signature_v"))
        .select("u", "v")
    )
    links = _confirmed(likely, texts, percent, width).checkpoint()
    found = components(links)

    members = (
        crowd.select("band", "slice", "id")
        .join(found.withColumnRenamed("node", "id"), "id", "left")
        .join(texts.select("id", F.octet_length("text").alias("bytes")), "id")
        .select("band", "slice", "id", "bytes", F.coalesce("component", "id").alias("component"))
    )
    more = _across_components(members, sketched, texts, percent, width)
    # The stars found so far stand for the links behind them.
    found = components(found.toDF("u", "v").unionByName(more))

    by_set = sets.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "key", F.coalesce("component", "id").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n_shingles", "key")
        .join(by_set, "key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
