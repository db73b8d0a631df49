"""Exact nearest vectors by inner product, with bounds from segment statistics.

A vector is cut into equal segments, and each segment is described by its mean
and deviation. For two segments of length n the inner product is at most
n * (mean * mean + deviation * deviation), by Cauchy-Schwarz on what the means
leave over. The same figures give the least possible distance of two vectors, so
this is the usual lower bound seen from the other side. With few long segments
the bound is cheap, with many short ones it is tight: candidates pass from coarse
to fine, and exact products are computed for what is left.

Queries and candidates are dealt into the rows and columns of a grid. Each cell
holds one block of either, is searched by itself, and passes on only its best
results for the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Segments per vector, coarse to fine.
LEVELS = (1, 4, 16)
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
#: Candidates ranked first, to have a good threshold for the rest of a block.
PROBE = 256


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that their products add up to the bound."""
    edges = np.linspace(0, vectors.shape[1], min(segments, vectors.shape[1]) + 1).astype(int)[:-1]
    sizes = np.diff([*edges, vectors.shape[1]])
    means = np.add.reduceat(vectors, edges, axis=1) / sizes
    rest = vectors - np.repeat(means, sizes, axis=1)
    deviations = np.sqrt(np.add.reduceat(rest * rest, edges, axis=1) / sizes)
    return np.concatenate([means, deviations], axis=1) * np.sqrt(np.concatenate([sizes, sizes]))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of the ``k`` best of a block for each query."""
    stats = [(_statistics(queries.astype(np.float64), n), _statistics(vectors.astype(np.float64), n)) for n in LEVELS]
    coarse = stats[0][0] @ stats[0][1].T
    # Bounds are rounded; a candidate may only go if it is out of reach by more than that.
    norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1)) * np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
    slack = 1.0 + norms * 1e-9
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q in range(len(query_ids)):
        others = np.flatnonzero(ids != query_ids[q])
        bound = coarse[q, others]
        if len(others) > PROBE:
            top = np.argpartition(-bound, PROBE)
            probe, rest, bound = others[top[:PROBE]], others[top[PROBE:]], bound[top[PROBE:]]
        else:
            probe, rest, bound = others, others[:0], bound[:0]
        scores = _products(queries[q : q + 1], vectors[probe])[0]
        if len(scores) >= k:
            least = np.partition(scores, len(scores) - k)[len(scores) - k] - slack[q]
            rest = rest[bound >= least]
            for of_query, of_vectors in stats[1:]:
                rest = rest[of_vectors[rest] @ of_query[q] >= least]
        if len(rest):
            probe = np.concatenate([probe, rest])
            scores = np.concatenate([scores, _products(queries[q : q + 1], vectors[rest])[0]])
        best = _best(ids[probe], scores, k)
        out.append((np.full(len(best), query_ids[q]), ids[probe][best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def whole_components(embedding: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if a component is null or not finite."""
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    odd = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(odd, F.lit(True)), scaled)


def top_matches(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", k: int = 10
) -> DataFrame:
    """``query_id``, ``rank``, ``id_col`` and ``score`` of the ``k`` highest inner products.

    Both tables hold whole numbers; scores are exact if they fit a long. Equal
    scores rank by the smaller id, and a query never finds its own id. Fewer than
    ``k`` other rows give fewer results. Null vectors, ids and components take no
    part, nor do empty vectors, and vectors of different lengths have no product.
    A repeated row is a candidate once for each time it occurs.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        whole = ~F.exists("vector", lambda x: x.isNull())
        return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & whole)

    given, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    rows, columns = (max(1, -(-df.count() // size)) for df, size in ((given, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))
    length, block = F.size("vector").alias("length"), F.xxhash64("id")
    every_column = F.explode(F.sequence(F.lit(0), F.lit(columns - 1)))
    every_row = F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))
    dealt = given.select(
        length, "id", "vector", F.lit(False).alias("asks"), F.pmod(block, F.lit(rows)).alias("row"), every_column.alias("column")
    ).unionByName(
        asked.select(length, "id", "vector", F.lit(True).alias("asks"), every_row.alias("row"), F.pmod(block, F.lit(columns)).alias("column"))
    )
    meetings = (
        dealt.groupBy("length", "row", "column")
        .agg(
            *[
                collected.alias(f"{side}_{name}")
                for side, chosen in (("query", F.col("asks")), ("other", ~F.col("asks")))
                for name, collected in (
                    ("ids", F.collect_list(F.when(chosen, F.col("id")))),
                    ("values", F.flatten(F.collect_list(F.when(chosen, F.col("vector"))))),
                )
            ]
        )
        .where((F.size("query_ids") > 0) & (F.size("other_ids") > 0))
        .select("query_ids", "query_values", "other_ids", "other_values")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part = batch.slice(row, 1)
                query_ids, values, ids, others = (part.column(i).flatten().to_numpy() for i in range(4))
                found = search_block(
                    query_ids, values.reshape(len(query_ids), -1), ids, others.reshape(len(ids), -1), k
                )
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "id", "score"])

    schema = StructType([StructField(c, LongType()) for c in ("query_id", "id", "score")])
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        meetings.mapInArrow(search, schema)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
