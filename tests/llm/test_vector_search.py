"""Best inner products against a full comparison, with ties and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from thoraxkit.llm.vector_search import _statistics, search_block, top_matches, whole_components


def test_matches_equal_a_full_comparison(spark):
    chance = np.random.default_rng(2)
    vectors = chance.integers(-4, 5, (700, 12))
    vectors[300:500] = vectors[300]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, vector array<long>, rank string")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_matches(table, table.where(F.col("vec_id") % 50 == 0)).collect()}
    for query in range(0, 700, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != query][:10]
        assert [got[query, rank + 1] for rank in range(10)] == [(i, scores[i]) for i in best]
    assert len(got) == 140


def test_bounds_are_never_below_the_product():
    chance = np.random.default_rng(3)
    a, b = chance.normal(size=(50, 20)), chance.normal(size=(60, 20)) + 1
    for segments in (1, 3, 20, 64):
        assert (_statistics(a, segments) @ _statistics(b, segments).T >= a @ b.T - 1e-9).all()


def test_large_blocks_prune_without_loss():
    chance = np.random.default_rng(4)
    vectors = chance.integers(-900, 900, (3000, 16)) * np.repeat(chance.integers(1, 9, 3000), 16).reshape(3000, 16)
    _, ids, scores = search_block(np.array([-1]), vectors[:1], np.arange(3000), vectors, 10)
    assert scores.tolist() == sorted((vectors @ vectors[0]).tolist(), reverse=True)[:10]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.0001]), (1, [nan, 1.0]), (2, [inf, 1.0]), (3, None), (4, [None, 1.0]), (5, []), (6, [1.0]), (7, [0.25, 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    got = [tuple(r) for r in top_matches(table, table).collect()]
    assert sorted(got) == [(0, 1, 7, 512 * 256 - 1024), (7, 1, 0, 512 * 256 - 1024)]
    assert top_matches(table.limit(0), table.limit(0)).count() == 0
