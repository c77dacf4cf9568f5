"""Tests for k-d tree vector search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.kd_tree import TreeSearch, build_tree
from rollbook.llm.vector_search import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import collect_tuples


def brute_force_neighbors(queries, vectors, k):
    neighbors = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return neighbors


def table(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>").coalesce(
        2
    )
    return with_conflicting_columns(df, "shard", "floor", "score")


def test_bounding_boxes_prune_most_points_in_low_dimensions():
    points = np.random.default_rng(0).integers(-999, 999, (8000, 3)).astype(float)
    search = TreeSearch(points, points[:50], 5, np.full(50, -np.inf), np.full(50, -1))
    query_indices, _, scores = search.run(build_tree(points, 16))
    expected = np.sort(points[:50] @ points.T)[:, -5:]
    assert [sorted(scores[query_indices == i]) for i in range(50)] == expected.tolist()
    assert search.scored < 0.05 * 50 * 8000


@pytest.mark.parametrize("dimensions, spread", [(3, 2), (16, 50), (2, 2**30)])
def test_sharded_search_matches_brute_force_with_ties(spark, dimensions, spread):
    points = np.random.default_rng(1).integers(-spread, spread, (400, dimensions))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist(), -20))
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    sizes = {"shard_size": 40, "block_size": 16, "leaf_size": 4}
    neighbors_df = top_inner_products(
        table(spark, queries.items()), table(spark, vectors.items()), 7, **sizes
    )
    assert collect_tuples(neighbors_df) == brute_force_neighbors(queries, vectors, 7)


def test_handles_edge_case_rows_and_fewer_than_k_vectors(spark):
    vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, -1, 5]}
    df = table(
        spark, [*vectors.items(), (1, [1, 2]), (2, [2]), (5, None), (None, [9, 9])]
    )
    assert collect_tuples(
        top_inner_products(df, df, 20, shard_size=2)
    ) == brute_force_neighbors(vectors, vectors, 20)
    assert top_inner_products(df, table(spark, []), 3).isEmpty()


def test_only_finite_vectors_are_quantized(any_mode):
    vectors = [
        [0.5, -0.01],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    df = any_mode.createDataFrame([(vector,) for vector in vectors], "x array<float>")
    assert [row[0] for row in df.select(quantize(F.col("x"), 64)).collect()] == [
        [32, -1],
        [],
        *[None] * 5,
    ]
