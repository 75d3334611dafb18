import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from subtally.llm.neighbours import build_index, find_nearest_neighbours
from subtally.llm.vamana import Graph
from tests.support import collect_sorted

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    points = np.array([[0, 0], [1, 0], [1.1, 0], [0, 2], [9, 0]], float)
    for alpha, expected_neighbours in ((1.0, [1, 3]), (1.2, [1, 3, 4])):
        graph = Graph(points, np.full((5, 4), 5))
        graph.prune(np.array([0]), np.array([[4, 3, 2, 1, 5]]), degree=4, alpha=alpha)
        assert [
            node for node in graph.edges[0] if node != graph.none
        ] == expected_neighbours


def test_recall_against_brute_force_with_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    clusters = rng.normal(size=(6, 32))[rng.integers(6, size=1500)] + rng.normal(
        0, 0.01, (1500, 32)
    )
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(2500, 32)), clusters, np.ones((2000, 32))])
    )
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, shard_vectors=2000)
    assert collect_sorted(index.select(explode("vec_ids"))) == [
        (n,) for n in range(len(vectors))
    ]

    neighbours = defaultdict(list)
    result = find_nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), block_queries=100
    )
    for query_id, rank, vec_id, score in collect_sorted(result):
        assert rank == len(neighbours[query_id]) + 1
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
        neighbours[query_id].append(vec_id)
    hits = 0
    for query_id in range(0, len(vectors), 20):
        ranked_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:10]) & set(neighbours[query_id])
        )
    assert hits >= 0.95 * 10 * len(neighbours)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (4, [1.0, 0.0]),
        (5, [1e30, 0.0]),
    ] * 2
    rows += [
        (4, None),
        (None, [1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {"shard": lit("x"), "score": lit("x")}
    )
    result = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 1 OR vec_id > 5")
    )
    assert collect_sorted(result) == [
        (1, 1, 4, 0.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 3.0),
        (1, 4, 5, 1e30),
    ]
