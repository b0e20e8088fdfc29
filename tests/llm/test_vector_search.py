"""Tests for approximate and exact vector search, validated against brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from macroloom.llm import jobs
from macroloom.llm.cover_tree import (
    BASE,
    dual_tree_search,
    build_cover_tree,
    top_inner_products,
)
from macroloom.llm.prefix_forest import (
    iter_candidates,
    nearest_neighbours,
    plant_forest,
)
from tests.llm.corpus import read_stored_rows

INVALID_VECTOR_ROWS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan]),
    (904, [math.inf]),
    (None, [9.0]),
]


def create_vectors_df(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        {name: lit("mine") for name in ("id", "vector", "score", "rank")}
    )


def brute_force_neighbors(rows, k, query_stride):
    ids = np.array([vec_id for vec_id, _ in rows])
    points = np.array([vector for _, vector in rows])
    expected = []
    for query_id, query in zip(
        ids[ids % query_stride == 0], points[ids % query_stride == 0]
    ):
        scores = (points * query).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        expected += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    return sorted(expected)


def quantize_vectors(rows, scale):
    return [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]


def assert_good_recall(actual, rows, k, query_stride):
    expected = brute_force_neighbors(rows, k, query_stride)
    vectors = dict(rows)
    ranked = defaultdict(list)
    for query_id, rank, neighbor_id, score in sorted(actual):
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbor_id]), abs=1e-12
        )
        ranked[query_id].append((-score, neighbor_id))
        assert rank == len(ranked[query_id]) and ranked[query_id] == sorted(
            ranked[query_id]
        )
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)


def test_recall_with_varying_norms_multiple_shards_and_duplicates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(0.3, 1, (3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, shard_rows=1100
    )
    assert_good_recall(result_df.collect(), rows, 20, 20)


def test_forest_candidate_set_grows_with_search_budget():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(200, 32)), 10, axis=0) + rng.normal(
        0, 0.05, (2000, 32)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = plant_forest(points, n_trees=16, seed=0)
    small_set, large_set, full_set = (
        set(*iter_candidates(forest, points[:1], n)) for n in (160, 999, 10**6)
    )
    assert (
        set(range(10)) <= small_set < large_set < full_set
        and len(small_set) < 200
        and len(full_set) == 2000
    )


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_handles_ties_duplicates_short_vectors_and_invalid_rows(spark, search):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (4, [3.0]),
        (2, [3.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = create_vectors_df(
        spark, [*rows, (3, [7.0, 7.0]), (5, [0.0, 0.0]), *INVALID_VECTOR_ROWS]
    )
    actual = sorted(
        map(
            tuple, search(vectors_df.filter("vec_id IN (1, 903)"), vectors_df).collect()
        )
    )
    expected_tail = (
        [(1, 3, 3, -1)]
        if search is nearest_neighbours
        else [(1, 3, 5, 0), (1, 4, 3, -1)]
    )
    assert actual == [(1, 1, 2, 3), (1, 2, 4, 3), *expected_tail]


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_input_or_self_match_returns_no_rows(spark, search):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1.0])])
    for inputs in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert search(*inputs).count() == 0


@pytest.mark.parametrize(("n_dimensions", "scale"), [(2, 3), (16, 256), (4, 5e7)])
def test_cover_tree_search_matches_brute_force(spark, n_dimensions, scale):
    points = np.random.default_rng(2).normal(size=(700, n_dimensions))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    queries_df = vectors_df.filter("vec_id % 2 = 0")
    result_df = top_inner_products(queries_df, vectors_df, scale=scale, shard_rows=200)
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbors(
        quantize_vectors(rows, scale), 5, 2
    )


@pytest.mark.parametrize("shard_rows", [2, 100])
def test_large_magnitude_vectors_are_scored_exactly(spark, shard_rows):
    points = np.random.default_rng(5).integers(-99, 99, (12, 3)).astype(float).tolist()
    points += [
        [2.0**52 + 1, 3.0, 0.0],
        [-7.0, 2.0**30, 1.0],
        [5.0, -(2.0**31), 2.0**40],
    ]
    rows = list(enumerate(points))
    result_df = top_inner_products(
        create_vectors_df(spark, rows),
        create_vectors_df(spark, rows),
        shard_rows=shard_rows,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_neighbors(
        quantize_vectors(rows, 1), 5, 1
    )


def test_score_overflow_raises_only_within_top_k(spark):
    vectors_df = create_vectors_df(spark, [(1, [1e30, -1e30, 7.0]), (2, [-1e30])])
    query_df = create_vectors_df(spark, [(0, [1.0, 1.0, 1.0])])
    assert [
        tuple(row) for row in top_inner_products(query_df, vectors_df, 1).collect()
    ] == [(0, 1, 1, 7)]
    with pytest.raises(Exception, match="score of 0 and 2 overflows"):
        top_inner_products(query_df, vectors_df, 2).collect()


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = np.random.default_rng(3).integers(-99, 99, (300, 3)).astype(float)
    tree = build_cover_tree(points)

    def validate_and_collect_leaves(node):
        children = range(*tree["children"][node : node + 2])
        if not children:
            return [tree["centres"][node]]
        leaves = [
            leaf for child in children for leaf in validate_and_collect_leaves(child)
        ]
        centre = points[tree["centres"][node]]
        radius = tree["radii"][node]
        assert tree["centres"][children[0]] == tree["centres"][node]
        assert np.linalg.norm(points[leaves] - centre, axis=1).max() == pytest.approx(
            radius
        )
        for a, b in combinations(points[tree["centres"][children]], 2):
            assert np.linalg.norm(a - b) >= radius / BASE
        return leaves

    assert sorted(validate_and_collect_leaves(0)) == list(range(300))


def test_dual_tree_search_prunes_most_pairs_before_scoring():
    class CountingArray(np.ndarray):
        scored = 0

        def __matmul__(self, query):
            CountingArray.scored += len(self)
            return np.asarray(self) @ query

    rng = np.random.default_rng(4)
    query_tree, data_tree = (
        build_cover_tree(np.floor(rng.normal(0, 300, (n, 3)))) for n in (200, 4000)
    )
    data_tree["points"] = data_tree["points"].view(CountingArray)
    assert len(list(dual_tree_search(query_tree, data_tree, wanted=5))) == 200
    assert 0 < CountingArray.scored < 200 * 4000 / 4


def test_search_jobs_on_sample_embeddings(spark, folders):
    rows = read_stored_rows(folders["small"], "embeddings", "vec_id", "embedding")
    assert_good_recall(
        jobs.approximate_neighbours(spark, folders["small"]).collect(), rows, 20, 20
    )
    exact_df = jobs.exact_neighbours(spark, folders["small"])
    assert [dtype for _, dtype in exact_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert sorted(map(tuple, exact_df.collect())) == brute_force_neighbors(
        quantize_vectors(rows, 256), 5, 50
    )
