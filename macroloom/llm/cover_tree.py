"""Exact maximum inner product search over integer vectors, using two cover trees.

Based on the dual-tree max-kernel search of Curtin and Ram (2014). Queries and data are each indexed
in a cover tree, where a node is a centre point and a radius covering all its descendants. Scores
between the points under two nodes are bounded by the score of their centres plus a radius term. A
node pair is pruned when this upper bound is below the worst k-th score under the query node.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, raise_error, transform, when

from macroloom.llm.arrays import lengths_to_offsets, concat_ranges
from macroloom.llm.vectors import (
    Arrays,
    find_top_k_matches,
    filter_finite_vectors,
    build_shards,
    kth_largest,
)

# The covering distance shrinks by this factor from one level to the next.
BASE = 1.3

# Below these squared norms, scores and squared distances are exact as doubles and as longs.
DOUBLE_LIMIT, LONG_LIMIT = 2.0**50, 2.0**60

# Scores that overflow a long are clamped to plus or minus this value for ranking.
INT64_MAX = 2**63 - 1

# Relative tolerance that widens the bounds so rounding errors never prune a valid result.
PRUNING_TOLERANCE = 1e-12


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    scale: float = 1,
    shard_rows: int = 4096,
) -> DataFrame:
    """Return each query's exact top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each component x is quantized to floor(``scale`` * x), and scores are integer inner products.
    Ties go to the smaller id. A query never matches its own id, and returns all other rows if there
    are fewer than ``k``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Zero and
    empty vectors are kept. Rows are deduplicated by id, keeping the smallest vector. Short vectors
    are zero-padded, other columns are ignored, and the result is empty if either input is empty.

    Vectors with a norm of 2**30 or more after scaling, whose distances could overflow, are scored
    exactly outside the trees. The job fails if the magnitude of an output score reaches
    ``INT64_MAX``, or if a scaled component overflows a double.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def safe_floor(x: Column) -> Column:
        # Larger doubles are already integers, and may overflow the long that floor returns.
        return when(F.abs(x) < 2.0**52, floor(x).cast("double")).otherwise(x)

    def quantize(df: DataFrame) -> DataFrame:
        quantized = transform("vector", lambda x: safe_floor(x * float(scale)))
        return filter_finite_vectors(df, id_col, vector_col).withColumn(
            "vector", quantized
        )

    data_shards = build_shards(
        quantize(vectors), shard_rows, _build_index, copies=k + 1
    )
    query_shards = build_shards(quantize(queries), shard_rows, _build_index)
    top_k = find_top_k_matches(
        query_shards, data_shards, partial(_search_all, wanted=k + 1), k, "long"
    )
    message = format_string(
        "The score of %d and %d overflows a long", "query_id", "vec_id"
    )
    in_range = top_k.score.between(1 - INT64_MAX, INT64_MAX - 1)
    return top_k.withColumn(
        "score", when(in_range, top_k.score).otherwise(raise_error(message))
    )


def _build_index(points: np.ndarray) -> Arrays:
    """Build a cover tree index. Large-norm outliers are stored separately and zeroed in ``points``."""
    if not np.isfinite(points).all():
        raise OverflowError("A component overflows a double when it is scaled")
    is_outlier = (
        np.square(points.clip(-LONG_LIMIT, LONG_LIMIT)).sum(axis=1) >= LONG_LIMIT
    )
    inlier_indices = np.flatnonzero(~is_outlier)
    index = {"points": np.where(is_outlier[:, None], 0, points)}
    if len(inlier_indices):
        tree = build_cover_tree(points[inlier_indices])
        cast_points = index["points"].astype(tree["points"].dtype)
        index = tree | {
            "points": cast_points,
            "centres": inlier_indices[tree["centres"]],
        }
    return index | {
        "near": inlier_indices,
        "far": np.flatnonzero(is_outlier),
        "outliers": points[is_outlier],
    }


def _search_all(queries: Arrays, data: Arrays, wanted: int) -> Iterator[tuple]:
    """Search the trees, then brute-force pairs with an outlier using arbitrary-precision integers."""
    if len(queries["near"]) and len(data["near"]):
        yield from dual_tree_search(queries, data, wanted)

    def to_python_ints(index: Arrays, subset: str) -> np.ndarray:
        points = (
            index["outliers"] if subset == "far" else index["points"][index["near"]]
        )
        return np.frompyfunc(int, 1, 1)(points)

    for query_subset, data_subset in (("near", "far"), ("far", "near"), ("far", "far")):
        if len(queries[query_subset]) and len(data[data_subset]):
            points = to_python_ints(data, data_subset)
            for query_row, query in zip(
                queries[query_subset], to_python_ints(queries, query_subset)
            ):
                scores = points[:, : len(query)] @ query[: points.shape[1]]
                yield query_row, data[data_subset], scores.clip(
                    -INT64_MAX, INT64_MAX
                ).astype(np.int64)


def build_cover_tree(points: np.ndarray) -> Arrays:
    """Index integer points. Node 0 is the root, and every point is the centre of one leaf.

    Node i has the children ``children[i] .. children[i + 1]``. The first shares its parent's centre
    (nesting). Each child covers its points within the next level's distance (covering), and lies
    farther than that from its siblings (separation).
    """
    if np.square(points).sum(axis=1).max() >= DOUBLE_LIMIT:
        points = points.astype(np.int64)
    sq_norms = np.square(points).sum(axis=1)
    centres, radii, n_children = [], [], []
    queue = deque([np.arange(len(points))])
    while queue:
        members = queue.popleft()
        radius, clusters = (
            _split_node(points[members], sq_norms[members])
            if len(members) > 1
            else (0, [])
        )
        queue.extend(members[cluster] for cluster in clusters)
        centres.append(members[0])
        radii.append(radius)
        n_children.append(len(clusters))
    return {
        "points": points,
        "centres": np.array(centres),
        "lengths": np.sqrt(sq_norms[centres]),
        "radii": np.array(radii, float),
        "children": 1 + lengths_to_offsets(n_children),
    }


def _split_node(
    points: np.ndarray, sq_norms: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the radius around the first point and each child's point indices, centre first."""

    def squared_distances(start: int) -> np.ndarray:
        return sq_norms[start:] + sq_norms[start] - 2 * (points[start:] @ points[start])

    max_sq_distance = float(squared_distances(0).max())
    if not max_sq_distance:
        return 0, list(np.arange(len(points))[:, None])
    level = ceil(log(max_sq_distance, BASE**2) - 1e-9)
    sq_cover_radius = BASE ** (2 * (level - 1))
    uncovered = np.ones(len(points), bool)
    clusters = []
    for centre in range(len(points)):
        if uncovered[centre]:
            in_radius = uncovered[centre:] & (
                squared_distances(centre) <= sq_cover_radius
            )
            clusters.append(centre + np.flatnonzero(in_radius))
            uncovered[clusters[-1]] = False
    return max_sq_distance**0.5, clusters


def dual_tree_search(queries: Arrays, data: Arrays, wanted: int) -> Iterator[tuple]:
    """Yield each query with its unpruned candidates and scores, which include its top ``wanted``.

    Each query node is paired with a frontier of data nodes. After pruning, data nodes with at least
    the query node's radius are expanded; when none remain, the search descends to its children.
    """
    query_points = queries["points"]
    data_points = data["points"]
    if query_points.dtype != data_points.dtype:
        query_points = query_points.astype(np.int64)
        data_points = data_points.astype(np.int64)
    centres = data["centres"]
    first_child = data["children"][:-1]
    n_children = np.diff(data["children"])

    stack = [(0, np.zeros(1, np.int64), data_points[centres[:1]])]
    while stack:
        node, frontier, frontier_points = stack.pop()
        query = query_points[queries["centres"][node]]
        radius = queries["radii"][node]
        scores = frontier_points @ query
        while True:
            is_candidate = _candidate_node_mask(
                data, frontier, scores, queries["lengths"][node], radius, wanted
            )
            frontier, scores = frontier[is_candidate], scores[is_candidate]
            should_expand = (n_children[frontier] > 0) & (
                data["radii"][frontier] >= radius
            )
            if not should_expand.any():
                break
            data_children = concat_ranges(
                first_child[frontier[should_expand]],
                n_children[frontier[should_expand]],
            )
            frontier = np.concatenate([frontier[~should_expand], data_children])
            scores = np.concatenate(
                [scores[~should_expand], data_points[centres[data_children]] @ query]
            )
        if query_children := range(*queries["children"][node : node + 2]):
            frontier_points = data_points[centres[frontier]]
            stack += [(child, frontier, frontier_points) for child in query_children]
        else:
            yield queries["centres"][node], centres[frontier], scores.astype(np.int64)


def _candidate_node_mask(
    data: Arrays,
    nodes: np.ndarray,
    scores: np.ndarray,
    norm: float,
    radius: float,
    wanted: int,
) -> np.ndarray:
    """Return a mask of data nodes that may hold a result for a query node of this norm and radius."""
    data_norms = data["lengths"][nodes]
    data_radii = data["radii"][nodes]
    margin = (radius + PRUNING_TOLERANCE * (norm + radius)) * data_norms
    kth_lower_bound = kth_largest(scores - margin, wanted)
    return (
        scores + margin + data_radii * (norm + radius) * (1 + PRUNING_TOLERANCE)
        >= kth_lower_bound
    )
