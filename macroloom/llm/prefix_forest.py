"""Approximate maximum inner product search with an LSH forest.

Based on Bawa, Condie and Ganesan (2005). Each tree hashes a vector to a long code of
random-hyperplane bits and is stored as a sorted array of those codes, so vectors with a common
prefix are contiguous. A query first finds its longest matching prefix in each tree. The prefixes
are then shortened one bit at a time, in sync across all trees, until they cover enough
candidates. Only those candidates are scored.

An extra coordinate gives all vectors in a shard the same norm (Neyshabur and Srebro, 2015), which
turns large inner products into the small angles that hyperplane hashing detects.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from macroloom.llm.arrays import concat_ranges
from macroloom.llm.vectors import (
    Arrays,
    find_top_k_matches,
    filter_finite_vectors,
    build_shards,
    kth_largest,
)

# Hash code length. The higher bits store the tree index, so one array holds the whole forest.
HASH_BITS = 48

# Maximum number of queries per block that are also run by brute force to estimate recall.
RECALL_PROBES = 48

# Batch size for hashing vectors and for generating query candidates.
STEP_ROWS = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    target_recall: float = 0.96,
    n_trees: int = 128,
    shard_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact double-precision inner products, and ties are broken by the smaller id. A
    query never matches its own id, and returns all other rows if there are fewer than ``k``. The
    candidate count is calibrated per shard: it is increased until a sample of ``RECALL_PROBES``
    queries reaches ``target_recall`` against brute force.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the smallest vector. Short vectors
    are zero-padded, other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 < target_recall <= 1 or not 0 < n_trees < 2 ** (63 - HASH_BITS):
        raise ValueError("k, target_recall or n_trees is out of range")

    def filter_valid_vectors(df: DataFrame) -> DataFrame:
        return filter_finite_vectors(df, id_col, vector_col).filter(
            "exists(vector, x -> x != 0)"
        )

    build_index = partial(plant_forest, n_trees=n_trees, seed=seed)
    shards = build_shards(
        filter_valid_vectors(vectors), shard_rows, build_index, copies=k + 1
    )
    blocks = build_shards(filter_valid_vectors(queries), shard_rows, lambda points: {})
    search = partial(_search, wanted=k + 1, target_recall=target_recall)
    return find_top_k_matches(blocks, shards, search, k, "double")


def plant_forest(points: np.ndarray, n_trees: int, seed: int) -> Arrays:
    """Build an LSH forest: the hyperplanes, all trees' sorted hash codes and their point indices."""
    centred = points / np.abs(points).max()
    centred -= centred.mean(axis=0)
    squared_norms = np.square(centred).sum(axis=1)
    augmented = np.column_stack([np.sqrt(squared_norms.max() - squared_norms), centred])
    shape = (augmented.shape[1], n_trees * HASH_BITS)
    planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
    hash_codes = _compute_hash_codes(augmented, planes).ravel()
    order = np.argsort(hash_codes)
    point_indices = (order // n_trees).astype(np.int32)
    return {"planes": planes, "strings": hash_codes[order], "places": point_indices}


def iter_candidates(
    forest: Arrays, queries: np.ndarray, min_entries: int
) -> Iterator[np.ndarray]:
    """Yield each query's candidate indices from the longest prefixes that cover ``min_entries``."""
    hash_codes = forest["strings"]
    planes = forest["planes"][1:]
    for offset in range(0, len(queries), STEP_ROWS):
        batch = queries[offset : offset + STEP_ROWS]
        batch = batch[:, : len(planes)] / np.abs(batch).max(axis=1, keepdims=True)
        query_codes = _compute_hash_codes(batch, planes)
        match_lengths = _longest_prefix_lengths(hash_codes, query_codes)
        starts = np.zeros_like(query_codes)
        ends = np.zeros_like(query_codes)
        for length in range(match_lengths.max(), -1, -1):
            needs_more = (ends - starts).sum(axis=1) < min_entries
            if not needs_more.any():
                break
            is_active = needs_more[:, None] & (match_lengths >= length)
            suffix_bits = HASH_BITS - length
            prefixes = query_codes[is_active] >> suffix_bits
            starts[is_active] = np.searchsorted(hash_codes, prefixes << suffix_bits)
            ends[is_active] = np.searchsorted(hash_codes, (prefixes + 1) << suffix_bits)
        for start, end in zip(starts, ends):
            yield np.flatnonzero(
                np.bincount(forest["places"][concat_ranges(start, end - start)])
            )


def _compute_hash_codes(points: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return one hash code per point and tree, with the tree index in the high bits."""
    n_trees = planes.shape[1] // HASH_BITS
    packed = np.zeros((len(points), n_trees, 8), np.uint8)
    for offset in range(0, len(points), STEP_ROWS):
        is_positive = (
            points[offset : offset + STEP_ROWS].astype(np.float32) @ planes > 0
        )
        bits = np.packbits(is_positive.reshape(-1, n_trees, HASH_BITS), axis=2)
        packed[offset : offset + STEP_ROWS, :, : HASH_BITS // 8] = bits
    return packed.view("<i8")[..., 0] | np.arange(n_trees) << HASH_BITS


def _longest_prefix_lengths(
    hash_codes: np.ndarray, query_codes: np.ndarray
) -> np.ndarray:
    """Return the length in bits of each query code's longest prefix match within its tree."""
    insert_pos = np.searchsorted(hash_codes, query_codes)
    xor_distances = [
        hash_codes.take(pos, mode="clip") ^ query_codes
        for pos in (insert_pos - 1, insert_pos)
    ]
    return HASH_BITS - np.frexp(np.minimum(*xor_distances))[1]


def _inner_products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products independently of row position, so that equal vectors tie exactly."""
    return np.einsum("ij,j->i", points, query)


def _calibrate_candidate_count(
    forest: Arrays, queries: np.ndarray, wanted: int, target_recall: float
) -> int:
    unique_queries = np.unique(queries, axis=0)
    probes = unique_queries[:: -(-len(unique_queries) // RECALL_PROBES)]
    exact_scores = [_inner_products(forest["points"], probe) for probe in probes]
    top_k_masks = [scores >= kth_largest(scores, wanted) for scores in exact_scores]
    n_relevant = min(wanted, len(forest["points"]))
    min_entries = 8 * wanted
    while min_entries < len(forest["strings"]):
        hits = [
            mask[candidates].sum()
            for mask, candidates in zip(
                top_k_masks, iter_candidates(forest, probes, min_entries)
            )
        ]
        if np.minimum(hits, n_relevant).mean() >= target_recall * n_relevant:
            break
        min_entries += min_entries // 2
    return min_entries


def _search(
    block: Arrays, forest: Arrays, wanted: int, target_recall: float
) -> Iterator[tuple]:
    queries = block["points"]
    points = forest["points"]
    min_entries = _calibrate_candidate_count(forest, queries, wanted, target_recall)
    for query_index, (query, candidates) in enumerate(
        zip(queries, iter_candidates(forest, queries, min_entries))
    ):
        # Widen the search if needed: a few close points found in every tree can fill all entries.
        retry_entries = min_entries
        while len(candidates) < min(wanted, len(points)):
            retry_entries *= 2
            (candidates,) = iter_candidates(forest, query[None], retry_entries)
        yield query_index, candidates, _inner_products(points[candidates], query)
