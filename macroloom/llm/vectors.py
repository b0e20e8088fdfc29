"""Shared vector search utilities: row validation, bounded-size sharding and top-k merging.

Vectors are hash-partitioned into shards, each indexed once. Queries are partitioned into blocks,
every block searches every shard's index, and each query's top results are merged across shards.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from macroloom.llm.arrays import is_run_start
from macroloom.llm.batches import map_groups

Arrays = dict[str, np.ndarray]

# Yields (query index, candidate indices, candidate scores) for each query in a block.
Search = Callable[[Arrays, Arrays], Iterator[tuple[int, np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Shards:
    """One (``shard``, ``arrays``) row per non-empty shard, with shard ids below ``count``."""

    rows: DataFrame
    count: int


def filter_finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (``id``, ``vector``) for rows with a non-null id and only finite components."""
    typed_df = df.select(df[id_col].cast("long"), df[vector_col].cast("array<double>"))
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return typed_df.toDF("id", "vector").filter(f"id IS NOT NULL AND {is_finite}")


def build_shards(
    vectors: DataFrame,
    rows_per_shard: int,
    build_index: Callable[[np.ndarray], Arrays],
    copies: int | None = None,
) -> Shards:
    """Hash-partition vectors into indexed, serialised shards of about ``rows_per_shard`` rows.

    Rows are deduplicated by id, keeping the smallest vector. Identical vectors in a shard are kept
    only for their ``copies`` smallest ids, as the rest would always lose the tie-break.
    """
    n_shards = max(1, ceil(vectors.count() / rows_per_shard))
    deduped = vectors.groupBy("id").agg(F.min("vector").alias("vector"))

    def serialize_shards(shards: Iterator[list[dict]]) -> Iterator[tuple]:
        for rows in shards:
            rows.sort(key=lambda row: row["id"])
            ids = np.array([row["id"] for row in rows])
            points = np.zeros(
                (len(rows), max(1, *(len(row["vector"]) for row in rows)))
            )
            for point, row in zip(points, rows):
                point[: len(row["vector"])] = row["vector"]
            if copies:
                keep_mask = _duplicate_ranks(points) < copies
                ids, points = ids[keep_mask], points[keep_mask]
            buffer = io.BytesIO()
            np.savez(buffer, **{"ids": ids, "points": points} | build_index(points))
            yield [rows[0]["shard"]], [buffer.getvalue()]

    sharded = deduped.withColumn("shard", pmod(xxhash64("id"), lit(n_shards)))
    return Shards(
        map_groups(sharded, ["shard"], serialize_shards, "shard long, arrays binary"),
        n_shards,
    )


def find_top_k_matches(
    query_blocks: Shards, shards: Shards, search: Search, k: int, score_type: str
) -> DataFrame:
    """Return each query's top ``k`` matches, excluding self-matches.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.
    """

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    def search_tiles(tiles: Iterator[list[dict]]) -> Iterator[tuple]:
        for rows in tiles:
            if len(rows) == 2:
                shard, block = _load_aligned_shards(
                    sorted(rows, key=lambda row: row["asks"])
                )
                matches = [
                    _select_top_k(block, shard, k, *match)
                    for match in search(block, shard)
                ]
                yield tuple(map(np.concatenate, zip(*matches)))

    query_df = query_blocks.rows.select(
        "shard", explode_range(shards.count), lit(True), "arrays"
    )
    index_df = shards.rows.select(
        explode_range(query_blocks.count), "shard", lit(False), "arrays"
    )
    tiles = query_df.union(index_df).toDF("block", "shard", "asks", "arrays")
    schema = f"query_id long, vec_id long, score {score_type}"
    matches = map_groups(tiles, ["block", "shard"], search_tiles, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def kth_largest(values: np.ndarray, k: int) -> float:
    """Return the ``k``-th largest value, or negative infinity if there are fewer than ``k``."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def _select_top_k(
    block: Arrays,
    shard: Arrays,
    k: int,
    query_idx: int,
    candidates: np.ndarray,
    scores: np.ndarray,
) -> tuple:
    query_id = block["ids"][query_idx]
    ids = shard["ids"][candidates]
    keep_mask = (scores >= kth_largest(scores, k + 1)) & (ids != query_id)
    ids, scores = ids[keep_mask], scores[keep_mask]
    top_k = np.lexsort((ids, -scores))[:k]
    return np.full(len(top_k), query_id), ids[top_k], scores[top_k]


def _load_aligned_shards(rows: list[dict]) -> list[Arrays]:
    """Deserialise shards and zero-pad their points to the same dimension."""
    shards = [dict(np.load(io.BytesIO(row["arrays"]))) for row in rows]
    n_dims = max(arrays["points"].shape[1] for arrays in shards)
    for arrays in shards:
        points = arrays["points"]
        arrays["points"] = np.pad(points, ((0, 0), (0, n_dims - points.shape[1])))
    return shards


def _duplicate_ranks(points: np.ndarray) -> np.ndarray:
    """Return the number of earlier duplicates of each point."""
    as_bytes = points.view(f"V{points.itemsize * points.shape[1]}").ravel()
    order = np.argsort(as_bytes, kind="stable")
    indices = np.arange(len(points))
    ranks = np.empty_like(indices)
    ranks[order] = indices - np.maximum.accumulate(
        indices * is_run_start(as_bytes[order])
    )
    return ranks
