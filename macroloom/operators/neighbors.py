"""Approximate nearest neighbour search by cosine similarity, without a self join.

The n vectors are clustered into about sqrt(n) k-means cells, and each vector probes its nearest
cells. Similarities are computed in tiles of bounded size, with one matrix multiplication per tile,
and each tile emits only its top k matches per query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    row_number,
    size,
    sqrt,
    transform,
)
from pyspark.sql.types import ArrayType

from macroloom.functions.evaluation import with_pushdown_barrier
from macroloom.schemas import DOUBLE, INT, LONG, struct_of
from macroloom.session import checkpointed

MATCHES_SCHEMA = struct_of(id=LONG, neighbor_id=LONG, similarity=DOUBLE)

# Centroids are sent to every task, so inputs whose centroids would exceed this size are rejected.
MAX_CENTROID_BYTES = 512 * 2**20

# K-means converges when no centroid moves farther than this. The vectors have unit length.
CENTROID_TOLERANCE = 0.02

# Similarities are rounded to this many decimals, so that identical vectors tie exactly.
SIMILARITY_DECIMALS = 13


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. Each vector probes its ``n_probes`` nearest cells; more improve recall."""

    n_probes: int = 32
    block_size: int = 2048


def nearest_neighbors(
    vectors_df: DataFrame, k: int, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``id``, ``position``, ``neighbor_id`` and ``similarity`` of the top ``k`` matches.

    ``vectors_df`` must have a unique ``id`` and a ``vector``; zero vectors are dropped. Ties are
    broken by the smaller id.
    """
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit_vectors_df = checkpointed(
        vectors_df.withColumn("norm", with_pushdown_barrier(norm))
        .filter("norm > 0")
        .select("id", transform("vector", lambda x: x / col("norm")).alias("vector"))
    )
    # Ties are broken by id, so only the first k + 1 duplicates of a vector can be in any top k.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates_df = checkpointed(
        unit_vectors_df.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )
    centroids = _train_centroids(candidates_df)
    indexed_df = checkpointed(
        candidates_df.withColumn("cell", _nearest_cells(centroids, 1)[0])
    )
    nonempty_centroids = {
        cell: centroids[cell]
        for (cell,) in indexed_df.select("cell").distinct().collect()
    }
    # Probing k + 1 non-empty cells guarantees at least k candidates other than the query itself.
    probe_cells = _nearest_cells(nonempty_centroids, max(settings.n_probes, k + 1))
    return _search(
        unit_vectors_df.withColumn("cell", explode(probe_cells)),
        indexed_df,
        k,
        settings,
    )


def _search(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, settings: SearchSettings
) -> DataFrame:
    """Match queries with the candidates in the same ``cell``, splitting large cells into tiles."""
    is_query = col("is_query")
    combined_df = queries_df.withColumn("is_query", lit(True)).unionByName(
        candidates_df.withColumn("is_query", lit(False))
    )
    block_counts_df = combined_df.groupBy("cell").agg(
        ceil(count_if(is_query) / settings.block_size).alias("query_blocks"),
        ceil(count_if(~is_query) / settings.block_size).alias("candidate_blocks"),
    )
    # Safe to broadcast: one row per cell is smaller than the centroids, whose size was checked.
    probed_df = broadcast(
        block_counts_df.filter("query_blocks > 0 AND candidate_blocks > 0")
    )
    tiled_df = (
        combined_df.join(probed_df, "cell")
        .selectExpr(
            *combined_df.columns,
            "pmod(xxhash64(id), if(is_query, query_blocks, candidate_blocks)) AS own",
            "explode(sequence(0, if(is_query, candidate_blocks, query_blocks) - 1)) AS other",
        )
        .withColumn("tile", expr("if(is_query, array(own, other), array(other, own))"))
    )
    matches_df = tiled_df.groupBy("cell", "tile").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k), MATCHES_SCHEMA
    )
    rank_window = Window.partitionBy("id").orderBy(desc("similarity"), "neighbor_id")
    return matches_df.select(
        "id",
        row_number().over(rank_window).alias("position"),
        "neighbor_id",
        "similarity",
    ).filter(col("position") <= k)


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"].combine_chunks())
    is_query = tile["is_query"].to_numpy()
    scores = (vectors[is_query] @ vectors[~is_query].T).round(SIMILARITY_DECIMALS)
    scores[ids[is_query, None] == ids[~is_query]] = -np.inf
    query_indices = np.arange(len(scores))
    shape = (min(k, scores.shape[1]), len(scores))
    top_indices = np.empty(shape, int)
    top_scores = np.empty(shape)
    for rank in range(len(top_indices)):
        top_indices[rank] = scores.argmax(1)
        top_scores[rank] = scores[query_indices, top_indices[rank]]
        scores[query_indices, top_indices[rank]] = -np.inf
    columns = [
        np.tile(ids[is_query], len(top_indices)),
        ids[~is_query][top_indices].ravel(),
        top_scores.ravel(),
    ]
    return pa.table(columns, MATCHES_SCHEMA.names).filter(
        np.isfinite(top_scores.ravel())
    )


def _train_centroids(vectors_df: DataFrame) -> dict[int, np.ndarray]:
    """Fit k-means on all vectors and return the centroid of each cell."""
    n_vectors, n_dimensions = vectors_df.agg(count("*"), F.max(size("vector"))).first()
    if not n_vectors:
        return {}
    n_cells = math.isqrt(n_vectors) + 1
    if 8 * n_cells * n_dimensions > MAX_CENTROID_BYTES:
        raise ValueError(
            f"The centres of {n_cells} cells would be too large to send to each task"
        )
    k_means = KMeans(
        k=n_cells, initMode="random", tol=CENTROID_TOLERANCE, maxIter=2**31 - 1, seed=0
    )
    model = k_means.fit(vectors_df.select(array_to_vector("vector").alias("features")))
    return dict(enumerate(model.clusterCenters()))


def _nearest_cells(centroids: dict[int, np.ndarray], n: int) -> Column:
    """Return the ``n`` cells nearest to each vector, ordered by distance to their centroid."""
    cell_ids = np.array(sorted(centroids), np.int32)
    centroid_matrix = np.array([centroids[cell] for cell in cell_ids])

    @arrow_udf(ArrayType(INT))
    def find_nearest_cells(vectors: pa.Array) -> pa.Array:
        nearest_ids = []
        for chunk in np.array_split(_to_matrix(vectors), len(vectors) // 256 + 1):
            distances = (centroid_matrix**2).sum(1) - 2 * chunk @ centroid_matrix.T
            nearest_ids += list(cell_ids[np.argsort(distances, axis=1)[:, :n]])
        return pa.array(nearest_ids, pa.list_(pa.int32()))

    return find_nearest_cells("vector")


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
