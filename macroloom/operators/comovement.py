"""Link strongly correlated series within each group and cluster them by connected components.

Pairs are never materialised as rows. Each group is partitioned into blocks, and each pair of blocks
forms a tile whose correlations are computed with a few matrix products. A tile emits one row per
member: its link count and the smallest reachable member in that tile. Most groups fit in one tile.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, expr, sort_array

from macroloom.operators.components import component_roots
from macroloom.operators.joins import skew_safe_join
from macroloom.schemas import LONG, struct_of
from macroloom.session import checkpointed

BLOCK_SIZE = 512

# A variance below this fraction of the mean square is rounding error, so the series is constant.
CONSTANT_TOLERANCE = 1e-12

TILE_RESULT_SCHEMA = struct_of(node=LONG, peer=LONG, n_links=LONG)


def correlated_clusters(
    members: DataFrame,
    min_months: int,
    min_correlation: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``root``, the smallest id in its cluster.

    ``members`` has ``id``, ``group`` and ``history``, an array of month numbers and values. Two
    members of a group are linked if they overlap by at least ``min_months``, and over those months
    neither is constant and their correlation is at least ``min_correlation``.
    """
    members = checkpointed(members)
    block_counts = members.groupBy("group").agg(
        ceil(F.count("*") / block_size).alias("n_blocks")
    )
    tiles = checkpointed(
        skew_safe_join(members, block_counts, "group", ["id"])
        .withColumn("block", expr("pmod(xxhash64(id), n_blocks)"))
        .withColumn("other", expr("explode(sequence(0, n_blocks - 1))"))
        .withColumn("tile", sort_array(array("block", "other")))
        .groupBy("group", "tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, min_months, min_correlation),
            TILE_RESULT_SCHEMA,
        )
    )
    return (
        tiles.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(component_roots(tiles), "node", "left")
        .selectExpr("node AS id", "n_links", "coalesce(root, node) AS root")
    )


def _link_tile(tile: pa.Table, min_months: int, min_correlation: float) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    shared_months, correlations = _pairwise_correlations(
        tile["history"].combine_chunks()
    )
    # Count each pair in exactly one tile: where each member was replicated for the other's block.
    pair_in_tile = tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
    adjacency = (
        pair_in_tile & (shared_months >= min_months) & (correlations >= min_correlation)
    )
    adjacency = np.triu(adjacency, 1)
    adjacency |= adjacency.T
    return pa.table(
        [ids, ids[_component_labels(adjacency)], adjacency.sum(1)],
        TILE_RESULT_SCHEMA.names,
    )


def _pairwise_correlations(histories: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's overlap in months and Pearson correlation over it (NaN if constant)."""
    months, observations = (field.to_numpy() for field in histories.flatten().flatten())
    rows = np.repeat(np.arange(len(histories)), histories.value_lengths().to_numpy())
    unique_months, columns = np.unique(months, return_inverse=True)
    values, present = np.zeros((2, len(histories), len(unique_months)))
    values[rows, columns], present[rows, columns] = observations, 1
    count = present @ present.T
    total = values @ present.T
    scaled_sum_sq = count * (values**2 @ present.T)
    scaled_var = scaled_sum_sq - total**2
    scaled_var[scaled_var <= CONSTANT_TOLERANCE * scaled_sum_sq] = np.nan
    return count, (count * (values @ values.T) - total * total.T) / np.sqrt(
        scaled_var * scaled_var.T
    )


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each member with the smallest index in its connected component, including its own."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
