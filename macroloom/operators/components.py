"""Connected components of a graph of any size.

Large-star and small-star steps (Kiveris et al., 2014) alternate until every component is a star
centred on its smallest node. This takes few iterations even for long chains, the edge count never
grows, and high-degree nodes are handled by an aggregation and a join rather than by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least

from macroloom.operators.joins import prepare_for_skew_join
from macroloom.session import checkpointed


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has columns ``node`` and ``peer``. Root nodes have no output row of their own.
    """
    edges = checkpointed(
        edges.filter("node != peer")
        .selectExpr("greatest(node, peer) AS node", "least(node, peer) AS peer")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointed(_small_star(checkpointed(_large_star(edges))))
    return edges.withColumnRenamed("peer", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "inline(array(struct(node, peer), struct(peer AS node, node AS peer)))"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    violates_star = expr("min(peer) < node AND count(*) > 1").alias("tangled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(violates_star)
        .filter("tangled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    symmetric_edges = _symmetrize_edges(edges)
    min_nodes = symmetric_edges.groupBy("node").agg(
        least("node", F.min("peer")).alias("smallest")
    )
    larger_peers = symmetric_edges.filter("peer > node").join(
        prepare_for_skew_join(min_nodes, "node"), "node"
    )
    return larger_peers.selectExpr("peer AS node", "smallest AS peer")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    return (
        edges.join(prepare_for_skew_join(min_nodes, "node"), "node")
        .selectExpr("if(peer = smallest, node, peer) AS node", "smallest AS peer")
        .distinct()
    )
