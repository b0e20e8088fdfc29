"""K-means for low-dimensional data, with many restarts batched into a single run.

A single k-means run often converges to a poor local optimum, especially with outliers, and each
additional run would take dozens of Spark passes. All restarts therefore run together: each
iteration is one aggregation by restart and cluster, and only the centroids are collected.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    stddev_samp,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from macroloom.session import cached

N_RESTARTS = 60

# A restart has converged once an iteration reduces its cost by less than this fraction.
MIN_IMPROVEMENT = 0.002

# Centroids of each active restart, keyed by restart id.
Restarts = dict[int, list[list[float]]]


def standardize_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Scale each column to mean 0 and sample standard deviation 1; a constant column becomes 0."""
    moments = df.agg(
        *(struct(avg(name), stddev_samp(name)) for name in columns)
    ).first()
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(columns, moments, strict=True)
    ]


def with_clusters(
    df: DataFrame, columns: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Add ``cluster_id``, from 0 to ``k - 1``, by k-means on the standardised ``columns``.

    With fewer than ``k`` distinct points, each gets its own cluster. ``df`` is read several
    times, so it should be persisted or checkpointed.
    """
    point = array(*standardize_columns(df, columns))
    with cached(df.select(point.alias("point"), xxhash64("*").alias("draw"))) as points:
        centroids = _fit_centroids(points, _init_centroids(points, k, seed))
    if not centroids:
        return df.withColumn("cluster_id", lit(0))
    sorted_centroids = from_json(
        lit(json.dumps(sorted(centroids))), "array<array<double>>"
    )
    return df.withColumn(
        "cluster_id", _nearest_centroid(point, sorted_centroids)["cluster"]
    )


def _init_centroids(points: DataFrame, k: int, seed: int) -> Restarts:
    """Sample each restart's initial centroids with k-means++, weighting by squared distance."""
    restarts: Restarts = {restart_id: [] for restart_id in range(N_RESTARTS)}
    for step in range(k):
        bits = shiftrightunsigned(
            xxhash64("draw", "restart", lit(f"{seed}/{step}")), 11
        )
        sampling_key = -log((bits + 1) / 2.0**53) / coalesce("distance", lit(1.0))
        eligible = _assign_clusters(points, restarts).filter(
            "distance IS NULL OR distance > 0"
        )
        sampled = eligible.groupBy("restart").agg(min_by("point", sampling_key))
        for restart_id, centroid in sampled.collect():
            restarts[restart_id].append(centroid)
    return {
        restart_id: centroids for restart_id, centroids in restarts.items() if centroids
    }


def _fit_centroids(points: DataFrame, restarts: Restarts) -> list[list[float]]:
    """Run Lloyd's algorithm and return the lowest-cost centroids seen with no empty cluster."""
    costs = dict.fromkeys(restarts, np.inf)
    best = (np.inf, [])
    while restarts:
        n_dims = len(next(iter(restarts.values()))[0])
        mean = array(*(avg(col("point")[dim]) for dim in range(n_dims)))
        by_cluster = _assign_clusters(points, restarts).groupBy("restart", "cluster")
        summary = by_cluster.agg(mean.alias("mean"), F.sum("distance").alias("cost"))
        all_clusters = sorted(summary.collect())
        active: Restarts = {}
        for restart_id, centroids in restarts.items():
            clusters = [
                cluster for cluster in all_clusters if cluster.restart == restart_id
            ]
            cost = sum(cluster.cost for cluster in clusters)
            if len(clusters) == len(centroids):
                best = min(best, (cost, centroids))
                if cost < (1 - MIN_IMPROVEMENT) * costs[restart_id]:
                    active[restart_id], costs[restart_id] = [
                        cluster.mean for cluster in clusters
                    ], cost
        restarts = active
    return best[1]


def _assign_clusters(points: DataFrame, restarts: Restarts) -> DataFrame:
    """Add each point's nearest ``cluster`` and squared ``distance``, one row per ``restart``."""
    restarts_json = json.dumps(
        [
            {"restart": restart_id, "centres": centroids}
            for restart_id, centroids in restarts.items()
        ]
    )
    restarts_col = from_json(
        lit(restarts_json), "array<struct<restart: int, centres: array<array<double>>>>"
    )
    nearest = _nearest_centroid(col("point"), col("centres"))
    return points.select("*", inline(restarts_col)).select("*", inline(array(nearest)))


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with(point, centroid, lambda x, y: (x - y) * (x - y))
        distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    return array_min(transform(centroids, build_candidate))
