"""Reference k-means implementation, used as a baseline for clustering quality."""

from __future__ import annotations

import numpy as np


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    clusters = (points[labels == label] for label in set(labels))
    return sum(((members - members.mean(0)) ** 2).sum() for members in clusters)


def compute_best_inertia(points: np.ndarray, k: int, restarts: int = 20) -> float:
    """Return the lowest inertia across runs of Lloyd's algorithm with k-means++ initialization."""

    def compute_squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(2)

    rng, inertias = np.random.default_rng(5), []
    for _ in range(restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = compute_squared_distances(centroids).min(1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(50):
            labels = compute_squared_distances(centroids).argmin(1)
            centroids = [points[labels == label].mean(0) for label in set(labels)]
        inertias.append(compute_inertia(points, labels))
    return min(inertias)
