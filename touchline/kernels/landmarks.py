"""Landmarks that partition a large group into regions. Used only to guide searches and initial layouts."""

from __future__ import annotations

import numpy as np

from touchline.kernels.geometry import factorize_rows, snap_to_grid
from touchline.kernels.kmeans import cluster_sums, nearest_centre

LANDMARK_ITERATIONS = 6


def thin(
    vectors: np.ndarray, weights: np.ndarray | None, size: float, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a weighted clustering coreset of about ``size`` vectors (Bachem et al., 2018).

    Vectors far from the mean are more likely to be sampled, which preserves small outlying clusters.
    """
    points, point_weights = _deduplicate_vectors(snap_to_grid(vectors), weights)
    if len(points) <= size:
        return points, point_weights
    costs = point_weights * np.square(
        points - np.average(points, axis=0, weights=point_weights)
    ).sum(1)
    probs = np.minimum(
        1,
        size
        * (1 / len(points) + point_weights / point_weights.sum() + costs / costs.sum())
        / 3,
    )
    is_sampled = np.random.default_rng([block, len(points)]).random(len(points)) < probs
    return points[is_sampled], point_weights[is_sampled] / probs[is_sampled]


def select_landmarks(
    vectors: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` landmarks that partition the vectors into compact regions of similar weight."""
    points, mass = _deduplicate_vectors(vectors, weights)
    seed_idx = np.random.default_rng(0).choice(
        len(points), min(count, len(points)), replace=False, p=mass / mass.sum()
    )
    centres = points[seed_idx]
    for _ in range(LANDMARK_ITERATIONS):
        sums, sizes = cluster_sums(
            points, nearest_centre(points, centres), len(centres), mass
        )
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return snap_to_grid(centres)


def _deduplicate_vectors(
    vectors: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    row_codes = factorize_rows(vectors)
    return vectors[np.unique(row_codes, return_index=True)[1]], np.bincount(
        row_codes, weights
    ).astype(float)
