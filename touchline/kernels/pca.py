"""Covariance and PCA computed from moments that can be summed across blocks."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

MIN_ROWS = 3
# Tolerance for treating a variance as zero and loading magnitudes as tied.
TOLERANCE = 1e-9


def moments(vectors: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of the vectors as one flat array."""
    augmented = np.column_stack([np.ones(len(vectors)), vectors])
    return (augmented.T @ augmented).ravel()


def covariance_from_moments(
    moment_sums: np.ndarray,
) -> tuple[int, np.ndarray, np.ndarray]:
    """Compute the count, mean and population covariance from summed ``moments``."""
    gram_matrix = moment_sums.reshape(math.isqrt(len(moment_sums)), -1)
    count = gram_matrix[0, 0]
    mean = gram_matrix[0, 1:] / count
    return int(count), mean, gram_matrix[1:, 1:] / count - np.outer(mean, mean)


def components(
    moment_sums: np.ndarray, *, models: Sequence[tuple[list[int], int]]
) -> tuple[np.ndarray, np.ndarray, list[float | None]] | None:
    """Return the mean, plus the principal axes and explained variance ratios of each model.

    Each model is a pair of feature indices and number of components. An axis is 0 for features
    outside its model, and its sign is chosen so that its largest loading is positive.
    """
    count, mean, covariance = covariance_from_moments(moment_sums)
    if count < MIN_ROWS:
        return None
    axes, variance_ratios = [], []
    for feature_idx, n_components in models:
        variances, eigenvectors = np.linalg.eigh(
            covariance[np.ix_(feature_idx, feature_idx)]
        )
        variances = np.maximum(variances, 0)
        for variance, eigenvector in zip(
            variances[::-1][:n_components], eigenvectors.T[::-1]
        ):
            axis = np.zeros(len(mean))
            if variance > TOLERANCE:
                max_loading_idx = np.argmax(
                    np.abs(eigenvector) >= np.abs(eigenvector).max() - TOLERANCE
                )
                axis[feature_idx] += eigenvector * np.sign(eigenvector[max_loading_idx])
            axes.append(axis)
            variance_ratios.append(
                variance / variances.sum() if variances.sum() > TOLERANCE else None
            )
    return mean, np.array(axes), variance_ratios


def project(vectors: np.ndarray, mean: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centre the vectors and project them onto the axes."""
    return (vectors - mean) @ axes.T


def fit_and_project(
    vectors: np.ndarray, *, models: Sequence[tuple[list[int], int]]
) -> tuple | None:
    """Fit PCA and project the vectors of a single-block group."""
    model = components(moments(vectors), models=models)
    return model and (model, project(vectors, *model[:2]))
