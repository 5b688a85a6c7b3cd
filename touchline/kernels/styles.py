"""Apply a shared set of style centres or linear discriminants to a block."""

from __future__ import annotations

import numpy as np

from touchline.kernels.geometry import factorize_rows
from touchline.kernels.kmeans import cluster_sums, nearest_centre


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centre, deduplicating centres so rounding cannot select a later duplicate."""
    unique_idx = np.unique(factorize_rows(centres), return_index=True)[1]
    return unique_idx[nearest_centre(vectors, centres[unique_idx])]


def tally(vectors: np.ndarray, *, centres: np.ndarray) -> np.ndarray:
    """Return the sum and count of the vectors assigned to each centre as one flat array."""
    return np.column_stack(
        cluster_sums(vectors, _nearest(vectors, centres), len(centres))
    ).ravel()


def update_centres(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Compute cluster means from summed ``tally`` results. Empty clusters keep their current centre."""
    sums, sizes = np.hsplit(totals.reshape(len(centres), -1), [-1])
    return np.divide(sums, sizes, out=centres.copy(), where=sizes > 0)


def label(
    vectors: np.ndarray, *, borders: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centre in ``borders`` and its distance to the matching row of ``centres``."""
    labels = _nearest(vectors, borders)
    return labels, np.linalg.norm(vectors - centres[labels], axis=1)


def best_score(
    vectors: np.ndarray, *, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the index of the highest linear score for each vector."""
    return (vectors @ weights + offsets).argmax(1)
