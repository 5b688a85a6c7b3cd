"""Ward's hierarchical clustering (1963) on one block, using memory linear in the row count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from touchline.kernels.neighbours import SLACK, ward_factor

# Up to this many vectors, a full distance matrix is faster than nearest-neighbour search.
TABLE_ROWS = 128
# Compact the arrays when the fraction of active clusters falls to this threshold.
MIN_ACTIVE_FRACTION = 0.8


def ward_levels(
    vectors: np.ndarray, weights: np.ndarray, *, levels: list[int], decimals: int
) -> np.ndarray | None:
    """Return each vector's label for each cluster count in ``levels``, or ``None`` with too few vectors.

    The vectors must be sorted by name. A merged cluster keeps the lower index, so distance ties
    resolve to the pair whose names sort first.
    """
    n_rows = len(vectors)
    if n_rows < max(levels):
        return None
    find_merges = (
        _merges_by_distance_matrix
        if n_rows <= TABLE_ROWS
        else _merges_by_nearest_neighbour
    )
    merges = find_merges(vectors.copy(), weights.astype(float), decimals)
    labels = np.arange(n_rows)
    labels_by_level = {n_rows: labels.copy()}
    for n_clusters, (first, second) in zip(
        range(n_rows - 1, min(levels) - 1, -1), merges
    ):
        labels[labels == second] = first
        if n_clusters in levels:
            labels_by_level[n_clusters] = (
                np.cumsum(labels == labels_by_level[n_rows])[labels] - 1
            )
    return np.column_stack([labels_by_level[level] for level in levels]).astype(
        np.int32
    )


def _merges_by_distance_matrix(
    centres: np.ndarray, weights: np.ndarray, decimals: int
) -> Iterator[tuple[int, int]]:
    """Yield cluster index pairs in merge order, using a full pairwise distance matrix."""
    distances = _ward_distances(
        centres[:, None] - centres, weights[:, None], weights, decimals
    )
    np.fill_diagonal(distances, np.inf)
    for _ in range(len(centres) - 1):
        first, second = divmod(int(distances.argmin()), len(centres))
        yield first, second
        _merge_clusters(first, second, centres, weights)
        distances[second] = distances[:, second] = np.inf
        new_distances = _ward_distances(
            centres - centres[first], weights[first], weights, decimals
        )
        distances[first] = distances[:, first] = np.where(
            np.isinf(distances[first]), np.inf, new_distances
        )


def _merges_by_nearest_neighbour(
    centres: np.ndarray, weights: np.ndarray, decimals: int
) -> Iterator[tuple[int, int]]:
    """Yield cluster index pairs in merge order, using each cluster's nearest-neighbour distance.

    Merging never brings clusters closer, so a stale distance is a lower bound and is recomputed
    only when it becomes the minimum.
    """
    n_rows, lengths = len(centres), np.einsum("ij,ij->i", centres, centres)
    row_idx, neighbours = np.arange(n_rows), np.full(n_rows, -1)
    distances, stale = np.zeros(n_rows), np.ones(n_rows, dtype=bool)
    # Use column-major order: searching along columns is faster than along many short rows.
    centres = np.asfortranarray(centres)
    for n_clusters in range(n_rows, 1, -1):
        if n_clusters <= MIN_ACTIVE_FRACTION * len(centres):
            active = np.isfinite(lengths)
            centres = np.asfortranarray(centres[active])
            neighbours = np.cumsum(active)[neighbours[active]] - 1
            row_idx, weights, lengths, distances, stale = (
                x[active] for x in (row_idx, weights, lengths, distances, stale)
            )
        while stale[first := distances.argmin()]:
            neighbours[first], distances[first] = _nearest_later(
                first, centres, lengths, weights, decimals
            )
            stale[first] = False
        second = neighbours[first]
        yield row_idx[first], row_idx[second]
        _merge_clusters(first, second, centres, weights)
        lengths[first], lengths[second], distances[second] = (
            centres[first] @ centres[first],
            np.inf,
            np.inf,
        )
        stale |= (neighbours == first) | (neighbours == second)


def _merge_clusters(
    first: int, second: int, centres: np.ndarray, weights: np.ndarray
) -> None:
    weights[first] += weights[second]
    centres[first] += (centres[second] - centres[first]) * (
        weights[second] / weights[first]
    )


def _ward_distances(
    diffs: np.ndarray, weight: np.ndarray, other_weights: np.ndarray, decimals: int
) -> np.ndarray:
    return np.sqrt(
        np.einsum("...j,...j->...", diffs, diffs) * ward_factor(weight, other_weights)
    ).round(decimals)


def _nearest_later(
    at: int,
    centres: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    decimals: int,
) -> tuple[int, float]:
    """Return the nearest cluster after index ``at`` and its distance. Infinite ``lengths`` mark inactive clusters."""
    later = slice(at + 1, None)
    approx_sq_distances = (
        lengths[later] - centres[later] @ (2 * centres[at]) + lengths[at]
    ) * ward_factor(weights[at], weights[later])
    radius = np.sqrt(max(approx_sq_distances.min(initial=np.inf), 0)) + SLACK * np.sqrt(
        weights[at] * (1 + lengths[at])
    )
    candidates = at + 1 + np.flatnonzero(approx_sq_distances < radius * radius)
    if not len(candidates):
        return -1, np.inf
    distances = _ward_distances(
        centres[candidates] - centres[at], weights[at], weights[candidates], decimals
    )
    return candidates[distances.argmin()], distances.min()
