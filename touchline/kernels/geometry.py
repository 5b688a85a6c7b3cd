"""Pairwise distances between the rows of matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

GRID_STEP = 2.0**-16
CHUNK_CELLS = 2**18
_CANCELLATION_TOLERANCE = 1e-14


def snap_to_grid(values: np.ndarray) -> np.ndarray:
    """Quantise values to the nearest multiple of ``GRID_STEP``.

    Floating-point sums over shuffled rows vary slightly between runs, and seeding and t-SNE
    would amplify the differences. Quantised inputs are reproducible and their sums are exact.
    """
    return np.round(values / GRID_STEP) * GRID_STEP


def squared_distances(rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between ``rows`` and ``other_rows``; 0 for equal rows."""
    return np.vstack(
        [sq_distances for _, sq_distances in iter_distance_chunks(rows, other_rows)]
    )


def iter_distance_chunks(
    rows: np.ndarray, other_rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of ``rows`` with its ``squared_distances``, using one matrix product per chunk."""
    sq_norms = np.einsum("ij,ij->i", rows, rows)
    left = np.column_stack([-2 * rows, sq_norms, np.ones(len(rows))])
    right = np.vstack(
        [
            other_rows.T,
            np.ones(len(other_rows)),
            np.einsum("ij,ij->i", other_rows, other_rows),
        ]
    )
    for chunk in chunks(len(rows), len(other_rows)):
        sq_distances = left[chunk] @ right
        sq_distances[
            sq_distances <= _CANCELLATION_TOLERANCE * sq_norms[chunk, None]
        ] = 0
        yield chunk, sq_distances


def chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split ``n_rows`` into slices small enough for a matrix with ``n_columns`` to fit in the CPU cache."""
    chunk_size = max(1, CHUNK_CELLS // n_columns)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def codes(values: Iterable) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    code_by_value: dict = {}
    return np.array(
        [code_by_value.setdefault(value, len(code_by_value)) for value in values],
        dtype=np.int32,
    )


def factorize_rows(vectors: np.ndarray) -> np.ndarray:
    """Encode matrix rows with ``codes``. Adding zero normalises -0.0 to 0.0."""
    return codes(row.tobytes() for row in vectors + 0.0)
