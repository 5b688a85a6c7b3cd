"""Run a ``KMeansSearch`` on one block, or across blocks with its state serialised in a binary column.

A fit result contains the k values, their vertically stacked centres, and each vector's labels and
distances with one column per k. Clusters are numbered in order of their first member.
"""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from functools import reduce

import numpy as np

from touchline.kernels.geometry import factorize_rows, snap_to_grid
from touchline.kernels.kmeans import (
    DONE,
    VectorBlock,
    KMeansSearch,
    PartialAggregate,
    cluster_sums,
)

FitResult = tuple[list[int], np.ndarray, np.ndarray, np.ndarray]


def best_fits(
    vectors: np.ndarray, ks: Sequence[int], *, as_model: bool = False, **settings: int
) -> FitResult | None:
    """Run the full search on a single-block group. Return ``None`` if it has too few distinct vectors."""
    block = VectorBlock(_ensure_distinct(vectors, max(ks) + 1))
    search = KMeansSearch(ks, **settings)
    search.seed_from(block)
    while search.phase != DONE:
        search.advance(search.survey(block))
    if not search.ks:
        return None
    labels = search.labels(block, search.borders)
    sums, sizes = cluster_sums(vectors, labels, max(search.ks))
    if as_model:
        labels = search.labels(block, search.means)
    first_idx = _first_row_per_cluster(labels, max(search.ks))
    means = sums / np.maximum(sizes[..., None], 1)
    return _renumber_clusters(
        vectors,
        search.ks,
        means,
        labels,
        np.where(first_idx < 0, len(vectors), first_idx),
    )


def begin(ks: np.ndarray, **settings: int) -> bytes:
    """Return the serialised initial state of a search."""
    return pickle.dumps(vars(KMeansSearch(ks, **settings)))


def survey(vectors: np.ndarray, state: bytes, carry: bool = True) -> bytes:
    """Return a block's serialised partial aggregate. ``carry`` includes the state to avoid a second join."""
    search = _search(state)
    aggregate = (
        None if search.phase == DONE else tuple(search.survey(VectorBlock(vectors)))
    )
    return pickle.dumps((state if carry else None, aggregate))


def merge(reports: Sequence[bytes]) -> bytes:
    """Merge serialised partial aggregates into one."""
    states, aggregates = zip(*map(pickle.loads, reports))
    merged = aggregates[0] and tuple(
        reduce(PartialAggregate.merged, map(PartialAggregate._make, aggregates))
    )
    return pickle.dumps((states[0], merged))


def advance(reports: Sequence[bytes], state: bytes | None = None) -> tuple[bytes, bool]:
    """Advance one step using all partial aggregates. Return the new state and whether the search is done."""
    embedded_state, aggregate = pickle.loads(merge(reports))
    search = _search(state or embedded_state)
    if aggregate:
        search.advance(PartialAggregate(*aggregate))
    return pickle.dumps(vars(search)), search.phase == DONE


def first_rows(
    vectors: np.ndarray, state: bytes, *, as_model: bool
) -> np.ndarray | None:
    """For each cluster of a finished search, return the index of its first vector in this block, or -1."""
    search = _search(state)
    return (
        _first_row_per_cluster(
            _assign_labels(vectors, search, as_model), max(search.ks)
        ).ravel()
        if search.ks
        else None
    )


def label_block(
    vectors: np.ndarray, state: bytes, in_order: np.ndarray, *, as_model: bool
) -> FitResult:
    """Return one block's fit result. ``in_order`` lists the clusters of ``first_rows`` sorted by first member."""
    search = _search(state)
    ranks = np.full(search.means.shape[:2], len(in_order))
    ranks.flat[in_order] = np.arange(len(in_order))
    return _renumber_clusters(
        vectors,
        search.ks,
        search.means,
        _assign_labels(vectors, search, as_model),
        ranks,
    )


def _search(state: bytes) -> KMeansSearch:
    return KMeansSearch(**pickle.loads(state))


def _assign_labels(
    vectors: np.ndarray, search: KMeansSearch, as_model: bool
) -> np.ndarray:
    return search.labels(
        VectorBlock(vectors), search.means if as_model else search.borders
    )


def _first_row_per_cluster(labels: np.ndarray, k: int) -> np.ndarray:
    membership = labels[:, None, :] == np.arange(k)[:, None]
    return np.where(membership.any(-1), membership.argmax(-1), -1).astype(np.int32)


def _renumber_clusters(
    vectors: np.ndarray,
    ks: list[int],
    means: np.ndarray,
    labels: np.ndarray,
    ranks: np.ndarray,
) -> FitResult:
    order = ranks.argsort(kind="stable")
    k_idx = np.arange(len(ks))[:, None]
    centres = np.vstack(
        [fit_means[:k] for k, fit_means in zip(ks, means[k_idx, order])]
    )
    distances = np.linalg.norm(vectors - means[k_idx, labels], axis=-1)
    return ks, centres, order.argsort()[k_idx, labels].T.astype(np.int32), distances.T


def _ensure_distinct(vectors: np.ndarray, min_distinct: int) -> np.ndarray:
    """Append a small extra coordinate if quantisation would reduce the distinct count below ``min_distinct``."""
    n_distinct = factorize_rows(snap_to_grid(vectors)).max() + 1
    if (
        n_distinct >= min(min_distinct, len(vectors))
        or n_distinct > (row_codes := factorize_rows(vectors)).max()
    ):
        return vectors
    return np.column_stack([vectors, row_codes % min_distinct / 2**12])
