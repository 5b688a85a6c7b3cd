"""N-gram bounds on name similarity that avoid most edit distance computations (Ukkonen, 1992)."""

from __future__ import annotations

import numpy as np

# Number of hash buckets for n-grams. Collisions only loosen a bound.
NGRAM_BUCKETS = 509


def similarity_upper_bounds(names: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return an upper bound on 1 - edit distance / longer length for each name and candidate pair.

    A single edit changes at most one unigram and two bigrams of the longer name.
    """
    lengths = [
        np.array([len(name) for name in strings], dtype=np.float32)
        for strings in (names, candidates)
    ]
    max_lengths = np.maximum.outer(*lengths)
    unigram_bound = max_lengths - _count_shared_ngrams(names, candidates, 1)
    bigram_bound = np.ceil(
        (max_lengths + 1 - _count_shared_ngrams(names, candidates, 2)) / 2
    )
    return 1 - np.maximum(unigram_bound, bigram_bound) / np.maximum(max_lengths, 1)


def _count_shared_ngrams(
    names: np.ndarray, candidates: np.ndarray, ngram_size: int
) -> np.ndarray:
    left = _count_ngrams(names, ngram_size)
    right = _count_ngrams(candidates, ngram_size)
    max_shared = np.minimum(left.max(0), right.max(0))
    buckets = np.repeat(np.arange(NGRAM_BUCKETS), max_shared)
    occurrence = np.arange(len(buckets)) - np.searchsorted(buckets, buckets)
    return (left[:, buckets] > occurrence).astype(np.float32) @ (
        right[:, buckets] > occurrence
    ).astype(np.float32).T


def _count_ngrams(names: np.ndarray, ngram_size: int) -> np.ndarray:
    counts = np.zeros((len(names), NGRAM_BUCKETS), dtype=np.int32)
    for row, name in zip(counts, names):
        codepoints = np.array([0, *map(ord, name), 0])
        ngrams = (
            codepoints[1:-1]
            if ngram_size == 1
            else codepoints[:-1] * 131 + codepoints[1:]
        )
        np.add.at(row, ngrams % NGRAM_BUCKETS, 1)
    return counts


def contenders(names: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """For each name, return indices of candidates that may be at least as similar as the one with the highest bound."""
    candidate_indices = []
    for name, bounds in zip(names, similarity_upper_bounds(names, candidates)):
        top_candidate = candidates[bounds.argmax()]
        threshold = 1 - _edit_distance(name, top_candidate) / max(
            len(name), len(top_candidate), 1
        )
        candidate_indices.append(
            np.flatnonzero(bounds >= threshold - 1e-6).astype(np.int32)
        )
    return candidate_indices


def _edit_distance(source: str, target: str) -> int:
    codepoints = np.array([*map(ord, target)])
    offsets = np.arange(len(target) + 1)
    row = offsets
    for codepoint in map(ord, source):
        without_insertions = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (codepoints != codepoint))
        )
        row = np.minimum.accumulate(without_insertions - offsets) + offsets
    return row[-1]
