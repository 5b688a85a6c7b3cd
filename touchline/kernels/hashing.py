"""Hash-based pseudorandom numbers that depend only on the data, keeping results independent of partitioning."""

from __future__ import annotations

import numpy as np

GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(vectors: np.ndarray) -> np.ndarray:
    """Hash each row of doubles. Adding zero normalises -0.0 to 0.0."""
    return mix64(
        (vectors + 0.0).view(np.uint64) + mix64(np.arange(vectors.shape[1]))
    ).sum(axis=1)


def to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to floats in the open interval (0, 1)."""
    return ((hashes >> 12) + 0.5) / 2**52
