"""Extract spaced seeds from tokens (Ma, Tromp and Li, 2002) and verify hits against the surrounding tokens."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.kernels.hashing import mix64
from touchline.llm.kernels.arrays import hash_ngrams
from touchline.llm.kernels.texts import as_normalized_lines

# Each mask selects the tokens at its 1 bits. Together they detect every 16-token window with 3 substitutions,
# 14-token window with 2, 12-token window with 1 and 8-token window with none, wherever the substitutions occur.
MASKS = ("11101011", "11001000111")
WINDOW, SUBSTITUTIONS, SHORTEST = 16, 3, 8
# Offsets from a seed's first token that cover every window containing the seed.
CONTEXT_OFFSETS = np.arange(SHORTEST - WINDOW, WINDOW)

_PAD_TOKEN = 0


class Seeds(NamedTuple):
    """Seed hashes with their row index, start position, context tokens and the token count of their text."""

    rows: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    contexts: np.ndarray
    text_tokens: np.ndarray


def extract_seeds(
    column: pa.Array, hash_filter: Callable[[np.ndarray], np.ndarray] | None = None
) -> Seeds:
    """Extract a seed per mask and token position. If given, ``hash_filter`` maps hashes to the indices to keep."""
    tokens = as_normalized_lines(column).words()
    seeds_per_mask = []
    for mask in MASKS:
        hashes = hash_ngrams(
            tokens.hashes,
            tuple(offset for offset, bit in enumerate(mask) if bit == "1"),
        )
        seed_starts = (
            np.arange(len(hashes)) if hash_filter is None else hash_filter(hashes)
        )
        rows = np.searchsorted(tokens.bounds, seed_starts, side="right") - 1
        seed_in_bounds = seed_starts + len(mask) <= tokens.bounds[rows + 1]
        seeds_per_mask.append(
            (
                rows[seed_in_bounds],
                seed_starts[seed_in_bounds],
                hashes[seed_starts[seed_in_bounds]],
            )
        )
    rows, seed_starts, hashes = map(np.concatenate, zip(*seeds_per_mask))

    text_starts = tokens.bounds[rows]
    text_ends = tokens.bounds[rows + 1]
    context_indices = seed_starts[:, None] + CONTEXT_OFFSETS
    in_bounds = (context_indices >= text_starts[:, None]) & (
        context_indices < text_ends[:, None]
    )
    contexts = np.where(
        in_bounds,
        tokens.hashes.take(context_indices, mode="clip").astype(np.uint32) | 1,
        _PAD_TOKEN,
    )
    return Seeds(
        rows,
        hashes.view(np.int64),
        seed_starts - text_starts,
        contexts,
        text_ends - text_starts,
    )


def verify_seed_hits(
    doc_contexts: np.ndarray, item_contexts: np.ndarray, item_lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Verify seed hits by comparing their contexts token by token.

    Returns the indices of the hits in a window with enough matching tokens, along with the start and
    exclusive end offsets, relative to the seed, of the matching tokens in those windows.
    """
    width = np.minimum(item_lengths, WINDOW)
    min_matches = width - np.maximum(SUBSTITUTIONS - (WINDOW - width + 1) // 2, 0)
    is_match = (doc_contexts == item_contexts) & (doc_contexts != _PAD_TOKEN)
    starts = CONTEXT_OFFSETS[CONTEXT_OFFSETS <= 0]
    in_window = (
        (CONTEXT_OFFSETS[:, None] >= starts)
        & (CONTEXT_OFFSETS[:, None] < starts + WINDOW)
    ).astype(np.float32)
    accepted = is_match @ in_window >= min_matches[:, None]
    verified = np.flatnonzero(accepted.any(axis=1))
    covered = is_match[verified] & (accepted[verified] @ in_window.T > 0)
    return (
        verified,
        CONTEXT_OFFSETS[covered.argmax(axis=1)],
        CONTEXT_OFFSETS[::-1][covered[:, ::-1].argmax(axis=1)] + 1,
    )


def bloom_positions(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bitmask (up to four bits set) in a Bloom filter of ``words`` 64-bit words."""
    mixed = mix64(hashes)
    bitmasks = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bitmasks |= np.uint64(1) << (mixed >> shift & 63)
    return _bloom_word_index(hashes, words), bitmasks


def passing(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    candidates = np.flatnonzero(bloom.take(_bloom_word_index(hashes, len(bloom))) != 0)
    word_indices, bitmasks = bloom_positions(hashes[candidates], len(bloom))
    return candidates[bloom[word_indices] & bitmasks == bitmasks]


def _bloom_word_index(hashes: np.ndarray, words: int) -> np.ndarray:
    return ((hashes >> 32) * words >> 32).view(np.int64)
