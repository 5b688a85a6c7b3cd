"""Hashing, grouping and ragged indexing of NumPy arrays."""

import numpy as np

from touchline.kernels.hashing import GOLDEN_GAMMA, mix64

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges defined by ``starts``, ``lengths`` and ``step``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - step * bounds[:-1], lengths) + np.arange(
        0, step * bounds[-1], step
    )


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    is_boundary[0] = is_boundary[-1] = True
    return np.flatnonzero(is_boundary)


def reduce_segments(
    reducer: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values``, returning 0 for empty segments."""
    non_empty = bounds[1:] > bounds[:-1]
    reduced = reducer.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of well-mixed 64-bit hashes.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A second pass reorders the few hashes that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed.sort()
    order = (packed & (2**index_bits - 1)).view(np.int64)
    nearly_sorted = hashes[order]
    return (
        order
        if (nearly_sorted[1:] >= nearly_sorted[:-1]).all()
        else order[np.argsort(nearly_sorted, kind="stable")]
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    limb_counts = (ends - starts + 7) >> 3
    offsets = concat_ranges(starts, limb_counts, 8)
    remaining = np.repeat(ends, limb_counts) - offsets
    values = uint64_windows(data)[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + remaining.astype(np.uint64) * GOLDEN_GAMMA), out=prefix_sums[1:]
    )
    return np.diff(prefix_sums[lengths_to_bounds(limb_counts)])


def hash_ngrams(hashes: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """Hash the n-gram formed by the elements at ``offsets`` from each position, zero-padded past the end."""
    padded = np.concatenate((hashes, np.zeros(offsets[-1], np.uint64)))
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in zip(offsets, mix64(np.array(offsets)) | 1):
        ngram_hashes += padded[offset : offset + len(hashes)] * multiplier
    return ngram_hashes


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots
