"""Find candidate duplicate substrings with minimizers and verify them with a suffix array scan."""

from typing import NamedTuple

import numpy as np

from touchline.kernels.hashing import mix64
from touchline.llm.kernels.arrays import uint64_windows, concat_ranges, run_bounds
from touchline.llm.kernels.induced_sorting import sort_suffixes
from touchline.llm.kernels.spill import SpillWorkspace
from touchline.llm.kernels.texts import Texts

_CACHE_BLOCK_BYTES = 2**15
# Never occurs in UTF-8. Prevents runs of the same byte from spanning passages, which would slow induced sorting.
_SEPARATOR = 0xFF


class Spans(NamedTuple):
    """Byte ranges in ascending order, each with its text's row index and offsets relative to that text's start."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_minimizer_runs(texts: Texts, window: int) -> tuple[Spans, np.ndarray]:
    """Return the runs of ``window``-byte substrings that share a minimizer, and a hash of each minimizer.

    A window's minimizer is the minimum hash among its substrings of just over half its length
    (Roberts et al., 2004). Identical windows have the same minimizer, and adjacent windows usually
    do too. Each run is represented as the range of its windows' start offsets.
    """
    data, bounds = texts
    minimizers = np.zeros(len(data), np.uint64)
    for offset in range(0, len(data) - window + 1, _CACHE_BLOCK_BYTES):
        block_minimizers = _compute_minimizers(
            data[offset : offset + _CACHE_BLOCK_BYTES + window - 1], window
        )
        minimizers[offset : offset + len(block_minimizers)] = block_minimizers
    limits = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    is_run_start = np.ones(len(data) + 1, bool)
    is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
    is_run_start[bounds] = True
    is_run_start[concat_ranges(limits, bounds[1:] - limits)] = False
    starts = np.flatnonzero(is_run_start[:-1])
    rows = np.repeat(np.arange(len(limits)), np.diff(np.searchsorted(starts, bounds)))
    ends = np.minimum(np.append(starts[1:], len(data)), limits[rows])
    return Spans(rows, starts - bounds[rows], ends - bounds[rows]), mix64(
        minimizers[starts]
    )


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    ngram_size = window // 2 + 1
    packed = uint64_windows(data) & (2 ** (8 * min(ngram_size, 8)) - 1)
    packed ^= packed >> 29
    offsets = sorted({*range(0, ngram_size - 7, 8), max(ngram_size - 8, 0)})
    num_ngrams = len(data) - ngram_size + 1
    min_hashes = np.zeros(num_ngrams, np.uint64)
    for offset, factor in zip(offsets, mix64(np.array(offsets)) | 1):
        min_hashes += packed[offset : offset + num_ngrams] * factor
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def find_repeated_spans(
    passages: Texts, doc_ids: np.ndarray, window: int, space: SpillWorkspace
) -> Spans:
    """Return the spans covered by ``window``-byte substrings that also occur in a passage with a lower document id.

    Duplicate substrings are adjacent in the suffix array and share a prefix of ``window`` bytes.
    """
    bounds = passages.bounds + np.arange(len(passages.bounds))
    text = space.zeros(bounds[-1], np.uint8)
    for rows in space.blocks(len(doc_ids)):
        offsets = passages.bounds[rows.start : rows.stop + 1]
        delimited = np.insert(
            passages.data[offsets[0] : offsets[-1]],
            offsets[1:] - offsets[0],
            _SEPARATOR,
        )
        text[bounds[rows.start] : bounds[rows.stop]] = delimited

    is_duplicate = space.zeros(len(text), bool)
    # Occurrences of the previous block's last substring that have the lowest document id seen so far.
    pending_positions = np.zeros(0, np.int64)
    for positions, lcp_lengths in sort_suffixes(text, 256, window, space):
        group_ids = np.concatenate(
            (
                np.zeros(len(pending_positions), np.int64),
                np.cumsum(lcp_lengths < window),
            )
        )
        positions = np.concatenate((pending_positions, positions))
        last_group_id = group_ids[-1]
        is_candidate = (np.bincount(group_ids)[group_ids] > 1) | (
            group_ids == last_group_id
        )
        positions = positions[is_candidate]
        group_ids = group_ids[is_candidate]
        rows = np.searchsorted(bounds, positions, "right") - 1
        in_bounds = positions + window < bounds[rows + 1]
        positions = positions[in_bounds]
        group_ids = group_ids[in_bounds]
        candidate_doc_ids = doc_ids[rows[in_bounds]]
        runs = run_bounds(group_ids)
        in_later_doc = candidate_doc_ids > np.repeat(
            np.minimum.reduceat(candidate_doc_ids, runs[:-1]), np.diff(runs)
        )
        is_duplicate[positions[in_later_doc]] = True
        pending_positions = positions[~in_later_doc & (group_ids == last_group_id)]

    offsets = [
        block.start
        + np.flatnonzero(np.diff(is_duplicate[block], prepend=False, append=False))
        for block in space.blocks(len(text))
    ]
    starts, ends = np.concatenate(offsets).reshape(-1, 2).T
    return merge_spans(starts, ends + window - 1, bounds)


def merge_spans(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Spans:
    """Merge overlapping or adjacent ranges. The last byte of each text in ``bounds`` must be outside all ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[has_gap[:-1]]
    ends = ends[has_gap[1:]]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Spans(rows, starts - bounds[rows], ends - bounds[rows])
