"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), used for a Jaccard similarity join on bounded blocks.

Shingles that occur in the same documents have identical posting lists, so each list is stored once and
weighted by its shingle count. The overlap of two sets is the total weight of the lists that contain both.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Coefficient from the paper: the cost of probing a long list relative to merging a short one.
_PROBE_COST = 0.0085

WeightedPostingList = tuple[list[int], int]


class ShingleSets(NamedTuple):
    """Each set's size, number of shingles shared with other sets, and their posting list ids and weights."""

    sizes: np.ndarray
    shared: np.ndarray
    lists: list[np.ndarray]
    weights: list[np.ndarray]


def link_sets(
    sets: ShingleSets,
    is_indexed: np.ndarray,
    is_query: np.ndarray,
    roots: np.ndarray,
    percent: int,
) -> None:
    """Link each query set to the earlier indexed sets with a Jaccard similarity of at least ``percent``.

    ``roots`` maps each set to the first set in its connected component and is updated in place. Sets
    already in the query's component are skipped, so a cluster of near-duplicates costs one search per set.
    """
    index = defaultdict(list)
    for row, (lists, weights) in enumerate(zip(sets.lists, sets.weights)):
        list_ids = lists.tolist()
        if is_query[row] and index:
            min_overlaps = -(
                -percent * (sets.sizes[:row] + sets.sizes[row]) // (100 + percent)
            )
            can_match = is_indexed[:row] & (
                min_overlaps <= np.minimum(sets.shared[:row], sets.shared[row])
            )
            candidates = np.flatnonzero(can_match & (roots[:row] != roots[row]))
            if len(candidates):
                query_lists = [
                    (index[key], weight)
                    for key, weight in zip(list_ids, weights.tolist())
                    if key in index
                ]
                _link_matches(row, query_lists, candidates, min_overlaps, roots)
        if is_indexed[row]:
            for key in list_ids:
                index[key].append(row)


def _link_matches(
    row: int,
    lists: list[WeightedPostingList],
    candidates: np.ndarray,
    min_overlaps: np.ndarray,
    roots: np.ndarray,
) -> None:
    short_lists, long_lists = split_posting_lists(
        lists, int(min_overlaps[candidates].min())
    )
    while len(candidates):
        match = find_first_match(
            short_lists,
            long_lists,
            candidates.tolist(),
            min_overlaps[candidates].tolist(),
        )
        if match is None:
            return
        new_root, old_root = sorted((roots[match], roots[row]))
        roots[roots == old_root] = new_root
        candidates = candidates[(candidates > match) & (roots[candidates] != new_root)]


def split_posting_lists(
    lists: list[WeightedPostingList], threshold: int
) -> tuple[list[WeightedPostingList], list[WeightedPostingList]]:
    """Split into short and long lists. Long-list weights sum to below ``threshold``, so a match is in a short list."""
    sorted_lists = sorted(lists, key=lambda entry: len(entry[0]))
    max_length = len(sorted_lists[-1][0]) if sorted_lists else 1
    weight_budget = min(
        threshold / (_PROBE_COST * math.log2(max_length) + 1), threshold - 1
    )
    split_idx = len(sorted_lists)
    while split_idx and sorted_lists[split_idx - 1][1] <= weight_budget:
        split_idx -= 1
        weight_budget -= sorted_lists[split_idx][1]
    return sorted_lists[:split_idx], sorted_lists[split_idx:]


def find_first_match(
    short_lists: list[WeightedPostingList],
    long_lists: list[WeightedPostingList],
    candidates: list[int],
    min_overlaps: list[int],
) -> int | None:
    """Return the first candidate that reaches its minimum overlap, or None. ``candidates`` must be ascending."""
    long_weight = sum(weight for _, weight in long_lists)
    min_short_weight = min(min_overlaps) - long_weight
    heap = []
    to_advance = list(range(len(short_lists)))
    pos = 0
    while pos < len(candidates):
        target = candidates[pos]
        while heap and heap[0][0] < target:
            to_advance.append(heappop(heap)[1])
        for list_idx in to_advance:
            postings = short_lists[list_idx][0]
            if postings[-1] >= target:
                heappush(heap, (postings[bisect_left(postings, target)], list_idx))
        # Sets before the head of the last popped list cannot reach the required weight and can be skipped.
        to_advance, weight, head = [], 0, target
        while heap and (weight < min_short_weight or heap[0][0] == target):
            head, list_idx = heappop(heap)
            to_advance.append(list_idx)
            weight += short_lists[list_idx][1]
        if weight < min_short_weight:
            return None
        if head == target and _probe_long_lists(
            long_lists, target, spare=weight + long_weight - min_overlaps[pos]
        ):
            return target
        pos = bisect_left(candidates, head, pos + 1)
    return None


def _probe_long_lists(
    long_lists: list[WeightedPostingList], target: int, spare: int
) -> bool:
    """Check by binary search whether the long lists missing ``target`` have a total weight of at most ``spare``."""
    for postings, weight in long_lists:
        if spare < 0:
            break
        if postings[-1] < target or postings[bisect_left(postings, target)] != target:
            spare -= weight
    return spare >= 0
