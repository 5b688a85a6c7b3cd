"""External-memory induced suffix sorting with longest common prefixes (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it sorts before the suffix one position later, and *L-type* otherwise. An S-type
suffix that follows an L-type one is an *LMS* (leftmost S-type) suffix, called a valley in attribute and
method names. LMS suffixes are sorted by recursing on the names (ranks) of the LMS substrings between them.
An ascending pass then induces the L-type suffixes from the LMS suffixes, and a descending pass induces the
S-type from the L-type. In each pass, a disk-backed priority queue holds tuples of a suffix and its longest
common prefix (LCP) length with the previously popped suffix. All data is streamed in blocks, so the suffix
array is never materialized.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from touchline.llm.kernels.arrays import concat_ranges, run_bounds
from touchline.llm.kernels.spill import DiskPriorityQueue, SpillWorkspace

MAX_PREFIX = 255
# With this few suffixes per name, induction advances in tiny blocks, so sort in memory instead if the text fits.
_SMALL_BUCKET_SIZE = 8

# Blocks of (positions, LCPs), where each LCP is relative to the previous suffix in the stream.
SuffixStream = Iterable[tuple[np.ndarray, np.ndarray]]


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, cap: int, space: SpillWorkspace
) -> SuffixStream:
    """Yield all suffixes in descending order. LCP values are exact up to ``cap``."""
    if len(text):
        level = _RecursionLevel(text, alphabet_size, cap, space)
        yield from level.induce(level.sorted_valleys(), with_prefixes=True)


class _RecursionLevel:
    """The text at one recursion level. A position's *code* is twice its symbol, plus 1 if its suffix is S-type."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, cap: int, space: SpillWorkspace
    ) -> None:
        self.text, self.cap, self.space = text, cap, space
        self.index_type = np.int32 if len(text) < 2**30 else np.int64
        self.codes = space.zeros(
            len(text), np.uint16 if alphabet_size <= 2**15 else self.index_type
        )
        self.runs = space.zeros(len(text), np.uint8)
        self._classify()

        # Count the suffixes that each pass pops per code, and record the position and index of each LMS suffix.
        self.rising, self.falling = (
            space.zeros(2 * alphabet_size, np.int64) for _ in range(2)
        )
        lms_positions, self.valley_numbers = (
            space.zeros(len(text) // 2 + 1, self.index_type) for _ in range(2)
        )
        count = 0
        for block in space.blocks(len(text)):
            codes = self.codes[block]
            is_lms = self._is_valley(np.arange(block.start, block.stop))
            np.add.at(self.falling, codes, 1)
            np.add.at(self.rising, codes[is_lms | (codes & 1 == 0)], 1)
            block_lms = block.start + np.flatnonzero(is_lms)
            lms_positions[count : count + len(block_lms)] = block_lms
            self.valley_numbers[block_lms >> 1] = count + np.arange(len(block_lms))
            count += len(block_lms)
        lms_positions[count] = len(text)
        self.valleys = lms_positions[: count + 1]
        self.valley_count = count

    def _classify(self) -> None:
        """Compute each suffix's code and the length of its leading run of equal symbols."""
        next_symbol = -1
        next_is_s_type = False
        next_run_length = 0
        for block in reversed(self.space.blocks(len(self.text))):
            symbols = self.text[block].astype(np.int64)
            successors = np.append(symbols[1:], next_symbol)
            offsets = np.arange(len(symbols))
            run_ends = np.minimum.accumulate(
                np.where(symbols != successors, offsets, len(symbols))[::-1]
            )[::-1]
            is_s_type = np.append(symbols < successors, next_is_s_type)[run_ends]
            lengths = (
                run_ends
                - offsets
                + np.where(run_ends == len(symbols), next_run_length, 1)
            )
            self.codes[block], self.runs[block] = 2 * symbols + is_s_type, np.minimum(
                lengths, self.cap
            )
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]
            next_run_length = lengths[0]

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (self.codes[positions] & 1 > self.codes[positions - 1] & 1) & (
            positions > 0
        )

    def induce(self, lms_suffixes: SuffixStream, with_prefixes: bool) -> SuffixStream:
        """Induce all suffixes in descending order from the LMS suffixes in descending order."""
        ascending = _InductionPass(
            self, falling=False, with_prefixes=with_prefixes
        ).run(lms_suffixes)
        return _InductionPass(self, falling=True, with_prefixes=with_prefixes).run(
            ascending
        )

    def sorted_valleys(self) -> SuffixStream:
        """Yield the LMS suffixes in descending order."""
        names, num_distinct = self._name_stretches()
        # Each name represents at least two symbols.
        cap = (self.cap + 1) // 2
        if num_distinct == len(names):
            reduced = _sort_permutation(names, self.space)
        elif len(names) <= min(
            _SMALL_BUCKET_SIZE * num_distinct, self.space.memory_bytes // 64, 2**21 - 1
        ):
            reduced = _sort_in_memory(names, cap)
        else:
            reduced = sort_suffixes(names, num_distinct, cap, self.space)
        last_id = self.valley_count
        for lms_ids, name_lcps in reduced:
            prev_ids = np.append(last_id, lms_ids[:-1])
            last_id = lms_ids[-1]
            starts = self.valleys[lms_ids]
            tails = self.valleys[lms_ids + name_lcps]
            tail_lcps = _common_prefix_lengths(
                self.text,
                tails,
                self.valleys[prev_ids + name_lcps],
                self.cap - (tails - starts),
            )
            yield starts, np.minimum(tails - starts + tail_lcps, self.cap)

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Sort the LMS substrings by inducing from unsorted LMS suffixes. Return their ranks and distinct count."""
        blocks = self.space.blocks(self.valley_count)
        unsorted = (
            (self.valleys[block], np.zeros(block.stop - block.start, np.uint8))
            for block in blocks
        )
        names = self.space.zeros(self.valley_count, self.index_type)
        num_distinct = 0
        last_start = len(self.text)
        last_length = 0
        for positions, _ in self.induce(unsorted, with_prefixes=False):
            starts = positions[self._is_valley(positions)]
            if len(starts):
                lms_ids = self.valley_numbers[starts >> 1]
                lengths = self.valleys[lms_ids + 1] - starts + 1
                limits = np.where(
                    lengths == np.append(last_length, lengths[:-1]), lengths, 0
                )
                is_new = (
                    _common_prefix_lengths(
                        self.text, starts, np.append(last_start, starts[:-1]), limits
                    )
                    < lengths
                )
                names[lms_ids] = num_distinct + np.cumsum(is_new)
                num_distinct = num_distinct + int(is_new.sum())
                last_start = starts[-1]
                last_length = lengths[-1]
        return np.subtract(num_distinct, names, out=names), num_distinct


class _InductionPass:
    """A single scan in sorted order, where each suffix induces the suffix that starts one position earlier.

    A tuple's priority is its final rank. In push order, L-type suffixes fill their code's bucket
    from the head and S-type suffixes fill it from the tail.
    """

    def __init__(
        self, level: _RecursionLevel, falling: bool, with_prefixes: bool
    ) -> None:
        self._level = level
        self._falling = falling
        self._with_prefixes = with_prefixes

    def run(self, seeds: SuffixStream) -> SuffixStream:
        """Stream the suffixes of this pass in sorted order. ``seeds`` must be in the opposite order."""
        return _coalesce_blocks(self._scan(seeds), self._level.space.block)

    def _scan(self, seeds: SuffixStream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        level, space = self._level, self._level.space
        counts = level.falling if self._falling else level.rising
        next_rank = np.cumsum(counts, out=space.zeros(len(counts), np.int64))
        total = int(next_rank[-1])
        next_rank[0::2] -= counts[0::2]
        next_rank[1::2] -= 1
        queue = DiskPriorityQueue(total, space)
        minima = (
            _LcpMinima(len(counts), level.cap, space) if self._with_prefixes else None
        )

        def group_by_code(
            positions: np.ndarray, is_s_type: bool
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Group the suffixes of one type by code. Return their indices, the group bounds and the group codes."""
            codes = level.codes[positions]
            indices = np.flatnonzero((codes & 1 == is_s_type) & (positions >= 0))
            indices = indices[np.argsort(codes[indices], kind="stable")]
            codes = codes[indices]
            bounds = run_bounds(codes)
            return indices, bounds, codes[bounds[:-1]]

        def push(
            positions: np.ndarray,
            lcps: np.ndarray | int,
            bounds: np.ndarray,
            codes: np.ndarray,
        ) -> None:
            if len(codes):
                step = -1 if codes[0] & 1 else 1
                sizes = bounds[1:] - bounds[:-1]
                ranks = concat_ranges(next_rank[codes], sizes, step)
                next_rank[codes] += step * sizes
                queue.push(
                    total - 1 - ranks if self._falling else ranks,
                    positions + 1 << 8 | lcps,
                )

        for positions, lcps in _with_next_lcp(seeds):
            indices, bounds, codes = group_by_code(
                positions, is_s_type=not self._falling
            )
            push(positions[indices], lcps[indices], bounds, codes)
        if not self._falling:
            # The empty suffix sorts first and induces the last suffix of the text.
            push(np.array([len(level.text) - 1]), 0, np.arange(2), level.codes[-1:])

        last_position = None
        while queue.remaining:
            items = queue.pop()
            positions, lcps = (items >> 8) - 1, items.astype(np.uint8)
            sources, bounds, codes = group_by_code(
                positions - 1, is_s_type=self._falling
            )
            induced_lcps = 0
            if minima:
                self._mend_seams(positions, lcps, last_position)
                induced_lcps = (
                    np.minimum(
                        minima.since_last_source(lcps, sources, bounds, codes),
                        level.cap - 1,
                    )
                    + 1
                )
            push(positions[sources] - 1, induced_lcps, bounds, codes)
            last_position = positions[-1:]
            yield positions, lcps

    def _mend_seams(
        self, positions: np.ndarray, lcps: np.ndarray, last_position: np.ndarray | None
    ) -> None:
        """Fix the LCPs at bucket boundaries in place: 0 if the symbols differ, otherwise the shorter run length."""
        level = self._level
        padded_positions = np.concatenate(
            (positions[:1] if last_position is None else last_position, positions)
        )
        codes = level.codes[padded_positions]
        changed_bits = codes[1:] ^ codes[:-1]
        lcps[changed_bits > 1] = 0
        type_changes = np.flatnonzero(changed_bits == 1)
        lcps[type_changes] = np.minimum(
            level.runs[padded_positions[type_changes]],
            level.runs[positions[type_changes]],
        )
        if last_position is None:
            lcps[0] = 0


class _LcpMinima:
    """Tracks the minimum LCP popped since each code's last push, which is the LCP of the two inducing suffixes."""

    def __init__(self, num_codes: int, cap: int, space: SpillWorkspace) -> None:
        self._popped = 0
        self._last_source = space.zeros(num_codes, np.int64)
        # For each length, the latest pop with an LCP of at most that length. Answers queries over earlier blocks.
        self._last_at_most = np.zeros(cap + 1, np.int64)

    def since_last_source(
        self,
        lcps: np.ndarray,
        sources: np.ndarray,
        bounds: np.ndarray,
        codes: np.ndarray,
    ) -> np.ndarray:
        """Record a popped block and return the minimum LCP for its ``sources``, which are grouped by induced code."""
        group_starts = bounds[:-1]
        starts = np.empty_like(sources)
        starts[1:] = sources[:-1] + 1
        starts[group_starts] = 0
        min_lcps = _range_minima(lcps, starts, sources + 1)
        prev_min_lcps = self._last_at_most.searchsorted(
            self._last_source[codes], "right"
        )
        min_lcps[group_starts] = np.minimum(min_lcps[group_starts], prev_min_lcps)

        self._last_source[codes] = self._popped + 1 + sources[bounds[1:] - 1]
        np.maximum.at(
            self._last_at_most,
            lcps,
            np.arange(self._popped + 1, self._popped + 1 + len(lcps)),
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._popped += len(lcps)
        return min_lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range using a sparse table."""
    powers = np.frexp(ends - starts)[1] - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        np.minimum(
            table[power - 1, :-half], table[power - 1, half:], out=table[power, :-half]
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << powers))
    )


def _with_next_lcp(suffixes: SuffixStream) -> SuffixStream:
    """Shift the stream so that each LCP is relative to the next suffix instead of the previous one."""
    pending = np.zeros(0, np.int64)
    for positions, lcps in suffixes:
        yield np.concatenate((pending, positions[:-1]), dtype=np.int64), lcps[
            1 - len(pending) :
        ]
        pending = positions[-1:]
    yield pending.astype(np.int64), np.zeros(len(pending), np.uint8)


def _coalesce_blocks(suffixes: SuffixStream, min_size: int) -> SuffixStream:
    """Coalesce consecutive blocks so that all but the last have at least ``min_size`` suffixes."""
    buffer, count = [], 0
    for block in suffixes:
        buffer.append(block)
        count += len(block[0])
        if count >= min_size:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _sort_permutation(text: np.ndarray, space: SpillWorkspace) -> SuffixStream:
    """Sort the suffixes of a text in which each symbol occurs exactly once."""
    order = space.zeros(len(text), text.dtype)
    for block in space.blocks(len(text)):
        order[len(text) - 1 - text[block]] = np.arange(block.start, block.stop)
    return (
        (order[block], np.zeros(block.stop - block.start, np.uint8))
        for block in space.blocks(len(text))
    )


def _sort_in_memory(text: np.ndarray, cap: int) -> SuffixStream:
    """Sort suffixes by prefix doubling (the base case). Sort keys pack two ranks and a position in 21 bits each."""
    ranks = text.astype(np.int64) + 1
    order = None
    width = 1
    while order is None or ranks[order[-1]] < len(text):
        keys = ranks << 42 | np.arange(len(text))
        keys[:-width] |= ranks[width:] << 21
        keys.sort()
        order, width = keys & 2**21 - 1, 2 * width
        ranks[order] = np.cumsum(np.diff(keys >> 21, prepend=0) > 0)
    descending = order[::-1]
    yield descending, _common_prefix_lengths(
        text, descending, np.append(len(text), descending[:-1]), cap
    )


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length for each pair of suffix positions, capped at ``limits``."""
    limits = np.minimum(limits, len(text) - np.maximum(left, right))
    lcps = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    depth = 0
    while len(active):
        active = active[text[left[active] + depth] == text[right[active] + depth]]
        lcps[active] = depth = depth + 1
        active = active[limits[active] > depth]
    return lcps
