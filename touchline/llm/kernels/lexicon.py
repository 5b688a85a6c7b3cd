"""Split texts into overlapping word windows and extract hashed word and character n-gram features."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.kernels.hashing import mix64
from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    uint64_windows,
    argsort_hashes,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from touchline.llm.kernels.texts import as_normalized_lines

# N-gram sizes for a space-padded word: short n-grams at every offset, longer ones only as prefixes and suffixes.
GRAM_BYTES, AFFIX_BYTES = (3, 5), (4, 6, 7, 8)
WINDOW_WORDS, STRIDE = 32, 24
_TABLE_BITS = 20


class WindowedTexts:
    """A batch of texts with dictionary-encoded words. The id after the last word id is reserved for padding."""

    def __init__(self, column: pa.Array) -> None:
        texts = as_normalized_lines(column)
        self._data = texts.data
        self.tokens = texts.words()
        order = argsort_hashes(self.tokens.hashes)
        runs = run_bounds(self.tokens.hashes[order])
        self._examples = order[runs[:-1]]
        self.word_keys = self.tokens.hashes[self._examples]
        self.words = np.full(len(order) + 1, len(self._examples))
        self.words[order] = segment_ids(runs)

        token_counts = np.diff(self.tokens.bounds)
        window_counts = np.where(
            token_counts > 0,
            1 + -(-np.maximum(token_counts - WINDOW_WORDS, 0) // STRIDE),
            0,
        )
        self.window_bounds = lengths_to_bounds(window_counts)
        self._firsts = concat_ranges(self.tokens.bounds[:-1], window_counts, STRIDE)
        self._ends = np.minimum(
            self._firsts + WINDOW_WORDS,
            np.repeat(self.tokens.bounds[1:], window_counts),
        )

    def windows(self) -> np.ndarray:
        """Return the word ids of every window in the batch, with one row per position and one column per window."""
        positions = self._firsts + np.arange(WINDOW_WORDS)[:, None]
        return self.words[np.where(positions < self._ends, positions, -1)]

    def window_text(self, window: int) -> str:
        """Return the normalized text of one window."""
        start = self.tokens.starts[self._firsts[window]]
        end = self.tokens.ends[self._ends[window] - 1]
        return self._data[start:end].tobytes().decode()

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash keys of all distinct words, and the word id for each key."""
        starts = self.tokens.starts[self._examples]
        padded_lengths = self.tokens.ends[self._examples] - starts + 2
        packed = uint64_windows(self._data[concat_ranges(starts - 1, padded_lengths)])
        bounds = lengths_to_bounds(padded_lengths)
        ngrams = []
        for size in GRAM_BYTES:
            counts = np.maximum(padded_lengths - size + 1, 0)
            ngrams.append(
                (
                    packed[concat_ranges(bounds[:-1], counts)] << 64 - 8 * size,
                    segment_ids(lengths_to_bounds(counts)),
                )
            )
        for size in AFFIX_BYTES:
            word_ids = np.flatnonzero(padded_lengths > size)
            ngrams += [
                (packed[offsets] << 64 - 8 * size, word_ids)
                for offsets in (bounds[word_ids], bounds[word_ids + 1] - size)
            ]
        keys, word_ids = map(np.concatenate, zip(*ngrams))
        return mix64(keys), word_ids


class WordEntryPairs(NamedTuple):
    """Parallel arrays of word ids and their matching vocabulary indices."""

    words: np.ndarray
    entries: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """Hash keys of the words and n-grams that have an embedding, ordered from most to least informative."""

    keys: np.ndarray

    @cached_property
    def _table(self) -> np.ndarray:
        """A direct-mapped hash table. Collisions are rare and are resolved by keeping the more informative key."""
        table = np.full(
            2**_TABLE_BITS, len(self.keys), np.min_scalar_type(len(self.keys))
        )
        np.minimum.at(
            table, _table_slots(self.keys), np.arange(len(self.keys), dtype=table.dtype)
        )
        return table

    def spell(self, texts: WindowedTexts) -> tuple[WordEntryPairs, WordEntryPairs]:
        """Look up the whole-word entries and the n-gram entries for the distinct words in ``texts``."""
        return self._find(texts.word_keys, np.arange(len(texts.word_keys))), self._find(
            *texts.grams()
        )

    def _find(self, keys: np.ndarray, words: np.ndarray) -> WordEntryPairs:
        entries = self._table.take(_table_slots(keys))
        occupied = np.flatnonzero(entries < len(self.keys))
        matches = occupied[self.keys[entries[occupied]] == keys[occupied]]
        return WordEntryPairs(words[matches], entries[matches].astype(np.int64))


def count_by_label(
    texts: WindowedTexts, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word and n-gram key with its counts for labels 0 and 1. Words are deduplicated within each text."""
    pairs = np.sort(texts.words[:-1] * len(labels) + segment_ids(texts.tokens.bounds))
    word_ids, rows = np.divmod(pairs[run_bounds(pairs)[:-1]], len(labels))
    counts = np.bincount(
        2 * word_ids + labels[rows], minlength=2 * len(texts.word_keys)
    ).reshape(-1, 2)
    ngram_keys, ngram_word_ids = texts.grams()
    keys = np.concatenate((texts.word_keys, ngram_keys))
    order = argsort_hashes(keys)
    run_starts = run_bounds(keys[order])[:-1]
    key_word_ids = np.concatenate((np.arange(len(counts)), ngram_word_ids))[order]
    return keys[order[run_starts]], *(
        np.add.reduceat(counts[key_word_ids, label], run_starts) for label in (0, 1)
    )


def _table_slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> 64 - _TABLE_BITS).view(np.int64)
