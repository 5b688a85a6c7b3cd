"""Exact left-to-right byte-pair encoding (BPE) using backtracking.

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is compatible:
running BPE on the pair's concatenated text returns the same two pieces. The encoder therefore picks
the longest piece that is compatible with the previous one, and backtracks when there is none.
"""

import math
import re
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa

from touchline.llm.kernels.arrays import lengths_to_bounds
from touchline.llm.kernels.piece_model import SentencePieceModel
from touchline.llm.kernels.texts import Texts, as_bytes, flatten_lists, list_array
from touchline.llm.kernels.word_memo import WordTokenCache

PAIR_CACHE_SIZE = 500_000
_NONE = -1


class BacktrackingEncoder:
    """BPE encoder that produces the same token ids as the sentencepiece library with sampling disabled."""

    def __init__(self, model: SentencePieceModel) -> None:
        self.model = model
        self._size = max(model.ids.values()) + 2
        self._texts = [""] * self._size
        self._shorter = [_NONE] * self._size
        # Pieces are stored reversed, so scanning a reversed word finds the pieces that start at each character.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, piece_id in model.ids.items():
            self._automaton.add_word(text[::-1], piece_id)
            self._texts[piece_id] = text
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[piece_id] = next(
                (model.ids[prefix] for prefix in prefixes if prefix in model.ids), _NONE
            )
        self._automaton.make_automaton()
        self._lengths = [len(text) for text in self._texts]
        self._verdicts: dict[int, bool] = {}
        self._separable = _separable_byte_pairs(model)
        self._fixed = re.compile(
            "|".join(map(re.escape, sorted(model.fixed_ids, key=len, reverse=True)))
        )
        self._memo = WordTokenCache(self._encode_words)

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null or empty texts produce an empty list."""
        data, bounds = as_bytes(self.model.normalize(column))
        if self.model.dummy_prefix:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], ord(" "))
            bounds = bounds + lengths_to_bounds(non_empty)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        ids = self._memo.encode_texts(
            Texts(data, bounds), self._separable.take(byte_pairs)
        )
        return (
            ids if self.model.byte_ids else _collapse_runs(ids, self.model.unknown_id)
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode a word that has no user-defined pieces, splitting it at out-of-vocabulary characters."""
        longest_matches = self._longest_matches(word)
        byte_ids = self.model.byte_ids
        ids, start = [], 0
        for _ in range(longest_matches.count(_NONE)):
            unknown_pos = longest_matches.index(_NONE, start)
            ids += self._search(longest_matches[start:unknown_pos])
            ids += (
                [byte_ids[byte] for byte in word[unknown_pos].encode()]
                if byte_ids
                else [self.model.unknown_id]
            )
            start = unknown_pos + 1
        return ids + self._search(longest_matches[start:])

    def _encode_around_fixed(self, word: str) -> list[int]:
        """Match user-defined pieces (leftmost-longest) and encode the text between them."""
        ids, start = [], 0
        for match in self._fixed.finditer(word):
            ids += [
                *self.encode_word(word[start : match.start()]),
                self.model.fixed_ids[match[0]],
            ]
            start = match.end()
        return ids + self.encode_word(word[start:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encode = self._encode_around_fixed if self.model.fixed_ids else self.encode_word
        return pa.array(
            map(encode, words.cast(pa.string()).to_pylist()), pa.list_(pa.int32())
        )

    def _longest_matches(self, word: str) -> list[int]:
        """Return the id of the longest piece that starts at each character."""
        longest_matches = [_NONE] * len(word)
        lengths = self._lengths
        for end, piece_id in self._automaton.iter(word[::-1]):
            if lengths[piece_id] > lengths[longest_matches[~end]]:
                longest_matches[~end] = piece_id
        return longest_matches

    def _search(self, longest_matches: list[int]) -> list[int]:
        """Find the unique sequence of compatible pieces that covers all characters."""
        if not longest_matches:
            return []
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._verdicts
        size = self._size
        # Each prefix has exactly one compatible sequence, so a failed position never needs to be revisited.
        failed = bytearray(len(longest_matches) // 8 + 1)
        ids = []
        prev_id = _NONE
        pos = 0
        piece_id = longest_matches[0]
        while True:
            end = pos + lengths[piece_id]
            is_valid = not failed[end >> 3] >> (end & 7) & 1 and pair_cache.get(
                prev_id * size + piece_id
            )
            if is_valid or (is_valid is None and self._judge(prev_id, piece_id)):
                ids.append(piece_id)
                if end == len(longest_matches):
                    return ids
                prev_id = piece_id
                pos = end
                piece_id = longest_matches[end]
                continue
            while prefix_ids[piece_id] == _NONE:
                failed[pos >> 3] |= 1 << (pos & 7)
                piece_id = ids.pop()
                pos -= lengths[piece_id]
                prev_id = ids[-1] if ids else _NONE
            piece_id = prefix_ids[piece_id]

    def _judge(self, prev_id: int, piece_id: int) -> bool:
        """Check whether two pieces are compatible and cache the result. A leading piece is checked on its own."""
        if len(self._verdicts) >= PAIR_CACHE_SIZE:
            self._verdicts.clear()
        left = self._texts[prev_id]
        right = self._texts[piece_id]
        is_compatible = merge(left + right, self.model.scores) == (
            [left, right] if left else [right]
        )
        self._verdicts[prev_id * self._size + piece_id] = is_compatible
        return is_compatible


def merge(text: str, scores: dict[str, float]) -> list[str]:
    """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair forms a piece."""
    parts, no_merge = list(text), -math.inf
    pair_scores = [
        scores.get(left + right, no_merge) for left, right in pairwise(parts)
    ]
    while pair_scores and (best_score := max(pair_scores)) > no_merge:
        pos = pair_scores.index(best_score)
        parts[pos] += parts.pop(pos + 1)
        del pair_scores[pos]
        if pos:
            pair_scores[pos - 1] = scores.get(parts[pos - 1] + parts[pos], no_merge)
        if pos < len(pair_scores):
            pair_scores[pos] = scores.get(parts[pos] + parts[pos + 1], no_merge)
    return parts


def _collapse_runs(id_lists: pa.Array, piece_id: int) -> pa.Array:
    """Deduplicate consecutive occurrences of ``piece_id`` within each list."""
    ids, bounds = flatten_lists(id_lists)
    duplicates = np.setdiff1d(
        np.flatnonzero((ids[1:] == piece_id) & (ids[:-1] == piece_id)) + 1, bounds
    )
    return list_array(
        np.delete(ids, duplicates), bounds - np.searchsorted(duplicates, bounds)
    )


def _separable_byte_pairs(model: SentencePieceModel) -> np.ndarray:
    """Mark the byte pairs that are safe to split: the second byte starts a character and no piece has the pair."""
    separable = np.ones((256, 256), bool)
    separable[:, 0x80:0xC0] = False
    for first, second in {
        pair for text in model.ids | model.fixed_ids for pair in pairwise(text.encode())
    }:
        separable[first, second] = False
    return separable.ravel()
