"""Cache token ids by word to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.kernels.texts import Texts, binary_array, list_array

MAX_CACHE_BYTES = 48 * 2**20


class WordTokenCache:
    """A cache of token ids by word, for tokenizers whose tokens never cross word boundaries.

    ``encode`` maps a binary array of words to an array of token id lists. The cache stops adding
    words once it reaches ``max_bytes``; by then it already holds the frequent ones.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._capacity = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode_texts(self, texts: Texts, is_word_start: np.ndarray) -> pa.Array:
        """Return each text's token ids. Words begin at each text's first byte and wherever ``is_word_start`` is true."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = (
            binary_array(texts.data, word_bounds).cast(pa.binary()).dictionary_encode()
        )
        ids = self._look_up(words.dictionary).take(words.indices)
        return list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, texts.bounds)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        # Build the hash table from the batch and probe it with the larger cache, which is far cheaper than the reverse.
        batch_indices = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        ids = self._ids
        if len(misses):
            cache_indices[misses] = len(ids) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            ids = pa.concat_arrays([ids, self._encode(new_words)])
            if self._words.nbytes + ids.nbytes <= self._capacity:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)
