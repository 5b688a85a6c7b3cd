"""Batch text encoding with the tokenizers library, cached so that each distinct word is tokenized only once."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from touchline.llm.kernels.arrays import lengths_to_bounds
from touchline.llm.kernels.texts import as_bytes, binary_array, list_array
from touchline.llm.kernels.word_memo import WordTokenCache

_WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    With a plain byte-level tokenizer, tokens never extend from a visible character into whitespace,
    so texts are split there and cached per word. All other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = (
            WordTokenCache(self._encode_words)
            if _is_plain_byte_level(json.loads(tokenizer_json))
            else None
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null or empty texts produce an empty list."""
        if self._memo is None:
            return pa.array(
                map(self._ids, column.fill_null("").to_pylist()), pa.list_(pa.int32())
            )
        texts = as_bytes(column)
        return self._memo.encode_texts(texts, _find_word_starts(texts.data))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode batches of words that tokenize independently, then split the ids per word by byte offset."""
        data, bounds = as_bytes(words)
        is_batch_start = ~_find_word_starts(data)[bounds[:-1]]
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = binary_array(
            data, np.append(bounds[:-1][is_batch_start], len(data))
        ).cast(pa.large_string())
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batches.to_pylist())), np.int32
        )
        return list_array(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed that follows a character guaranteed not to be whitespace."""
    starts = np.zeros(len(data), bool)
    starts[1:] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    starts[2:] &= data[:-2] != 0xC2
    starts[3:] &= data[:-3] - 0xE1 > 2
    return starts


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(_is_plain_word(token) for token in config.get("added_tokens", ()))
    )


def _is_plain_word(added_token: dict) -> bool:
    is_visible_ascii = all(
        "!" <= character <= "~" for character in added_token["content"]
    )
    return is_visible_ascii and not any(
        added_token.get(name) for name in ("lstrip", "rstrip", "single_word")
    )
