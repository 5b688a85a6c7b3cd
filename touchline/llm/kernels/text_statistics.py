"""Language-agnostic text statistics that distinguish prose from menus, symbol noise and repetition."""

import string

import numpy as np
import pyarrow as pa

from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    hash_ngrams,
    segment_ids,
    reduce_segments,
    run_bounds,
)
from touchline.llm.kernels.texts import Texts, Words, as_lines

SEGMENT_WORDS = 24
_SENTENCE_ENDS = b".!?"
_PUNCTUATION = b",;:'\"()-"
_SYMBOLS = bytes(
    byte
    for byte in string.punctuation.encode()
    if byte not in _SENTENCE_ENDS + _PUNCTUATION
)
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "sentence_end": _SENTENCE_ENDS,
    "punctuation": _PUNCTUATION,
    "symbol": _SYMBOLS,
    "non_ascii": bytes(range(128, 256)),
}


def text_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute all statistics, keyed by name, with one finite value per text."""
    texts = as_lines(column)
    words = texts.words()
    return (
        _byte_statistics(texts)
        | _word_statistics(texts, words)
        | _repetition_statistics(words)
        | _line_statistics(texts)
    )


def statistics_matrix(column: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per statistic."""
    return np.column_stack(list(text_statistics(column).values())).astype(np.float32)


def _byte_statistics(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.bounds)
    bins = np.repeat(np.arange(len(sizes)) * 256, sizes) + texts.data
    frequencies = (
        np.bincount(bins, minlength=256 * len(sizes)).reshape(-1, 256) / sizes[:, None]
    )
    return {
        "bytes": sizes - 1,
        "byte_entropy": -(
            frequencies * np.log2(np.where(frequencies > 0, frequencies, 1))
        ).sum(axis=1),
        **{
            f"{name}_bytes": frequencies[:, list(byte_set)].sum(axis=1)
            for name, byte_set in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    positions = np.arange(len(lengths))
    text_starts = np.repeat(words.bounds[:-1], np.diff(words.bounds))
    last_bytes = texts.data[words.ends - 1]
    word_masks = {
        "short": lengths <= 3,
        "long": lengths >= 14,
        "capitalised": texts.data[words.starts] - ord("A") < 26,
        "closing": _is_in_byte_set(last_bytes, _SENTENCE_ENDS),
        "symbol": _is_in_byte_set(last_bytes, _SYMBOLS),
        "echoed": (words.hashes == np.roll(words.hashes, 1))
        & (positions > text_starts),
    }
    mean = _segment_mean(lengths, words.bounds)
    statistics = {
        "words": np.diff(words.bounds),
        "word_length": mean,
        "word_length_spread": np.sqrt(
            np.maximum(_segment_mean(lengths**2, words.bounds) - mean**2, 0)
        ),
    }
    # The maximum count over a sliding window catches local noise that would be averaged out in a long text.
    window_starts = np.maximum(positions + 1 - SEGMENT_WORDS, text_starts)
    for name, mask in word_masks.items():
        prefix_sums = lengths_to_bounds(mask)
        statistics[f"{name}_words"] = np.diff(prefix_sums[words.bounds]) / np.maximum(
            np.diff(words.bounds), 1
        )
        statistics[f"{name}_stretch"] = reduce_segments(
            np.maximum, prefix_sums[1:] - prefix_sums[window_starts], words.bounds
        )
    return statistics


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    counts = np.diff(words.bounds)
    in_bounds = np.arange(len(words.hashes)) + 3 <= np.repeat(words.bounds[1:], counts)
    trigrams = hash_ngrams(words.hashes, range(3))[in_bounds]
    trigram_bounds = lengths_to_bounds(np.maximum(counts - 2, 0))
    return _repetition_ratios("word", words.hashes, words.bounds) | _repetition_ratios(
        "trigram", trigrams, trigram_bounds
    )


def _line_statistics(texts: Texts) -> dict[str, np.ndarray]:
    lines = texts.words(inside=(texts.data != ord("\n")) & (texts.data != ord("\r")))
    return {
        "line_length": _segment_mean(lines.ends - lines.starts, lines.bounds),
        "closed_lines": _segment_mean(
            _is_in_byte_set(texts.data[lines.ends - 1], _SENTENCE_ENDS), lines.bounds
        ),
        **_repetition_ratios("line", lines.hashes, lines.bounds),
    }


def _repetition_ratios(
    name: str, hashes: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's fraction of duplicate items and the relative frequency of its most common item."""
    text_id_bits = len(bounds).bit_length()
    runs = run_bounds(
        np.sort(
            segment_ids(bounds).astype(np.uint64) << (64 - text_id_bits) | hashes >> 24
        )
    )
    text_runs = np.searchsorted(runs, bounds)
    counts = np.diff(bounds)
    return {
        f"repeated_{name}s": (counts - np.diff(text_runs)) / np.maximum(counts, 1),
        f"commonest_{name}": reduce_segments(np.maximum, np.diff(runs), text_runs)
        / np.maximum(counts, 1),
    }


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


def _segment_mean(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_bounds(values)[bounds]) / np.maximum(np.diff(bounds), 1)
