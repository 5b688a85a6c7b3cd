"""Represent a batch of texts as a contiguous byte array and tokenize it into words."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.kernels.arrays import lengths_to_bounds, hash_spans

_PUNCTUATION_TO_SPACE = np.uint8(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)]
)
# The first two UTF-8 bytes and the encoded length of Unicode general punctuation and of the no-break space.
_TYPOGRAPHIC_PUNCTUATION = ((0xE2, 0x80, 3), (0xC2, 0xA0, 2))


class Words(NamedTuple):
    """The byte span and hash of every word, and the bounds of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class Texts(NamedTuple):
    """The concatenated UTF-8 bytes of a batch of texts and the bounds of each. Nulls are treated as empty."""

    data: np.ndarray
    bounds: np.ndarray

    def words(self, inside: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes where the ``inside`` mask is true. By default, split on ASCII whitespace.

        The texts must come from ``as_lines`` so that no word crosses a text boundary.
        """
        inside = ~is_space(self.data) if inside is None else inside
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return Words(
            starts,
            ends,
            hash_spans(self.data, starts, ends),
            np.searchsorted(starts, self.bounds),
        )

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data + (self.data - ord("A") < 26).view(np.uint8) * 32, self.bounds
        )


def as_bytes(texts: pa.Array) -> Texts:
    """Extract the bytes and bounds of an Arrow string or binary array."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Texts(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def as_lines(texts: pa.Array) -> Texts:
    """Like ``as_bytes``, but append a newline to each text."""
    data, bounds = as_bytes(texts)
    return Texts(
        np.insert(data, bounds[1:], ord("\n")), bounds + np.arange(len(bounds))
    )


def as_normalized_lines(texts: pa.Array) -> Texts:
    """Like ``as_lines``, but lowercase the texts and replace ASCII and typographic punctuation with spaces."""
    data, bounds = as_lines(pc.utf8_lower(texts))
    normalized = _PUNCTUATION_TO_SPACE.take(data)
    for lead_byte, second_byte, length in _TYPOGRAPHIC_PUNCTUATION:
        match_starts = np.flatnonzero(
            (data[:-1] == lead_byte) & (data[1:] == second_byte)
        )
        normalized[match_starts[:, None] + np.arange(length)] = ord(" ")
    return Texts(normalized, bounds)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - 9 < 5)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array split at ``bounds``, without copying the bytes."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into its values and the bounds of each list. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_bounds(lengths)
