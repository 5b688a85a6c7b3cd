"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Level 0 stores the low-order bits of every value, and each later level stores the next bits of the
values that need them. A per-level bitmap marks which values continue, and the rank of a value's bit
(the number of set bits before it) is its index in the next level. This allows random access to any
value in a few steps, without decoding the others.

Block layout (little-endian):

    "DAC1", the number of levels (4 bytes)
    for each level: the bits per chunk and the number of chunks (8 bytes each)
    for each level: the packed chunks, followed on every level but the last by
        the continuation bitmap, padded to whole 512-bit superblocks
        the rank directory: the number of set bits before each superblock (4 bytes each)
"""

from typing import NamedTuple

import numpy as np

MAGIC = b"DAC1"
WIDTHS = (8, 4, 4, 8, 8)
SUPERBLOCK_WORDS = 8
_SUPERBLOCK_BITS = 64 * SUPERBLOCK_WORDS


def encode(values: np.ndarray, widths: tuple[int, ...] = WIDTHS) -> bytes:
    """Encode ``values`` as one block. The per-level bit ``widths`` must each be 1, 2, 4 or 8 and sum to 32."""
    if sum(widths) != 32 or not set(widths) <= {1, 2, 4, 8}:
        raise ValueError(
            f"Level widths must be 1, 2, 4 or 8 and add up to 32, unlike {widths}"
        )
    remaining = values.astype(np.uint32)
    level_headers = []
    sections = []
    for width in widths:
        level_headers.append((width, len(remaining)))
        sections.append(_pack(remaining.astype(np.uint8) & (2**width - 1), width))
        remaining >>= width
        continues = remaining > 0
        if not continues.any():
            break
        bitmap = _pad_to_multiple(
            np.packbits(continues, bitorder="little"), _SUPERBLOCK_BITS // 8
        ).view("<u8")
        popcounts = np.bitwise_count(bitmap).reshape(-1, SUPERBLOCK_WORDS).sum(axis=1)
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
        remaining = np.compress(continues, remaining)
    return b"".join(
        [
            MAGIC,
            np.array(len(level_headers), "<u4").tobytes(),
            np.array(level_headers, "<u8").tobytes(),
            *sections,
        ]
    )


class _Level(NamedTuple):
    width: int
    count: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def all_chunks(self) -> np.ndarray:
        shifted = [
            self.chunks >> shift & (2**self.width - 1)
            for shift in range(0, 8, self.width)
        ]
        return np.stack(shifted, axis=1).ravel()[: self.count].astype(np.uint32)

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        byte_index, shift = np.divmod(indices * self.width, 8)
        return (self.chunks[byte_index] >> shift & (2**self.width - 1)).astype(
            np.uint32
        )

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return self.bitmap[indices // 64] >> (indices % 64).astype(np.uint64) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index, using the rank directory plus a popcount within the superblock."""
        superblock, offset = np.divmod(indices, _SUPERBLOCK_BITS)
        words = self.bitmap.reshape(-1, SUPERBLOCK_WORDS)[superblock]
        prefix_bits = np.clip(
            offset[:, None] - 64 * np.arange(SUPERBLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        popcounts = np.where(
            prefix_bits > 0, np.bitwise_count(words << (64 - prefix_bits) % 64), 0
        )
        return self.directory[superblock] + popcounts.sum(axis=1, dtype=np.int64)


class AddressableCodes:
    """Random-access view of an encoded block. On a memory-mapped file, ``at`` reads only the pages it needs."""

    def __init__(self, block: bytes | memoryview) -> None:
        data = np.frombuffer(block, np.uint8)
        if data[:4].tobytes() != MAGIC:
            raise ValueError("This is not a block of directly addressable codes")
        n_levels = int(data[4:8].view("<u4")[0])
        offset, self._levels = 8 + 16 * n_levels, []
        for level, (width, count) in enumerate(
            data[8:offset].view("<u8").reshape(-1, 2).tolist()
        ):
            n_superblocks = -(-count // _SUPERBLOCK_BITS) if level < n_levels - 1 else 0
            ends = offset + np.cumsum(
                [
                    -(-count * width // 8),
                    n_superblocks * _SUPERBLOCK_BITS // 8,
                    n_superblocks * 4,
                ]
            )
            chunks = data[offset : ends[0]]
            bitmap = data[ends[0] : ends[1]]
            directory = data[ends[1] : ends[2]]
            self._levels.append(
                _Level(width, count, chunks, bitmap.view("<u8"), directory.view("<u4"))
            )
            offset = ends[2]

    def __len__(self) -> int:
        return self._levels[0].count

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at ``indices``."""
        values = np.zeros(len(indices), np.uint32)
        pending, shift = np.arange(len(indices)), 0
        for level in self._levels:
            values[pending] |= level.chunks_at(indices) << shift
            if len(level.bitmap):
                continues = level.continues_at(indices)
                pending = pending[continues]
                indices = level.rank(indices[continues])
                shift = shift + level.width
        return values

    def values(self) -> np.ndarray:
        """Decode all values in order."""
        high_bits = self._levels[-1].all_chunks()
        for level in reversed(self._levels[:-1]):
            values = level.all_chunks()
            continues = np.unpackbits(
                level.bitmap.view(np.uint8), count=level.count, bitorder="little"
            ).view(bool)
            values[np.flatnonzero(continues)] |= high_bits << level.width
            high_bits = values
        return high_bits


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    padded = _pad_to_multiple(chunks, chunks_per_byte)
    return np.bitwise_or.reduce(
        [padded[i::chunks_per_byte] << i * width for i in range(chunks_per_byte)]
    )


def _pad_to_multiple(data: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(data, (0, -len(data) % multiple))
