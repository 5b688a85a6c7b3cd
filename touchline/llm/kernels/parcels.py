"""Pack fixed-width records into compressed blocks to reduce the number of rows and bytes shuffled."""

import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.kernels.arrays import run_bounds


def compress_records(records: np.ndarray) -> bytes:
    """Transpose records into byte planes and compress them, so sorted and constant fields take almost no space."""
    planes = records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()
    return len(records).to_bytes(8, "little") + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_records(blocks: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Decompress the blocks and concatenate their records in order."""
    width = np.dtype(dtype).itemsize
    counted_blocks = [(int.from_bytes(block[:8], "little"), block) for block in blocks]
    rows = np.empty((sum(count for count, _ in counted_blocks), width), np.uint8)
    offset = 0
    for count, block in counted_blocks:
        planes = pa.decompress(memoryview(block)[8:], count * width, "zstd")
        rows[offset : offset + count] = (
            np.frombuffer(planes, np.uint8).reshape(width, count).T
        )
        offset += count
    return rows.ravel().view(dtype)


class Cells(NamedTuple):
    """A hash partitioner that routes records to ``fan_out ** hops`` partitions (cells) in ``hops`` shuffles.

    Shuffling directly to a million partitions would fragment a batch into single-record blocks. Instead,
    each shuffle sets one digit of the partition id, which keeps blocks large regardless of corpus size.
    """

    fan_out: int
    hops: int

    @classmethod
    def at_least(cls, num_partitions: int, max_fan_out: int) -> "Cells":
        """Create about ``num_partitions`` partitions with as few hops as ``max_fan_out`` allows."""
        hops = max(math.ceil(math.log(num_partitions, max_fan_out)), 1)
        return cls(math.ceil(num_partitions ** (1 / hops)), hops)

    def cell_of(self, key_hash: int) -> int:
        """Return the partition id for a hash, based on its upper 40 bits."""
        return (key_hash >> 24) % self.fan_out**self.hops

    def send(
        self, records: np.ndarray, hash_field: str, partition_id: int, hop: int
    ) -> tuple[list[int], list[bytes]]:
        """Split a partition's records by ``hash_field`` and return the next-hop partition ids and compressed blocks."""
        stride = self.fan_out**hop
        digits = ((records[hash_field] >> 24) // stride % self.fan_out).astype(
            np.uint16
        )
        order = np.argsort(digits, kind="stable")
        bounds = run_bounds(digits[order]).tolist()
        base_id = partition_id - partition_id // stride % self.fan_out * stride
        target_ids = [
            base_id + int(digits[order[start]]) * stride for start in bounds[:-1]
        ]
        return target_ids, [
            compress_records(records.take(order[start:end]))
            for start, end in pairwise(bounds)
        ]
