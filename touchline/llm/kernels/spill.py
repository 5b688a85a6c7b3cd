"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

import tempfile
import uuid
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyarrow import fs

from touchline.llm.files import resolve_filesystem
from touchline.llm.kernels.arrays import run_bounds


@dataclass(frozen=True)
class SpillWorkspace:
    """A shared spill directory for any array or queue larger than ``memory_bytes``. All spill files are temporary."""

    folder: str
    memory_bytes: int

    @property
    def block(self) -> int:
        """The number of items to process per block."""
        return min(max(self.memory_bytes // 64, 1), 2**16)

    def blocks(self, length: int) -> list[slice]:
        """Split ``length`` items into consecutive block-sized slices."""
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapping a temp file if it is over budget and the directory is locally mounted."""
        if length * np.dtype(dtype).itemsize > self.memory_bytes:
            filesystem, root = resolve_filesystem(self.folder)
            if isinstance(filesystem, fs.LocalFileSystem):
                filesystem.create_dir(root)
                with tempfile.TemporaryFile(dir=root) as file:
                    return np.asarray(np.memmap(file, dtype, "w+", shape=length))
        return np.zeros(length, dtype)

    def put(self, values: np.ndarray) -> str:
        """Write 64-bit integers to a new spill file and return its name."""
        filesystem, root = resolve_filesystem(self.folder)
        filesystem.create_dir(root)
        name = uuid.uuid4().hex
        with filesystem.open_output_stream(f"{root}/{name}") as file:
            file.write(values.tobytes())
        return name

    def take(self, name: str) -> np.ndarray:
        """Read and delete a spill file written by ``put``."""
        filesystem, root = resolve_filesystem(self.folder)
        with filesystem.open_input_stream(f"{root}/{name}") as file:
            values = np.frombuffer(file.read(), np.int64)
        filesystem.delete_file(f"{root}/{name}")
        return values


class DiskPriorityQueue:
    """A monotone priority queue of positive integers whose priorities are 0 to ``size - 1``, each used once.

    Only the page with the lowest priorities is kept sorted. Items for later pages are buffered, spilled
    to disk when the buffers exceed the memory budget, and read back when their page becomes current.
    """

    def __init__(self, size: int, space: SpillWorkspace) -> None:
        self.remaining = size
        self._space = space
        self._front = np.zeros(max(min(size, space.memory_bytes // 8), 1), np.int64)
        self._is_paged = size > len(self._front)
        self._page = self._cursor = self._buffered = self._last_popped = 0
        self._buffers = defaultdict(list)
        self._files = defaultdict(list)

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items. Their priorities must be greater than those of all items already popped."""
        if not self._is_paged:
            self._front[priorities] = items
            return
        pages, offsets = np.divmod(priorities, len(self._front))
        order = np.argsort(pages, kind="stable")
        for start, end in pairwise(run_bounds(pages[order])):
            page = pages[order[start]]
            indices = order[start:end]
            if page == self._page:
                self._front[offsets[indices]] = items[indices]
            else:
                self._buffers[page].append(
                    np.column_stack((offsets[indices], items[indices])).ravel()
                )
                self._buffered += 16 * len(indices)
        if self._buffered > self._space.memory_bytes:
            for page in list(self._buffers):
                self._files[page].append(
                    self._space.put(np.concatenate(self._buffers.pop(page)))
                )
            self._buffered = 0

    def pop(self) -> np.ndarray:
        """Dequeue the next batch of items in order, stopping at the first priority that has not been pushed yet."""
        if self._cursor == len(self._front):
            self._turn_page()
        lookahead = self._front[
            self._cursor : self._cursor
            + min(4 * self._last_popped + 1024, self._space.block)
        ]
        gap_index = lookahead.argmin()
        items = lookahead if lookahead[gap_index] else lookahead[:gap_index]
        self._last_popped = len(items)
        self._cursor += len(items)
        self.remaining -= len(items)
        return items

    def _turn_page(self) -> None:
        self._page, self._cursor, self._front = (
            self._page + 1,
            0,
            np.zeros_like(self._front),
        )
        for pairs in self._buffers.pop(self._page, ()):
            self._front[pairs[0::2]] = pairs[1::2]
            self._buffered -= pairs.nbytes
        for pairs in map(self._space.take, self._files.pop(self._page, ())):
            self._front[pairs[0::2]] = pairs[1::2]
