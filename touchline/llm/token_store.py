"""Store a corpus as a single stream of token ids in binary files, with random access to any token."""

import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from touchline.llm.batches import (
    Columns,
    select_id_and_text,
    map_partitions,
    cache_per_worker,
    slice_batches,
    valid_utf8_text,
)
from touchline.llm.files import resolve_filesystem, qualify_path, read_tokenizer
from touchline.llm.kernels import addressable_codes
from touchline.llm.kernels.addressable_codes import AddressableCodes
from touchline.llm.kernels.arrays import lengths_to_bounds, run_bounds
from touchline.llm.kernels.byte_bpe import TextEncoder
from touchline.llm.kernels.texts import flatten_lists, list_array
from touchline.operators.ordered import with_running_totals
from touchline.sources.files import exists, create_writer

BLOCK_TEXT_BYTES = 8 * 2**20
_LOOKUP_BUCKET_SIZE = 2**20
_BLOCK_SCHEMA = "part int, offset long, file string, bytes long, tokens long"
_BLOCK_CONTENTS_SCHEMA = f"{_BLOCK_SCHEMA}, doc_ids array<long>, lengths array<long>"


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under ``path``, which must be accessible to all executors.

    Each ``codes/*.dac`` file is a sequence of blocks of directly addressable codes. The ``contents``
    table lists each block's documents, and ``blocks`` records each block's position in the stream.
    Every task attempt uses a unique file name and only files listed in the tables are read, so
    orphaned files from a lost executor are ignored. ``blocks`` is written last as the commit marker.
    """

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int = 0,
        block_bytes: int = BLOCK_TEXT_BYTES,
    ) -> None:
        """Tokenize each text in full, append ``end_id``, and write the ids in ascending ``doc_id`` order.

        ``tokenizer_path`` is a ``tokenizers`` library file, and ``path`` must not exist yet. A block
        holds up to ``block_bytes`` of text, or a single longer text. Null or empty text is stored as
        just ``end_id``. Null ids sort first. Rows with duplicate ids are all stored, ordered by text
        hash. All other columns are ignored, regardless of name. Empty input produces an empty store.
        """
        if exists(self.spark, self.path):
            raise FileExistsError(f"{self.path} already exists")
        get_encoder = cache_per_worker(
            self.spark, TextEncoder, read_tokenizer(self.spark, tokenizer_path)
        )
        codes_dir = self._codes_folder()

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return _write_partition_file(
                slice_batches(batches, block_bytes), codes_dir, get_encoder, end_id
            )

        # The input partition id is the last range key, so duplicate rows can also be spread across partitions.
        range_keys = {"text_key": xxhash64("text"), "origin": spark_partition_id()}
        partitioned = (
            select_id_and_text(docs)
            .withColumns(range_keys)
            .repartitionByRange("doc_id", *range_keys)
        )
        texts = partitioned.sortWithinPartitions("doc_id", "text_key").select(
            "doc_id", valid_utf8_text()
        )
        create_writer(
            map_partitions(texts, write_partition, _BLOCK_CONTENTS_SCHEMA)
        ).parquet(f"{self.path}/contents")

        blocks = (
            self._contents().drop("doc_ids", "lengths").withColumn("stream", lit(0))
        )
        running_totals = with_running_totals(
            blocks, ["stream"], ["part", "offset"], reached="tokens"
        )
        block_index = running_totals.withColumn(
            "start", col("reached") - col("tokens")
        ).drop("stream", "reached")
        create_writer(block_index).parquet(f"{self.path}/blocks")

    def blocks(self) -> DataFrame:
        """Return one row per block with its ``file``, ``offset``, ``bytes``, ``tokens`` and ``start`` in the stream."""
        return self.spark.read.schema(f"{_BLOCK_SCHEMA}, start long").parquet(
            f"{self.path}/blocks"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``."""
        return self._read_documents(
            lambda ids, bounds: list_array(ids.astype(np.int64), bounds),
            "ids array<long>",
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

        def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
            return [
                zlib.crc32(ids[start:end].astype("<u4", copy=False))
                for start, end in pairwise(bounds.tolist())
            ]

        return self._read_documents(compute_checksums, "ids_crc32 long")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct in-range ``position`` without decoding whole blocks."""
        codes_dir = self._codes_folder()

        def look_up_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for start, end in pairwise(
                    run_bounds(batch["start"].to_numpy()).tolist()
                ):
                    (block,) = batch.slice(start, 1).to_pylist()
                    requested_positions = batch["position"].to_numpy()[start:end]
                    yield requested_positions, _open_block(codes_dir, block).at(
                        requested_positions - block["start"]
                    )

        buckets_expr = f"explode(sequence(start DIV {_LOOKUP_BUCKET_SIZE}, (start + tokens - 1) DIV {_LOOKUP_BUCKET_SIZE}))"
        distinct_positions = positions.selectExpr(
            "bigint(position) AS position"
        ).distinct()
        positions_with_blocks = (
            distinct_positions.selectExpr(
                "position", f"position DIV {_LOOKUP_BUCKET_SIZE} AS stretch"
            )
            .join(
                self.blocks().selectExpr("*", f"{buckets_expr} AS stretch"), "stretch"
            )
            .filter("position >= start AND position < start + tokens")
        )
        return map_partitions(
            positions_with_blocks.sortWithinPartitions("position"),
            look_up_tokens,
            "position long, token_id long",
        )

    def _codes_folder(self) -> str:
        return qualify_path(self.spark, f"{self.path}/codes")

    def _contents(self) -> DataFrame:
        return self.spark.read.schema(_BLOCK_CONTENTS_SCHEMA).parquet(
            f"{self.path}/contents"
        )

    def _read_documents(self, build_column: Callable, column_schema: str) -> DataFrame:
        codes_dir = self._codes_folder()

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in chain.from_iterable(
                batch.to_pylist() for batch in slice_batches(batches)
            ):
                bounds = lengths_to_bounds(block["lengths"])
                ids = _open_block(codes_dir, block).values()
                yield block["doc_ids"], block["start"] + bounds[:-1], block[
                    "lengths"
                ], build_column(ids, bounds)

        # The metadata tables are tiny compared with the data files, so derive the task count from the block count.
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism, self.blocks().count() // 16
        )
        block_metadata = self._contents().join(
            self.blocks().select("part", "offset", "start"), ["part", "offset"]
        )
        output_schema = f"doc_id long, start long, n_tokens long, {column_schema}"
        return map_partitions(
            block_metadata.repartition(num_tasks, "start"),
            read_partition,
            output_schema,
        )


def _write_partition_file(
    batches: Iterator[pa.RecordBatch],
    codes_dir: str,
    get_encoder: Callable[[], TextEncoder],
    end_id: int,
) -> Iterator[Columns]:
    """Write a partition to a single file, one block per batch, and yield each block's metadata."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06d}-{uuid.uuid4().hex}.dac"
    filesystem, root = resolve_filesystem(codes_dir)
    filesystem.create_dir(root)
    with filesystem.open_output_stream(f"{root}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids, bounds = flatten_lists(get_encoder().encode(batch["text"]))
            tokens = np.insert(ids.view(np.uint32), bounds[1:], end_id)
            offset, block = file.tell(), addressable_codes.encode(tokens)
            file.write(block)
            row = (
                partition_id,
                offset,
                file_name,
                len(block),
                len(tokens),
                batch["doc_id"].to_pylist(),
                np.diff(bounds) + 1,
            )
            yield [[value] for value in row]


def _open_block(codes_dir: str, block: dict) -> AddressableCodes:
    filesystem, path = resolve_filesystem(f"{codes_dir}/{block['file']}")
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        file.seek(block["offset"])
        return AddressableCodes(memoryview(file.read_buffer(block["bytes"])))
