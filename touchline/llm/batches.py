"""Helpers for running kernels on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.udfs import register_pickle_by_value
from touchline.llm.kernels.arrays import run_bounds

SLICE_BYTES = 2**20

Columns = Sequence[np.ndarray | pa.Array | list]
Source = TypeVar("Source")
Built = TypeVar("Built")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid byte sequences replaced by U+FFFD, for kernels that require valid UTF-8."""
    return make_valid_utf8("text").alias("text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``size`` bytes. An oversized row gets its own slice."""
    for batch in batches:
        if batch.nbytes > size and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from slice_batches(
                (batch.slice(0, midpoint), batch.slice(midpoint)), size
            )
        elif batch.num_rows:
            yield batch


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, using the names and types in ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


@contextmanager
def borrowed_memory() -> Iterator[None]:
    """Temporarily use the system memory pool, and release unused memory to the OS on exit.

    Python workers are reused across tasks. Arrow's default pool would retain a task's peak
    allocation, leaving it unavailable to both NumPy and the executor JVM.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply ``kernel`` to each partition's batches, producing any number of batches with ``output_schema``."""
    register_pickle_by_value()
    spark_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with borrowed_memory():
            yield from (
                to_record_batch(columns, arrow_schema) for columns in kernel(batches)
            )

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    kernel: Callable[..., Columns],
    output_schema: str | StructType,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to slices of about ``size`` bytes, passing each column as an argument."""
    return map_partitions(
        df,
        lambda batches: (
            kernel(*batch.columns) for batch in slice_batches(batches, size)
        ),
        output_schema,
    )


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    output_schema: str,
    size: int = 0,
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, passing the batch and each group's row slice.

    Input is buffered to ``size`` bytes or more where possible. ``group_keys`` must be non-null
    integer columns, and the caller must bound the group size. Unlike ``applyInArrow``, this has
    negligible per-group overhead.
    """

    def get_group_bounds(batch: pa.RecordBatch) -> list[int]:
        return run_bounds(*(batch[name].to_numpy() for name in group_keys)).tolist()

    def apply_kernel(batches: list[pa.RecordBatch]) -> Iterable[Columns]:
        combined = pa.concat_batches(batches)
        return kernel(
            combined,
            [slice(*bounds) for bounds in pairwise(get_group_bounds(combined))],
        )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            last_group_start = get_group_bounds(batch)[-2]
            if (
                last_group_start
                and sum(part.nbytes for part in (*buffered, batch)) >= size
            ):
                yield from apply_kernel([*buffered, batch.slice(0, last_group_start)])
                buffered, batch = [], batch.slice(last_group_start)
            buffered.append(batch)
        if buffered:
            yield from apply_kernel(buffered)

    return map_partitions(
        df.repartition(*group_keys).sortWithinPartitions(*group_keys),
        process_partition,
        output_schema,
    )


def map_large_groups(
    df: DataFrame,
    group_key: str,
    kernel: Callable[[pa.Table], Iterable[Columns]],
    output_schema: str,
) -> DataFrame:
    """Apply ``kernel`` to one group at a time. The caller must bound the group size."""
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def process_group(group: pa.Table) -> pa.Table:
        with borrowed_memory():
            return pa.Table.from_batches(
                [to_record_batch(columns, arrow_schema) for columns in kernel(group)],
                arrow_schema,
            )

    return df.groupBy(group_key).applyInArrow(process_group, output_schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Source], Built], source: Source
) -> Callable[[], Built]:
    """Return a getter for use in tasks that lazily evaluates ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so its size must be bounded. Workers retain broadcast values across
    tasks, so any state that the cached object accumulates is retained too.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create
