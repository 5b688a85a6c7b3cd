"""A Parquet table that stores one row per key and supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.functions.expressions import column_list, quoted
from touchline.operators.groups import (
    BROADCAST_THRESHOLD_BYTES,
    get_latest_records,
    compute_task_count,
)
from touchline.session import materialize
from touchline.sources import schemas
from touchline.sources.files import (
    exists,
    list_matching_names,
    get_next_sequence_number,
    create_writer,
)

MAX_CHANGE_SETS = 32
NUM_KEY_RANGES = 16
ROWS_PER_SORT = 500_000
# Hash table overhead per entry, excluding the key itself.
ENTRY_BYTES = 64
# Number of 64-bit words in the Bloom filter, small enough to broadcast as rows.
BLOOM_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a snapshot and later change sets, each in an immutable numbered directory.

    An upsert writes only the changed rows. A directory is committed once its ``_SUCCESS`` marker
    exists, so interrupted writes are ignored and readers always see a complete version. Concurrent
    writers are not supported. Directories older than the latest snapshot are no longer read and
    can be expired.

    Snapshots are sorted by key, so an upsert reads only the row groups that may contain its keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: list[str]

    def read(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current row per key. ``row_filter`` must be row-wise, as it is pushed below the merge."""
        active_dirs = self._live_folders()
        if not active_dirs:
            return schemas.create_empty_table(self.spark, self.schema)
        snapshot_df = row_filter(
            self.spark.read.schema(self.schema).parquet(active_dirs[0])
        )
        if len(active_dirs) == 1:
            return snapshot_df
        changes_df = self.spark.read.schema(self.schema).parquet(*active_dirs[1:])
        latest_df = get_latest_records(
            changes_df.selectExpr("*", "_metadata.file_path AS written"),
            self.key,
            ["written"],
        )
        changed_keys_df, _ = self._keys_of(changes_df)
        return row_filter(latest_df.drop("written")).unionByName(
            snapshot_df.join(changed_keys_df, self.key, "left_anti")
        )

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys. This operation is idempotent."""
        active_dirs = self._live_folders()
        self._write(df, "changes" if active_dirs else "snapshot")
        if len(active_dirs) >= MAX_CHANGE_SETS:
            self.compact()

    def load(
        self,
        df: DataFrame,
        max_rows: int = 0,
        deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the table with ``df``. ``max_rows``, if known, determines the partition count.

        If keys repeat, ``deduplicate`` must return one row per key. Its input is range-partitioned
        by key, so it needs no shuffle.
        """
        num_partitions_arg = (
            [compute_task_count(df, max_rows, ROWS_PER_SORT)]
            if max_rows > ROWS_PER_SORT
            else []
        )
        self._write(
            deduplicate(
                df.repartitionByRange(*num_partitions_arg, *self.key)
            ).sortWithinPartitions(*self.key),
            "snapshot",
        )

    def compact(self) -> None:
        """Merge the change sets into a new snapshot."""
        self.load(self.read())

    def winners(self, df: DataFrame, version_columns: Sequence[str]) -> DataFrame:
        """Return the latest row per key in ``df`` by ``version_columns``, unless the stored row is newer.

        The stored row is included as the ``replaces`` struct, which is null for a new key.
        """
        incoming_df = materialize(get_latest_records(df, self.key, version_columns))
        stored_df = self._look_up(incoming_df).selectExpr(
            *self.key, "struct(*) AS replaces"
        )
        stored_version = ", ".join(
            f"replaces.{quoted(name)}" for name in version_columns
        )
        return incoming_df.join(stored_df, self.key, "left").filter(
            f"replaces IS NULL OR struct({column_list(version_columns)}) >= struct({stored_version})"
        )

    def _look_up(self, df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``df``, pruning almost all others before any shuffle."""
        (keys_df, is_broadcast), range_predicate = self._keys_of(
            df
        ), self._within_ranges_of(df)

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            pruned_df = stored_df.filter(range_predicate)
            return (pruned_df if is_broadcast else self._sieved(pruned_df, df)).join(
                keys_df, self.key, "left_semi"
            )

        return self.read(filter_by_keys)

    def _sieved(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Filter ``stored_df`` with a Bloom filter of the keys in ``incoming_df``. False positives are possible."""
        key_hash = xxhash64(
            *(col(name).try_cast(self.schema[name].dataType) for name in self.key)
        )
        word_index = shiftrightunsigned(key_hash, 32) % BLOOM_FILTER_WORDS
        bit_positions = (
            shiftright(key_hash, offset).bitwiseAND(63).cast("int")
            for offset in (0, 6, 12)
        )
        first_bit, second_bit, third_bit = (
            call_function("shiftleft", expr("1L"), position)
            for position in bit_positions
        )
        bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        bloom_filter_df = incoming_df.groupBy(word_index.alias("sieve_word")).agg(
            bit_or(bitmask).alias("sieve_bits")
        )
        might_contain = (word_index == col("sieve_word")) & (
            bitmask.bitwiseAND(col("sieve_bits")) == bitmask
        )
        return stored_df.join(broadcast(bloom_filter_df), might_contain, "left_semi")

    def _keys_of(self, df: DataFrame) -> tuple[DataFrame, bool]:
        """Return the keys of ``df``, hinted for a hash join with bounded memory, and whether they are broadcast.

        Without the hint, Spark sorts the whole snapshot in a fixed number of tasks once the keys
        exceed the broadcast threshold.
        """
        keys_df = df.select(*self.key)
        size_bytes = (
            keys_df.selectExpr(
                f"sum(octet_length(concat_ws('', {column_list(self.key)})) + {ENTRY_BYTES})"
            ).first()[0]
            or 0
        )
        if size_bytes <= BROADCAST_THRESHOLD_BYTES:
            return broadcast(keys_df), True
        return (
            keys_df.repartition(
                compute_task_count(keys_df, size_bytes, BROADCAST_THRESHOLD_BYTES),
                *self.key,
            ).hint("shuffle_hash"),
            False,
        )

    def _within_ranges_of(self, df: DataFrame) -> Column:
        """Build a pushdown predicate of at most ``NUM_KEY_RANGES`` ranges covering the first key column of ``df``."""
        leading_key = col(self.key[0])
        partitioned_df = (
            df.select(leading_key)
            .repartitionByRange(NUM_KEY_RANGES, leading_key)
            .withColumn("part", spark_partition_id())
        )
        ranges = (
            partitioned_df.groupBy("part")
            .agg(F.min(leading_key), F.max(leading_key))
            .collect()
        )
        return reduce(
            or_, (leading_key.between(low, high) for _, low, high in ranges), lit(False)
        )

    def _write(self, df: DataFrame, commit_type: str) -> None:
        sequence_number = get_next_sequence_number(self.spark, self.path)
        validated_df = schemas.require_columns(df, self.schema, self.path).select(
            self.schema.names
        )
        create_writer(validated_df).parquet(
            f"{self.path}/{sequence_number:010d}-{commit_type}"
        )

    def _live_folders(self) -> list[str]:
        """Return the paths of the latest committed snapshot and later committed change sets, oldest first."""
        active_dirs: list[str] = []
        for name in reversed(
            list_matching_names(self.spark, self.path, "[0-9]*-{snapshot,changes}")
        ):
            if exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                active_dirs.insert(0, f"{self.path}/{name}")
                if name.endswith("-snapshot"):
                    break
        return active_dirs
