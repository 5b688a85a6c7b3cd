"""Shuffle a corpus into shards of equal row counts with a two-pass external shuffle."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from touchline.functions.udfs import register_pickle_by_value
from touchline.llm.rows import to_internal_columns, with_row_key
from touchline.operators.groups import join_group_summary, broadcast_if_small
from touchline.operators.ordered import with_running_totals
from touchline.session import materialize_step
from touchline.sources.files import create_writer

BUCKET_BYTES = 16 * 2**20
MIN_BUCKETS = 256
_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_BLOCK = 10_000


def shuffle_into_shards(
    docs: DataFrame, shards: int, seed: int = 42, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Randomly assign each row a ``shard`` and a ``slot``, a contiguous zero-based index within the shard.

    The first pass partitions the rows by a seeded hash into buckets of about ``bucket_bytes``. The
    second shuffles each bucket in memory with Fisher-Yates. The concatenated buckets form a
    uniform permutation (Rao, 1961; Sanders, 1998), which is split into shards whose row counts
    differ by at most one. The order depends on ids, texts and settings, not on the partitioning.

    Every row gets a unique position, including duplicates, very long rows, and rows with a null id
    or text. With fewer rows than shards, some shards are empty, and empty input returns no rows.
    Existing ``shard`` and ``slot`` columns are replaced, and all others pass through unchanged.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    register_pickle_by_value()
    docs = docs.drop("shard", "slot")
    keyed_df = with_row_key(to_internal_columns(docs))
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_OVERHEAD_BYTES
    key_stats_df = materialize_step(
        keyed_df.groupBy("row_key").agg(
            F.count("*").alias("copies"), F.sum(row_bytes).alias("bytes")
        )
    )
    is_skewed = (col("copies") > 1) & (col("bytes") > bucket_bytes // 16)
    total_rows, total_bytes, num_skewed_keys = key_stats_df.agg(
        F.sum("copies"), F.sum("bytes"), count_if(is_skewed)
    ).first()

    salted_df = keyed_df.withColumn("copy", lit(0).cast("long"))
    key_counts_df = key_stats_df.withColumn("copy", lit(0).cast("long"))
    if num_skewed_keys:
        skewed_keys_df = broadcast_if_small(
            key_stats_df.filter(is_skewed).select("row_key"), num_skewed_keys
        )
        salted_skewed_df = _number_duplicates(
            join_group_summary(keyed_df, skewed_keys_df, ["row_key"], "left_semi")
        )
        salted_df = join_group_summary(
            salted_df, skewed_keys_df, ["row_key"], "left_anti"
        ).unionByName(salted_skewed_df)
        key_counts_df = (
            key_counts_df.filter(~is_skewed)
            .drop("bytes")
            .unionByName(salted_skewed_df.selectExpr("row_key", "1L copies", "copy"))
        )

    num_buckets = max(MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    bucket_id = pmod(xxhash64(lit(seed), "row_key", "copy"), lit(num_buckets))
    bucket_counts_df = key_counts_df.groupBy(bucket_id.alias("bucket")).agg(
        F.sum("copies").alias("copies"), lit(0).alias("corpus")
    )
    offsets_df = with_running_totals(
        bucket_counts_df, ["corpus"], ["bucket"], reached="copies"
    ).selectExpr("bucket", "reached - copies AS offset")

    output_schema = (
        keyed_df.drop("row_key")
        .withColumns({"shard": lit(0), "slot": lit(0).cast("long")})
        .schema.toNullable()
    )
    assign_shards = partial(
        _assign_bucket_to_shards, seed=seed, shards=shards, total_rows=total_rows
    )
    cogrouped = (
        salted_df.withColumn("bucket", bucket_id)
        .groupBy("bucket")
        .cogroup(offsets_df.groupBy("bucket"))
    )
    return cogrouped.applyInArrow(
        lambda bucket_rows, offset: assign_shards(bucket_rows, offset), output_schema
    ).toDF(*docs.columns, "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 42) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` to a new ``path`` and return the stored table.

    Each shard is a ``shard=<n>`` partition directory of Parquet files, each sorted by slot.
    """
    sharded_df = shuffle_into_shards(docs, shards, seed)
    create_writer(sharded_df.sortWithinPartitions("shard", "slot")).partitionBy(
        "shard"
    ).parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates_permutation(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Salt duplicate rows with distinct ``copy`` values so that they spread across all buckets."""
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    blocks_df = counts_df.selectExpr(
        "*", f"explode(sequence(0L, copies - 1, {_COPIES_PER_BLOCK}L)) AS first"
    )
    repartitioned_df = blocks_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "row_key", "first"
    )
    copy_number_expr = f"explode(sequence(first, least(first + {_COPIES_PER_BLOCK}, copies) - 1)) AS number"
    hashed_df = repartitioned_df.withColumn(
        "variant", xxhash64(to_json(struct(*rows.columns)))
    )
    return hashed_df.selectExpr("*", copy_number_expr).select(
        *rows.columns, xxhash64("variant", "number").alias("copy")
    )


def _assign_bucket_to_shards(
    rows: pa.Table, offset: pa.Table, seed: int, shards: int, total_rows: int
) -> pa.Table:
    # Input order is not guaranteed. Sort first so that shard assignment is deterministic across task retries.
    sorted_indices = pc.sort_indices(
        rows, [("row_key", "ascending"), ("copy", "ascending")]
    ).to_numpy()
    rng = np.random.default_rng([seed % 2**64, offset["bucket"][0].as_py()])
    shuffled_rows = rows.drop_columns(["row_key", "copy", "bucket"]).take(
        sorted_indices[fisher_yates_permutation(len(rows), rng)]
    )
    global_positions = offset["offset"][0].as_py() + np.arange(len(rows))
    shard_starts = np.array([shard * total_rows // shards for shard in range(shards)])
    shard_ids = np.searchsorted(shard_starts, global_positions, side="right") - 1
    sharded_rows = shuffled_rows.append_column("shard", pa.array(shard_ids, pa.int32()))
    return sharded_rows.append_column(
        "slot", pa.array(global_positions - shard_starts[shard_ids])
    )
