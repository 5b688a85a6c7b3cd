"""Spark session setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from touchline.sources.files import create_writer

Item = TypeVar("Item")
Result = TypeVar("Result")

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A stage generates more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Skip sidecar checksum files on locally mounted file systems. Parquet has its own checksums,
    # and the extra files triple the write time when there are many cohorts.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    # The streaming queries keep state for every game, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session() -> SparkSession:
    """Return the active session or create one with ``SPARK_CONF``. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("touchline").config(map=SPARK_CONF)
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="touchline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_step(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, for iterative algorithms that self-join their state.

    A checkpoint inherits its plan's size estimate, which every self-join squares until query
    planning stalls. Writing the data and reading it back resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    create_writer(rows).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counting(rows: DataFrame, *agg_exprs: str) -> tuple[DataFrame, tuple]:
    """Return the result of ``materialize_step`` and the SQL ``agg_exprs`` evaluated over all rows."""
    materialized_df = materialize_step(rows)
    return materialized_df, tuple(materialized_df.selectExpr(*agg_exprs).first())


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up shuffle files from earlier iterations.

    Cleanup only runs after a garbage collection, which may not happen for half an hour in an idle session.
    """
    gc.collect()
    spark._jvm.System.gc()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def write_tables(spark: SparkSession, dfs_by_path: Mapping[str, DataFrame]) -> None:
    """Write the DataFrames as Parquet in parallel, each to its own new path."""
    run_in_parallel(
        spark, lambda path: create_writer(dfs_by_path[path]).parquet(path), dfs_by_path
    )
