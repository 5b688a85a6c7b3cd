"""Helpers for streaming Parquet files from an inbox directory and backfilling streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from touchline.operators.groups import compute_task_count
from touchline.sources.files import create_writer

DEFAULT_NUM_BATCHES = 3
ROWS_PER_STATE_PARTITION = 2_000_000


def read_file_stream(
    spark: SparkSession,
    inbox_path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox_path`` as a stream with the given schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox_path)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Start a query, or resume it from its checkpoint, and stop once all available input is processed."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_path
    ).awaitTermination()


def backfill_stream(
    history: DataFrame,
    base_path: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Backfill a streaming job by replaying ``history`` in ``deliveries`` batches ordered by ``fetched_at``.

    The query stops after each batch and resumes from its checkpoint for the next. The number of
    state partitions is fixed on the first run, so it is derived from the total row count.
    """
    spark = history.sparkSession
    inbox_path = f"{base_path}/inbox"
    percentiles = ", ".join(
        f"{batch_number / deliveries}D" for batch_number in range(1, deliveries + 1)
    )
    upper_bounds_expr = (
        f"percentile_approx(unix_micros(fetched_at), array({percentiles}), 100)"
    )
    row_count, upper_bounds = history.selectExpr("count(*)", upper_bounds_expr).first()
    batch_index_expr = " + ".join(
        [
            "0",
            *(
                f"int(unix_micros(fetched_at) > {bound})"
                for bound in (upper_bounds or [])[:-1]
            ),
        ]
    )

    session = _clone_session_with_partitions(
        spark, compute_task_count(history, row_count, ROWS_PER_STATE_PARTITION)
    )
    for batch_index in range(deliveries):
        create_writer(history.filter(f"{batch_index_expr} = {batch_index}")).mode(
            "append"
        ).parquet(inbox_path)
        run_available_now(
            build_writer(read_file_stream(session, inbox_path, history.schema)),
            f"{base_path}/checkpoint",
        )


def _clone_session_with_partitions(
    spark: SparkSession, num_partitions: int
) -> SparkSession:
    """Clone the session with a different shuffle partition count, so other jobs are unaffected."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session
