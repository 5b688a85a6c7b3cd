"""Helpers for passing input columns through an operator without column name collisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

_INPUT_COLUMNS = ("doc_id", "text")


def to_internal_columns(docs: DataFrame) -> DataFrame:
    """Rename every column except ``doc_id`` and ``text`` to a positional internal name."""
    return docs.toDF(*_get_internal_names(docs))


def restore_original_columns(internal_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore exactly the columns of ``docs`` on a DataFrame derived from ``to_internal_columns(docs)``."""
    return internal_df.select(*_get_internal_names(docs)).toDF(*docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a hash of id and text that distinguishes rows with the same ``doc_id``."""
    return docs.withColumn(
        "row_key", xxhash64(col("doc_id").cast("long"), coalesce("text", lit("")))
    )


def _get_internal_names(docs: DataFrame) -> list[str]:
    return [
        name.lower() if name.lower() in _INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
