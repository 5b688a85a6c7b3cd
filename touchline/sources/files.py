"""Helpers for writing and listing files on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that fails if the path exists and writes a ``_SUCCESS`` marker on completion."""
    return rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


def list_matching_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted names matching a glob pattern, or an empty list if ``directory`` does not exist."""
    fs, path = _resolve_hadoop_path(spark, f"{directory}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or ())


def get_next_sequence_number(spark: SparkSession, directory: str) -> int:
    """Return one more than the highest number among the ``<number>-<suffix>`` entries in ``directory``."""
    return 1 + max(
        (
            int(name.split("-")[0])
            for name in list_matching_names(spark, directory, "[0-9]*-*")
        ),
        default=0,
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def get_mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the absolute path of ``location`` if it is on a locally mounted file system, else ``None``."""
    fs, path = _resolve_hadoop_path(spark, location)
    uri = fs.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def require_path(spark: SparkSession, location: str) -> str:
    """Return ``location``, raising ``FileNotFoundError`` if it does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"There is no table at {location}")
    return location


def export_csv(rows: DataFrame, path: str) -> None:
    """Write spreadsheet-compatible CSV: UTF-8 with a byte-order mark, a header row and untrimmed text."""
    first_column = rows.columns[0]
    bom_df = rows.withColumnRenamed(first_column, "\N{BOM}" + first_column)
    create_writer(bom_df).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``export_csv`` output. Unquoted empty cells become null and quoted ones become empty strings."""
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
