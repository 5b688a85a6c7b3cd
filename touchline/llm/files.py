"""Helpers for reading tokenizer files and accessing binary files from tasks."""

import os
import re

from pyarrow import fs
from pyspark.sql import SparkSession

MAX_TOKENIZER_BYTES = 64 * 2**20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory}/{filename}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from any filesystem Spark supports. The file must be small enough to broadcast."""
    row = (
        spark.read.load(path, "binaryFile")
        .filter(f"length <= {MAX_TOKENIZER_BYTES}")
        .select("content")
        .first()
    )
    if row is None:
        raise ValueError(f"{path} is empty or larger than {MAX_TOKENIZER_BYTES} bytes")
    return bytes(row.content)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and authority Spark would use, so tasks can pass it to ``resolve_filesystem``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI produced by ``qualify_path``."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri):
        return fs.LocalFileSystem(), local_match.group(1)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
