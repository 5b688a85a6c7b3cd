"""Readers for the provider source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_in_parallel
from touchline.sources import schemas

STATS_TABLES = [f"stats_{stat_type}" for stat_type in schemas.STATS_SCHEMAS]


@dataclass(frozen=True)
class Providers:
    """Source tables from both providers and the aliases that map team names between them."""

    stats: Mapping[str, DataFrame]
    matches: DataFrame
    aliases: DataFrame

    def restrict(self, filter_fn: Callable[[DataFrame], DataFrame]) -> Providers:
        """Apply the same filter to the statistics and match tables."""
        stats = {stat_type: filter_fn(df) for stat_type, df in self.stats.items()}
        return replace(self, stats=stats, matches=filter_fn(self.matches))

    def by_table_name(self) -> dict[str, DataFrame]:
        """Return the statistics and match DataFrames keyed by table name."""
        stats = {f"stats_{stat_type}": df for stat_type, df in self.stats.items()}
        return {"match_stats": self.matches, **stats}


def read_table(
    spark: SparkSession, base_path: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``<base_path>/<table_name>.<file_format>`` and validate it against its declared schema.

    Parquet and ORC are self-describing, so extra provider columns pass through. JSON Lines
    files are read with the declared schema and fail on the first malformed record.
    """
    expected_schema = schemas.TABLE_SCHEMAS[table_name]
    reader = spark.read.format(file_format)
    if file_format == "json":
        reader = reader.schema(expected_schema).option("mode", "FAILFAST")
    return schemas.require_columns(
        reader.load(f"{base_path}/{table_name}.{file_format}"),
        expected_schema,
        table_name,
    )


def read_tables(
    spark: SparkSession, base_path: str, *table_names: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Read several tables with ``read_table``, listing files and validating schemas in parallel."""
    return run_in_parallel(
        spark, lambda name: read_table(spark, base_path, name, file_format), table_names
    )


def read_stats(spark: SparkSession, base_path: str) -> dict[str, DataFrame]:
    """Read the five statistics tables, keyed by stat type."""
    return dict(
        zip(schemas.STATS_SCHEMAS, read_tables(spark, base_path, *STATS_TABLES))
    )


def read_providers(
    spark: SparkSession,
    base_path: str,
    file_format: str = "parquet",
    aliases: DataFrame | None = None,
) -> Providers:
    """Read all inputs to the merged table. If given, ``aliases`` overrides the ``team_aliases`` table."""
    table_names = [
        "match_stats",
        *STATS_TABLES,
        *(["team_aliases"] if aliases is None else []),
    ]
    tables = dict(
        zip(
            table_names,
            read_tables(spark, base_path, *table_names, file_format=file_format),
        )
    )
    stats = {
        stat_type: tables[name]
        for stat_type, name in zip(schemas.STATS_SCHEMAS, STATS_TABLES)
    }
    return Providers(stats, tables["match_stats"], tables.get("team_aliases", aliases))


def read_downloads(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the files under ``<base_path>/league=*/season=*/stat_type=*/`` as a ``landed_files`` table.

    Files that are not valid UTF-8 get a null payload, so the parsers reject them.
    """
    return spark.read.load(base_path, "binaryFile").selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "string(league) AS league",
        "int(season) AS season",
        "stat_type",
        "modificationTime AS fetched_at",
        "try_validate_utf8(string(content)) AS payload",
    )
