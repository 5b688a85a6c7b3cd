"""Queries that reconcile team names between the two providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import names, spelling
from touchline.sources.tables import read_table, read_tables


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the statistics provider's team names to the match provider's canonical names."""
    return names.canonical_names(
        *read_tables(spark, data_dir, "stats_standard", "team_aliases")
    )


def provider_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the match provider's team names to the statistics provider's names."""
    return names.get_provider_names(
        *read_tables(spark, data_dir, "match_stats", "team_aliases")
    )


def team_name_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List both providers' team names side by side, flagging those that still need an alias."""
    return names.list_team_names(
        *read_tables(spark, data_dir, "stats_standard", "match_stats", "team_aliases")
    )


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match provider name for each unmatched team in the statistics."""
    return spelling.alias_suggestions(
        *read_tables(spark, data_dir, "stats_standard", "match_stats", "team_aliases")
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each alias transitively to its final name and flag cycles."""
    return names.resolve_alias_chains(read_table(spark, data_dir, "team_aliases"))
