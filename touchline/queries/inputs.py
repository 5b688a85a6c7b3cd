"""Loaders for the input tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.features import (
    compute_provider_features,
    build_feature_table,
    standardize,
)
from touchline.operators.styles import with_style_tags
from touchline.session import materialize
from touchline.sources.tables import Providers, read_providers, read_table


def load_sources(spark: SparkSession, data_dir: str) -> tuple[Providers, DataFrame]:
    """Read the provider tables and the table of supported leagues."""
    return read_providers(spark, data_dir), read_table(spark, data_dir, "leagues")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source match rows."""
    return read_table(spark, data_dir, "match_stats")


def load_assessed_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merged team with its statistics, raw features and validation status."""
    return compute_provider_features(*load_sources(spark, data_dir))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize the unscaled feature table."""
    return materialize(build_feature_table(load_assessed_teams(spark, data_dir)))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features as z-scores within each cohort."""
    return standardize(features(spark, data_dir))


def load_tagged_scores(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join the scores with the analysts' ``style_tag``. Pass ``how='left'`` to keep untagged teams."""
    return with_style_tags(
        scores(spark, data_dir), read_table(spark, data_dir, "style_tags"), how
    )
