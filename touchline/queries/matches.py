"""Queries that use only the match provider's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import matches, rankings, ratings
from touchline.plans import revisions
from touchline.queries import inputs
from touchline.session import new_scratch_path
from touchline.sources.tables import read_table


def team_match_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match into one row per team, with win, draw and loss flags."""
    return matches.team_match_rows(inputs.matches(spark, data_dir))


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results, goals, expected goals and pressing per team and season."""
    return matches.compute_season_totals(inputs.matches(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare home and away performance per team and season."""
    return matches.compute_home_away_splits(inputs.matches(spark, data_dir))


def season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's running totals and finishing efficiency after every match."""
    return matches.season_to_date(inputs.matches(spark, data_dir))


def finishing_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams by finishing efficiency per league and season."""
    return rankings.finishing_leaders(season_totals(spark, data_dir))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's expected-goals rating, adjusted for opponent strength."""
    return ratings.opponent_adjusted_ratings(inputs.matches(spark, data_dir))


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revisions into the match table and return it with each game's merge outcome."""
    table = revisions.match_table(spark, new_scratch_path(spark, "matches"))
    revisions.load_matches(table, inputs.matches(spark, data_dir))
    revisions.upsert_matches(table, read_table(spark, data_dir, "match_updates"))
    return table.read()
