"""Queries that describe and compare leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.keys import COHORT_KEY
from touchline.operators import leagues
from touchline.operators.features import build_full_table
from touchline.operators.kmeans import fit_kmeans
from touchline.operators.neighbours import nearest_neighbours
from touchline.operators.points import MAX_PAIRWISE_TASK_ROWS, group_points
from touchline.queries import inputs
from touchline.session import materialize

NUM_SIMILAR_LEAGUES = 3


def league_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every unscaled feature per league and season."""
    return leagues.compute_league_profiles(inputs.features(spark, data_dir))


def competitive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly matched the teams are in each league and season."""
    teams_df = build_full_table(inputs.load_assessed_teams(spark, data_dir)).select(
        *COHORT_KEY, "pts", "wins_perc", "xg_balance"
    )
    return leagues.compute_competitive_balance(materialize(teams_df))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate benchmark percentiles for every feature across all teams in a season."""
    return leagues.compute_feature_quantiles(inputs.features(spark, data_dir))


def cross_league_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features to z-scores across all leagues in a season, making teams comparable."""
    return leagues.cross_league_scores(inputs.features(spark, data_dir))


def league_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the leagues in each season by mean team score."""
    return leagues.rank_leagues(cross_league_scores(spark, data_dir))


def _load_league_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        leagues.compute_league_vectors(cross_league_scores(spark, data_dir))
    )


def similar_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each league's three nearest neighbours by playing style within a season."""
    points = group_points(
        _load_league_vectors(spark, data_dir),
        by=["season"],
        key=COHORT_KEY,
        task_rows=MAX_PAIRWISE_TASK_ROWS,
    )
    return nearest_neighbours(points, NUM_SIMILAR_LEAGUES).selectExpr(
        "member.league",
        "grp.season",
        "place",
        "neighbour.league AS neighbour",
        "distance",
    )


def league_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each league-season to one of four k-means clusters by level and playing style."""
    vectors_df = _load_league_vectors(spark, data_dir)
    assignments_df = fit_kmeans(group_points(vectors_df, by=[], key=COHORT_KEY)).members
    return vectors_df.select(*COHORT_KEY, "teams").join(assignments_df, COHORT_KEY)
