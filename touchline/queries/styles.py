"""Queries on analyst-assigned style tags and on style clusters fitted across all leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators import (
    kmeans,
    leagues,
    profiles,
    silhouette,
    styles,
    sweep,
    trends,
)
from touchline.operators.groups import aggregate, join_group_summary
from touchline.operators.points import MAX_PAIRWISE_TASK_ROWS, group_points
from touchline.queries import inputs
from touchline.session import materialize, new_scratch_path
from touchline.sources.files import create_writer


def style_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature means per style tag, scored relative to the other styles in the cohort."""
    return profiles.compute_group_profiles(
        inputs.load_tagged_scores(spark, data_dir), "style_tag"
    ).drop("teams")


def style_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tagged styles in each league and season by their strengths and weaknesses."""
    return profiles.summarize_groups(
        inputs.load_tagged_scores(spark, data_dir), "style_tag"
    )


def style_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inertia of the tagged styles per league and season to measure their compactness."""
    return profiles.compute_group_inertia(
        inputs.load_tagged_scores(spark, data_dir), "style_tag"
    )


def style_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's silhouette score for its tag, along with the mean per league and season."""
    tagged_df = materialize(inputs.load_tagged_scores(spark, data_dir))
    points = group_points(
        tagged_df, carry=["style_tag"], task_rows=MAX_PAIRWISE_TASK_ROWS
    )
    silhouettes_df = materialize(silhouette.member_silhouettes(points, "style_tag"))
    return join_group_summary(
        silhouettes_df,
        aggregate(silhouettes_df, COHORT_KEY, "avg(silhouette) AS cohort_silhouette"),
        COHORT_KEY,
    )


def pooled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate silhouette score per style tag across all leagues and seasons."""
    points = group_points(
        inputs.load_tagged_scores(spark, data_dir), by=[], carry=["style_tag"]
    )
    return silhouette.label_silhouettes(points, "style_tag")


def pooled_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to one of four style clusters fitted across all leagues and seasons."""
    return kmeans.fit_kmeans(
        group_points(inputs.scores(spark, data_dir), by=[])
    ).members


def pooled_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroids of the four pooled style clusters."""
    return kmeans.fit_kmeans(
        group_points(inputs.scores(spark, data_dir), by=[])
    ).centres


def pooled_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pooled k-means models for k from 4 to 15 and flag the best k as chosen."""
    sweep_df = sweep.k_sweep(
        group_points(inputs.scores(spark, data_dir), by=[]), as_model=True
    )
    return sweep.mark_chosen(sweep_df, by=[]).select(
        "k", "inertia", "silhouette", "chosen", "centres"
    )


def assign_new_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every team to a style cluster using a saved model trained without the latest season."""
    scores_df = inputs.scores(spark, data_dir)
    teams_df = scores_df.withColumn("trained", ~styles.is_latest_season(scores_df))
    model_path = new_scratch_path(spark, "style-model")
    create_writer(
        kmeans.fit_kmeans(
            group_points(teams_df.filter("trained"), by=[]), as_model=True
        ).centres
    ).parquet(model_path)
    return styles.assign_to_centres(teams_df, spark.read.parquet(model_path)).select(
        *TEAM_KEY, "trained", "cluster", "distance"
    )


def league_style_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of teams in each pooled style cluster per league and season."""
    return leagues.compute_league_style_mix(materialize(pooled_kmeans(spark, data_dir)))


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teams that move between pooled style clusters from one season to the next."""
    return trends.cluster_transitions(
        materialize(pooled_kmeans(spark, data_dir)), kmeans.DEFAULT_NUM_CLUSTERS
    )


def kmeans_from_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit named clusters seeded from the analysts' tags, assigning untagged teams as well."""
    return styles.fit_kmeans_from_tags(
        materialize(inputs.load_tagged_scores(spark, data_dir, "left"))
    )


def predict_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a style tag for every team in the latest season, training on earlier seasons' tags."""
    teams_df = materialize(inputs.load_tagged_scores(spark, data_dir, "left"))
    is_latest_season = styles.is_latest_season(teams_df)
    return styles.predict_styles(
        teams_df.filter(~is_latest_season), teams_df.filter(is_latest_season)
    ).select(*TEAM_KEY, "style_tag", "predicted_style")
