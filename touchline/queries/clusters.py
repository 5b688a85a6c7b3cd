"""Queries that cluster the teams within each league and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.keys import COHORT_KEY
from touchline.operators import kmeans, profiles, sweep, trends
from touchline.operators.points import MAX_PAIRWISE_TASK_ROWS, PointBlocks, group_points
from touchline.operators.ward import fit_ward_clusters
from touchline.plans.profiling import CohortProfiler
from touchline.queries import inputs
from touchline.session import materialize


def _load_cohort_points(spark: SparkSession, data_dir: str) -> PointBlocks:
    return group_points(inputs.scores(spark, data_dir))


def kmeans_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to one of four playing style clusters fitted per league and season."""
    return kmeans.fit_kmeans(_load_cohort_points(spark, data_dir)).members


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean scores of the four playing style clusters in each league and season."""
    return kmeans.fit_kmeans(_load_cohort_points(spark, data_dir)).centres


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the teams in each of the four clusters, largest first."""
    return profiles.compute_group_sizes(kmeans_teams(spark, data_dir), "cluster")


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the size and teams of each of the four clusters, largest first."""
    return profiles.collect_group_members(kmeans_teams(spark, data_dir), "cluster")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether teams that share a cluster in one season still do in the next."""
    return trends.cluster_stability(materialize(kmeans_teams(spark, data_dir)))


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia, silhouette score and assignments for 4 to 15 clusters per league and season."""
    return sweep.k_sweep(
        _load_cohort_points(spark, data_dir), with_assignment=True
    ).drop("centres")


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest k per league and season with a silhouette score within tolerance of the best."""
    return sweep.select_k(sweep.k_sweep(_load_cohort_points(spark, data_dir)))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the strong and weak features of each cluster from the profile stage."""
    return CohortProfiler(inputs.scores(spark, data_dir)).cluster_profiles()


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile stage's clusters with their teams, ranked by strong and weak features."""
    profiler = CohortProfiler(inputs.scores(spark, data_dir))
    members = profiles.collect_group_members(profiler.clusters, "cluster").drop(
        "place", "teams"
    )
    return members.join(
        profiler.cluster_summary().drop("teams"), [*COHORT_KEY, "cluster"]
    )


def hierarchical_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's cluster when the Ward dendrogram is cut at four, three and two clusters."""
    return fit_ward_clusters(
        group_points(inputs.scores(spark, data_dir), task_rows=MAX_PAIRWISE_TASK_ROWS)
    )
