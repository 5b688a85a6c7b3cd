"""Compute summary statistics for teams grouped by fitted cluster or analyst-assigned style tag."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import EPSILON, squared_norm, round_for_ranking
from touchline.functions.formulas import FEATURES
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.features import unpivot_features
from touchline.operators.groups import aggregate, with_row_number

# Maps each team chart to the profile columns for its x and y axes.
CHART_AXES = {
    "pca": ("general_pca1", "general_pca2"),
    "tsne": ("tsne1", "tsne2"),
    "offense_defense": ("offense_pca1", "defense_pca1"),
}


def compute_group_sizes(teams: DataFrame, label: str, *agg_exprs: str) -> DataFrame:
    """Count the teams per label and rank each cohort's groups by descending size, as ``place``."""
    groups = aggregate(teams, [*COHORT_KEY, label], "count(*) AS teams", *agg_exprs)
    ranked = with_row_number(groups, COHORT_KEY, f"teams DESC, {label}")
    return ranked.selectExpr(
        *COHORT_KEY, label, "place", f"* EXCEPT (league, season, {label}, place)"
    )


def collect_group_members(teams: DataFrame, label: str) -> DataFrame:
    """Extend ``compute_group_sizes`` with a sorted array of team names for display. The array size is unbounded."""
    return compute_group_sizes(
        teams, label, "sort_array(collect_list(team)) AS members"
    )


def compute_group_means(scores: DataFrame, label: str) -> DataFrame:
    """Compute each group's team count and feature means."""
    return aggregate(
        scores,
        [*COHORT_KEY, label],
        "count(*) AS teams",
        *(f"avg({name}) AS {name}" for name in FEATURES),
    )


def compute_group_profiles(scores: DataFrame, label: str) -> DataFrame:
    """Compute each group's feature means and their z-scores across the cohort's groups, as ``profile``.

    Groups are weighted equally regardless of size, and z-scores use the sample standard deviation.
    """
    return compute_profiles_from_means(compute_group_means(scores, label), label)


def compute_profiles_from_means(means: DataFrame, label: str) -> DataFrame:
    """Like ``compute_group_profiles``, but take the output of ``compute_group_means``."""
    over_clause = "OVER (PARTITION BY league, season, feature)"
    stddev = f"stddev_samp(value) {over_clause}"
    return unpivot_features(means, [*COHORT_KEY, label, "teams"]).selectExpr(
        "* EXCEPT (value)",
        "value AS mean_score",
        f"if({stddev} > {EPSILON}, (value - avg(value) {over_clause}) / {stddev}, NULL) AS profile",
    )


def summarize_groups(scores: DataFrame, label: str) -> DataFrame:
    """Compute each group's strong and weak feature counts, mean profile, and rank by that mean (``place``)."""
    return summarize_profiles(compute_group_profiles(scores, label), label)


def summarize_profiles(profiles: DataFrame, label: str) -> DataFrame:
    """Like ``summarize_groups``, but take the output of ``compute_group_profiles``."""
    summary = aggregate(
        profiles,
        [*COHORT_KEY, label, "teams"],
        f"int(count_if(profile > {EPSILON})) AS strong_features",
        f"int(count_if(profile < -{EPSILON})) AS weak_features",
        "avg(profile) AS avg_score",
    )
    return with_row_number(
        summary,
        COHORT_KEY,
        f"{round_for_ranking('avg_score')} DESC NULLS LAST, {label}",
    )


def compute_group_inertia(scores: DataFrame, label: str) -> DataFrame:
    """Compute each cohort's within-group and total sums of squares, and the explained variance ratio."""
    groups = aggregate(
        scores,
        [*COHORT_KEY, label],
        "count(*) AS size",
        f"count(*) * ({' + '.join(f'var_pop({name})' for name in FEATURES)}) AS scatter",
        f"array({', '.join(f'sum({name})' for name in FEATURES)}) AS sums",
    )
    squared_totals = " + ".join(f"pow(sum(sums[{i}]), 2)" for i in range(len(FEATURES)))
    between_group_ss = f"greatest(sum({squared_norm('sums')} / size) - ({squared_totals}) / sum(size), 0)"
    scatter_exprs = (
        "sum(scatter) AS inertia",
        f"sum(scatter) + {between_group_ss} AS total_scatter",
    )
    return aggregate(
        groups, COHORT_KEY, "sum(size) AS teams", "count(*) AS styles", *scatter_exprs
    ).selectExpr(
        "*",
        f"if(total_scatter > {EPSILON}, 1 - inertia / total_scatter, NULL) AS explained",
    )


def build_projection_points(profile: DataFrame) -> DataFrame:
    """Unpivot the profile table into one point per team and chart, with its cluster for colouring."""
    charts = ", ".join(
        f"struct('{chart}' AS chart, {x} AS x, {y} AS y)"
        for chart, (x, y) in CHART_AXES.items()
    )
    return profile.selectExpr(*TEAM_KEY, f"inline(array({charts}))", "cluster")
