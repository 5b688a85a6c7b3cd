"""League-level summary statistics and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import string_array, round_for_ranking
from touchline.functions.formulas import FEATURES
from touchline.keys import COHORT_KEY
from touchline.operators.features import unpivot_features, standardize
from touchline.operators.groups import (
    aggregate,
    broadcast_if_small,
    split_by_group_size,
    union_by_name,
    with_previous_season,
)
from touchline.operators.ordered import with_running_totals
from touchline.operators.points import MAX_TASK_ROWS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def cross_league_scores(features: DataFrame) -> DataFrame:
    """Compute z-scores over all teams in a season, so that they are comparable across leagues."""
    return standardize(features, by=["season"])


def compute_league_vectors(cross_league_scores: DataFrame) -> DataFrame:
    """Compute each cohort's team count and the mean of every feature."""
    return aggregate(
        cross_league_scores,
        COHORT_KEY,
        "count(*) AS teams",
        *(f"avg({name}) AS {name}" for name in FEATURES),
    )


def rank_leagues(cross_league_scores: DataFrame) -> DataFrame:
    """Rank each season's leagues by mean team score, and add the score change from the previous season."""
    mean_expr = f"avg({' + '.join(FEATURES)}) / {len(FEATURES)} AS avg_score"
    league_scores = aggregate(
        cross_league_scores, COHORT_KEY, "count(*) AS teams", mean_expr
    )
    scores_with_sort_key = league_scores.selectExpr(
        "*", f"{round_for_ranking('-avg_score')} AS behind"
    )
    ranked = with_running_totals(
        scores_with_sort_key, ["season"], ["behind", "league"], place="1"
    )
    return with_previous_season(ranked, ["league"], "avg_score", "left").selectExpr(
        *COHORT_KEY,
        "teams",
        "avg_score",
        "int(place) AS place",
        "avg_score - previous_avg_score AS score_change",
    )


def compute_league_profiles(
    features: DataFrame, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Compute the mean, standard deviation, exact median, minimum and maximum of every feature per cohort."""
    small_cohorts, large_cohorts, _ = split_by_group_size(
        features, COHORT_KEY, max_task_rows
    )
    profiles = []
    if small_cohorts is not None:
        profiles.append(
            _summarize_features(
                unpivot_features(small_cohorts, COHORT_KEY), "median(value)"
            )
        )
    if large_cohorts is not None:
        feature_values = unpivot_features(
            large_cohorts, [*COHORT_KEY, "team", "group_rows"]
        )
        ranked = with_running_totals(
            feature_values, [*COHORT_KEY, "feature"], ["value", "team"], position="1"
        )
        profiles.append(
            _summarize_features(
                ranked,
                "avg(value) FILTER (WHERE 2 * position - group_rows BETWEEN 0 AND 2)",
            )
        )
    return union_by_name(profiles)


def _summarize_features(feature_values: DataFrame, median_expr: str) -> DataFrame:
    return aggregate(
        feature_values,
        [*COHORT_KEY, "feature"],
        "count(*) AS teams",
        "avg(value) AS mean_value",
        "stddev_pop(value) AS deviation",
        f"{median_expr} AS median_value",
        "min(value) AS lowest",
        "max(value) AS highest",
    )


def compute_competitive_balance(teams: DataFrame) -> DataFrame:
    """Measure inequality in win rate, xG balance and points within each cohort.

    The Gini coefficient is computed from ranks: in the sum of pairwise differences, a team's points
    are added once for each team below it and subtracted once for each team above it.
    """
    dispersion = aggregate(
        teams,
        COHORT_KEY,
        "count(*) AS teams",
        "stddev_pop(wins_perc) AS win_rate_deviation",
        "stddev_pop(xg_balance) AS xg_balance_deviation",
    )
    cumulative_counts = with_running_totals(
        aggregate(teams, [*COHORT_KEY, "pts"], "count(*) AS tied"),
        COHORT_KEY,
        ["pts"],
        reached="tied",
    )
    point_totals = aggregate(
        cumulative_counts,
        COHORT_KEY,
        "sum(double(pts) * tied) AS total",
        "sum(double(pts) * tied * (2 * reached - tied)) AS by_rank",
    )
    gini_expr = "if(total > 0, (by_rank - teams * total) / (teams * total), NULL) AS points_gini"
    return dispersion.join(point_totals, COHORT_KEY).selectExpr(
        *dispersion.columns, gini_expr
    )


def compute_feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate percentiles of every feature over all teams in a season, using mergeable sketches."""
    probabilities_expr = f"array({', '.join(f'{pct / 100}D' for pct in PERCENTILES)})"
    quantile_exprs = ", ".join(
        f"percentile_approx({name}, {probabilities_expr}, {QUANTILE_ACCURACY})"
        for name in FEATURES
    )
    return (
        aggregate(
            features,
            ["season"],
            "count(*) AS teams",
            f"array({quantile_exprs}) AS quantiles",
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays({string_array(FEATURES)}, quantiles)) AS (feature, cuts)",
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTILES}, cuts)) AS (pct, quantile_value)",
        )
        .select("season", "feature", "pct", "teams", "quantile_value")
    )


def compute_league_style_mix(assignments: DataFrame) -> DataFrame:
    """Compute each cohort's share of teams in every shared cluster, and its lift over the overall share."""
    counts = aggregate(assignments, [*COHORT_KEY, "cluster"], "count(*) AS teams")
    cluster_totals = aggregate(counts, ["cluster"], "sum(teams) AS cluster_teams")
    k, total_teams = cluster_totals.selectExpr(
        "count(*)", "coalesce(sum(cluster_teams), 0)"
    ).first()
    cohort_totals = aggregate(
        counts,
        COHORT_KEY,
        "sum(teams) AS cohort_teams",
        "map_from_entries(collect_list(struct(cluster, teams))) AS seen",
    )
    return (
        cohort_totals.selectExpr("*", f"explode(sequence(0, {k - 1})) AS cluster")
        .selectExpr(
            *COHORT_KEY,
            "cluster",
            "cohort_teams",
            "coalesce(seen[cluster], 0) AS teams",
        )
        .join(broadcast_if_small(cluster_totals, k), "cluster")
        .selectExpr(
            *COHORT_KEY,
            "cluster",
            "cohort_teams",
            "teams",
            "teams / cohort_teams AS share",
            f"teams / cohort_teams * {total_teams} / cluster_teams AS lift",
        )
    )
