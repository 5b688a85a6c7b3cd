"""Team rankings within each cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import round_for_ranking, z_score
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.features import unpivot_features
from touchline.operators.groups import aggregate, get_top_n_per_group
from touchline.operators.ordered import with_rank

DEFAULT_TOP_N = 3
PREVIEW_ROWS = 20


def preview_teams(teams: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by league, season and team, numbered from 1."""
    first_rows = (
        teams.orderBy(*TEAM_KEY)
        .limit(num_rows)
        .selectExpr("struct(league, season, team, struct(*) AS row) AS entry")
    )
    numbered = first_rows.selectExpr(
        "posexplode(sort_array(collect_list(entry)).row) AS (at, row)"
    )
    return numbered.selectExpr("at + 1 AS row_no", "row.*")


def get_top_teams(scores: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top teams per cohort and feature, breaking ties by team name."""
    group_keys = [*COHORT_KEY, "feature"]
    top_teams = get_top_n_per_group(
        unpivot_features(scores, TEAM_KEY),
        group_keys,
        f"{round_for_ranking('value')} DESC, team",
        top_n,
    )
    return top_teams.selectExpr(*group_keys, "place", "team", "value AS score")


def finishing_leaders(totals: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each cohort's top teams by goals per expected goal, with their z-scores."""
    teams = totals.filter("xg != 0").selectExpr(
        *TEAM_KEY, "try_divide(goals, xg) AS attack_eff"
    )
    cohort_stats = aggregate(
        teams,
        COHORT_KEY,
        "avg(attack_eff) AS mean",
        "stddev_pop(attack_eff) AS deviation",
    )
    leaders = get_top_n_per_group(
        teams, COHORT_KEY, f"{round_for_ranking('attack_eff')} DESC, team", top_n
    )
    return leaders.join(cohort_stats, COHORT_KEY).selectExpr(
        *COHORT_KEY,
        "place",
        "team",
        "attack_eff",
        f"{z_score('attack_eff', 'mean', 'deviation')} AS score",
    )


def compute_over_performance(teams: DataFrame) -> DataFrame:
    """Compare each team's rank by points with its rank by xG difference. Tied teams share a rank.

    ``teams`` must have ``pts``, ``goals``, ``goals_against``, ``xg`` and ``xga``, and is scanned multiple times.
    """
    # Bitwise NOT (~) reverses the sort order of integers without overflowing.
    ranked = with_rank(
        teams, COHORT_KEY, points_rank="~pts", xg_rank=round_for_ranking("xga - xg")
    )
    return ranked.selectExpr(
        *TEAM_KEY,
        "goals - xg AS goals_over_xg",
        "xga - goals_against AS goals_prevented",
        "points_rank",
        "xg_rank",
        "xg_rank - points_rank AS rank_gain",
    )
