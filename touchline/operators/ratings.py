"""Expected-goal ratings adjusted for opponent strength.

The ratings minimise the squared errors of the xG margins plus the squared ratings (ridge
regression). Setting the derivative to zero gives one equation per team:

    (games + 1) * rating - sum of the opponents' ratings = summed xG margin

The system is solved with the conjugate gradient method: in a single task for a small cohort, and
with one join of the pairings per iteration for a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from touchline.functions.expressions import is_finite
from touchline.functions.udfs import call_kernel
from touchline.kernels.ratings import solve
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import (
    GroupSizes,
    aggregate,
    join_group_summary,
    broadcast_if_small,
    split_by_group_size,
    union_by_name,
)
from touchline.operators.points import pack_blocks, unpack_blocks
from touchline.session import materialize_step, release_shuffles

MAX_TASK_GAMES = 250_000
# A cohort has converged when its residuals are at most this fraction of the largest summed margin.
# The error in each rating is then bounded by the largest residual.
CONVERGENCE_TOLERANCE = 1e-12
MAX_ITERATIONS = 10_000
# Longer adjacency lists are split across multiple rows.
OPPONENTS_PER_ROW = 4096
SHUFFLE_CLEANUP_INTERVAL = 8


def opponent_adjusted_ratings(
    matches: DataFrame, max_task_games: int = MAX_TASK_GAMES
) -> DataFrame:
    """Compute each team's ``games`` and ``rating`` from games between distinct teams with finite xG for both."""
    games = matches.filter(
        f"home_team != away_team AND {is_finite('home_xg')} AND {is_finite('away_xg')}"
    ).selectExpr(
        *COHORT_KEY, "game_id", "home_team", "away_team", "home_xg - away_xg AS margin"
    )
    small_cohorts, large_cohorts, sizes = split_by_group_size(
        games, COHORT_KEY, max_task_games
    )
    solver_inputs = (
        (_solve_per_cohort, small_cohorts),
        (_solve_distributed, large_cohorts),
    )
    return union_by_name(
        solver(df, sizes) for solver, df in solver_inputs if df is not None
    )


def _solve_per_cohort(games: DataFrame, sizes: GroupSizes) -> DataFrame:
    return_type = "team array<string>, games array<bigint>, rating array<double>"
    solution = call_kernel(
        solve,
        return_type,
        "game_id",
        "home_team",
        "away_team",
        "margin",
        precision=CONVERGENCE_TOLERANCE,
    )
    cohorts = pack_blocks(
        games.withColumn("block", lit(0)), COHORT_KEY, sizes.tasks
    ).withColumn("solved", solution)
    return unpack_blocks(
        cohorts.select(*COHORT_KEY, "solved.*"),
        "team",
        "games",
        "rating",
        keep=COHORT_KEY,
    )


def _aggregate_pairings(games: DataFrame) -> DataFrame:
    """Count the games and sum the xG margin for each (team, opponent) pair."""
    both_sides_expr = """inline(array(
        struct(home_team AS team, away_team AS opponent, margin),
        struct(away_team AS team, home_team AS opponent, -margin AS margin)
    ))"""
    team_games = games.distinct().selectExpr(*COHORT_KEY, both_sides_expr)
    return aggregate(
        team_games,
        [*TEAM_KEY, "opponent"],
        "count(*) AS games",
        "sum(margin) AS margin",
    )


def _build_adjacency_lists(pairings: DataFrame, teams: DataFrame) -> DataFrame:
    """Collect opponent IDs and game counts into ``met`` per team ``id``. ID lists are far cheaper to shuffle than names."""
    team_ids = teams.selectExpr(
        *TEAM_KEY, "id", f"ceil(games / {OPPONENTS_PER_ROW}) AS parts"
    )
    opponent_ids = teams.selectExpr(*COHORT_KEY, "team AS opponent", "id AS other")
    edges = join_group_summary(
        join_group_summary(
            pairings, opponent_ids.hint("merge"), [*COHORT_KEY, "opponent"]
        ),
        team_ids.hint("merge"),
        TEAM_KEY,
    )
    salted_edges = edges.withColumn("part", pmod(xxhash64("other"), "parts"))
    return aggregate(
        salted_edges, ["id", "part"], "collect_list(struct(other AS id, games)) AS met"
    ).drop("part")


def _solve_distributed(games: DataFrame, sizes: GroupSizes) -> DataFrame:
    """Solve for the ratings with the conjugate gradient variant of Chronopoulos and Gear (1989).

    This variant needs only one reduction per iteration. The merge join hints prevent Spark from
    broadcasting a table of all teams in every iteration.
    """
    pairings = materialize_step(_aggregate_pairings(games))
    totals = aggregate(
        pairings, TEAM_KEY, "sum(games) AS games", "sum(margin) AS margin"
    )
    indexed_teams = materialize_step(
        totals.withColumn("id", monotonically_increasing_id())
    )
    adjacency_lists = materialize_step(_build_adjacency_lists(pairings, indexed_teams))
    state = indexed_teams.selectExpr(
        "*",
        "margin AS residual",
        *(
            f"0D AS {name}"
            for name in ("rating", "direction", "effect", "energy", "stride")
        ),
    )
    for iteration in range(1, MAX_ITERATIONS + 1):
        if iteration % SHUFFLE_CLEANUP_INTERVAL == 0:
            release_shuffles(games.sparkSession)
        preconditioned_residuals = state.selectExpr(
            "id", "residual / (games + 1) AS nudge"
        )
        contributions = adjacency_lists.join(
            preconditioned_residuals.hint("merge"), "id"
        ).selectExpr("nudge", "inline(met)")
        with_opponent_sums = state.join(
            aggregate(contributions, ["id"], "sum(games * nudge) AS drag").hint(
                "merge"
            ),
            "id",
        )
        teams = with_opponent_sums.selectExpr(
            "*", "residual / (games + 1) AS nudge", "residual - drag AS response"
        )
        cohort_stats = aggregate(
            teams,
            COHORT_KEY,
            "sum(residual * nudge) AS new_energy",
            "sum(response * nudge) AS curvature",
            f"nanvl(max(abs(residual)), 0) <= {CONVERGENCE_TOLERANCE} * max(abs(margin)) AS is_solved",
        )
        state = materialize_step(
            join_group_summary(
                teams, broadcast_if_small(cohort_stats, sizes.large_groups), COHORT_KEY
            )
            .selectExpr("*", "coalesce(try_divide(new_energy, energy), 0) AS carry")
            .selectExpr(
                "*", "coalesce(try_divide(carry * new_energy, stride), 0) AS overlap"
            )
            .selectExpr(
                "*",
                "if(is_solved, 0, new_energy / (curvature - overlap)) AS new_stride",
            )
            .selectExpr(
                *TEAM_KEY,
                "id",
                "games",
                "margin",
                "residual - new_stride * (response + carry * effect) AS residual",
                "rating + new_stride * (nudge + carry * direction) AS rating",
                "nudge + carry * direction AS direction",
                "response + carry * effect AS effect",
                "new_energy AS energy",
                "new_stride AS stride",
                "is_solved AS solved",
            )
        )
        if state.filter("NOT solved").isEmpty():
            return state.select(*TEAM_KEY, "games", "rating")
    raise ArithmeticError(f"The ratings did not settle within {MAX_ITERATIONS} steps")
