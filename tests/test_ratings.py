from math import nan

import pytest

from tests import brute_force
from tests.builders import make_cohort_rows, make_match_row, table
from tests.compare import assert_same_rows
from tests.plans import capture_plans
from touchline.operators import ratings
from touchline.operators.ratings import opponent_adjusted_ratings


@pytest.mark.parametrize("task_games", [1000, 4], ids=["in one task", "in steps"])
def test_ratings_match_ridge_regression_solution(spark, task_games):
    unbalanced_games = make_cohort_rows("uneven", 2024, list("ABCDEFGH"), 100)[
        "match_stats"
    ][::3] + [make_match_row(1, "X", "Y", league="uneven")]
    equal_xg_games = [
        make_match_row(200 + i, *teams, xg=(1.0, 1.0), league="level")
        for i, teams in enumerate(zip("ABCDE", "BCDEA"))
    ]
    cohorts = [
        unbalanced_games,
        equal_xg_games,
        make_cohort_rows("full", 2024, list("ABCD"), 300)["match_stats"],
        [make_match_row(2)],
    ]
    ignored_games = [
        make_match_row(2),
        make_match_row(3, "A", "A"),
        make_match_row(4, "A", None),
        make_match_row(5, xg=(nan, 1.0)),
        make_match_row(6, xg=(1.0, None)),
    ]

    matches = table(
        spark,
        "match_stats",
        [game for games in cohorts for game in games] + ignored_games,
    )
    assert_same_rows(
        opponent_adjusted_ratings(matches, task_games),
        [row for games in cohorts for row in brute_force.ratings(games)],
    )


def test_iteration_broadcasts_only_cohort_sums(spark, monkeypatch):
    monkeypatch.setattr(ratings, "OPPONENTS_PER_ROW", 2)
    plans = capture_plans(monkeypatch, ratings, "materialize_step")
    games = make_cohort_rows("L", 2024, list("ABCDE"), 100)["match_stats"]
    assert_same_rows(
        opponent_adjusted_ratings(table(spark, "match_stats", games), 4),
        brute_force.ratings(games),
    )
    assert plans[-1].count("BroadcastExchange") == 1
