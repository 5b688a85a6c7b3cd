"""Check queries with no SQL equivalent against brute-force references and each other on edge-case data."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from touchline.functions.formulas import FEATURES
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.profiles import CHART_AXES
from touchline.queries.catalogue import get_all_queries


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    """Return a function that runs a named query and caches its result, sorted by key."""

    @cache
    def run_query(name: str) -> pd.DataFrame:
        pdf = get_all_queries()[name](spark, odd_dir).toArrow().to_pandas()
        return pdf.sort_values(
            [column for column in (*TEAM_KEY, "k", "cluster") if column in pdf],
            ignore_index=True,
        )

    return run_query


def check_clusters(vectors: np.ndarray, members: pd.DataFrame) -> tuple[float, float]:
    """Validate a four-cluster fit and return its inertia and the brute-force reference inertia."""
    labels = members.cluster.to_numpy()
    brute_force.assert_valid_clustering(vectors, labels, 4)
    centroid_distances = brute_force.distances(
        vectors, brute_force.means(vectors, labels)
    )
    np.testing.assert_allclose(
        members.distance, centroid_distances[np.arange(len(labels)), labels], atol=1e-9
    )
    return (members.distance**2).sum(), brute_force.best_inertia(vectors, 4, 20)


def test_cluster_stability_matches_adjusted_rand_index(result):
    members = result("kmeans_teams")
    expected = []
    for cohort, common_teams in members.merge(
        members.assign(season=members.season + 1), on=TEAM_KEY
    ).groupby(COHORT_KEY):
        pairs = np.triu_indices(len(common_teams), 1)
        current, previous = (
            np.equal.outer(*[common_teams[column].to_numpy()] * 2)[pairs]
            for column in ("cluster_x", "cluster_y")
        )
        if len(common_teams) >= 2:
            expected_index = current.sum() * previous.mean()
            denominator = (current.sum() + previous.sum()) / 2 - expected_index
            expected.append(
                (
                    *cohort,
                    len(common_teams),
                    (
                        ((current & previous).sum() - expected_index) / denominator
                        if denominator
                        else 1
                    ),
                )
            )
    assert_same_rows(result("cluster_stability"), expected)


def test_league_clusters(result, odd_dir):
    leagues = run_sql("cross_league_scores", odd_dir).to_pandas().groupby(COHORT_KEY)
    inertia, reference_inertia = check_clusters(
        leagues[FEATURES].mean().to_numpy(), result("league_clusters")
    )
    assert inertia <= 1.05 * reference_inertia
    assert result("league_clusters").teams.tolist() == leagues.size().tolist()


def test_opponent_adjusted_ratings(result, odd_dir):
    games = (
        run_sql("distinct_games", odd_dir)
        .to_pandas()
        .dropna(subset=["home_team", "away_team"])
    )
    games = games[
        (games.home_team != games.away_team)
        & np.isfinite(games.home_xg + games.away_xg)
    ]
    expected = [
        row
        for _, cohort in games.groupby(COHORT_KEY)
        for row in brute_force.ratings(cohort.to_dict("records"))
    ]
    assert_same_rows(result("opponent_adjusted_ratings"), expected)


def test_alias_suggestions(result, odd_dir):
    team_matches = run_sql("team_match_rows", odd_dir).to_pandas()
    expected = []
    for (league, season), names in (
        run_sql("canonical_names", odd_dir).to_pandas().groupby(COHORT_KEY)
    ):
        game_counts = (
            team_matches[
                (team_matches.league == league) & (team_matches.season == season)
            ]
            .groupby("team")
            .game_id.nunique()
        )
        candidates = game_counts.drop(names.canonical_name, errors="ignore").to_dict()
        for team in names.team[~names.canonical_name.isin(game_counts.index)]:
            expected.append(
                (league, season, team, *brute_force.best_name_match(team, candidates))
            )
    assert_same_rows(result("alias_suggestions"), expected)
