"""Hand-computed test cases for the pipeline from match rows to scaled features."""

from math import nan

import pytest

from tests.builders import (
    make_cohort_rows,
    merge_table_rows,
    make_df,
    make_match_row,
    make_providers,
    make_stats_row,
    table,
)
from tests.compare import assert_same_rows
from touchline.functions.formulas import FEATURES
from touchline.operators.features import (
    compute_team_features,
    get_excluded_teams,
    build_feature_table,
    standardize,
)
from touchline.operators.matches import compute_season_totals
from touchline.operators.merge import (
    MERGED_SCHEMA,
    join_sources,
    deduplicate_merged,
    merge_and_deduplicate,
)
from touchline.operators.stats import (
    flatten_headers,
    merge_stat_tables,
    settle_stat_tables,
)

KEY_SCHEMA = "league string, season int, team string"


def make_merged_row(team: str, **overrides) -> dict:
    totals = dict(
        wins=1,
        draws=1,
        losses=0,
        pts=4,
        goals=2,
        goals_against=1,
        xg=2.0,
        xga=1.5,
        deep_allowed=10,
    )
    return {
        "league": "L",
        "season": 2024,
        "team": team,
        **totals,
        "clr_": 30,
        "err_": 4,
        **overrides,
    }


def test_season_totals_include_home_and_away_matches(spark):
    matches = [
        make_match_row(1, "A", "B", (2, 1), (1.5, 0.5), (8.0, 12.0)),
        make_match_row(2, "B", "A", (0, 0), (1.0, 0.5), (10.0, 6.0)),
    ]
    totals = compute_season_totals(table(spark, "match_stats", matches)).filter(
        "team = 'A'"
    )
    assert_same_rows(
        totals, [("L", 2024, "A", 1, 1, 0, 4, 2, 1, 2.0, 1.5, 7.0, 11.0, 10, 10)]
    )


def test_season_totals_ignore_shootout_results_and_missing_values(spark):
    totals = compute_season_totals(
        table(
            spark,
            "match_stats",
            [
                make_match_row(
                    1, "A", None, xg=(nan, 0.5), ppda=(None, 9.0), home_points=2
                )
            ],
        )
    )
    assert_same_rows(
        totals, [("L", 2024, "A", 0, 0, 0, 2, 1, 0, 0.0, 0.5, None, 9.0, 6, 4)]
    )


def test_computes_features_and_excludes_invalid_teams(spark):
    rows = [
        *[make_merged_row("plain")] * 2,
        make_merged_row("flawless", err_=0, goals=0, xg=0.1 + 0.2, xga=0.3),
        make_merged_row("no xg", xg=0.0),
        make_merged_row("torn"),
        make_merged_row("torn", url_="/other"),
    ]
    features_df = compute_team_features(
        deduplicate_merged(make_df(spark, MERGED_SCHEMA, rows))
    )
    assert_same_rows(
        get_excluded_teams(features_df).select("team", "outcome"),
        [("no xg", "dropped"), ("torn", "set_aside")],
    )

    teams = {row.team: row for row in build_feature_table(features_df).collect()}
    expected = {
        "plain": dict(
            wins_perc=0.5,
            attack_eff=1,
            xg_balance=0.5,
            points_eff=8,
            def_eff=1.5,
            goal_leading_error=0.25,
        ),
        "flawless": dict(wins_perc=0.5, def_eff=0.3),
    }
    for team, nonzero_features in expected.items():
        values = (
            dict.fromkeys(FEATURES, 0)
            | nonzero_features
            | {"deep_allowed_per_game": 0.05}
        )
        assert {name: teams[team][name] for name in FEATURES} == pytest.approx(values)


def test_standardize_uses_population_stddev_and_ignores_rounding_error(spark):
    rows = [
        ("L", 2024, "A", 1.0, 0.3),
        ("L", 2024, "B", 2.0, 0.1 + 0.2),
        ("L", 2024, "C", 3.0, 0.3),
        ("L", 2023, "A", 9.0, 9.0),
    ]
    scores = standardize(
        make_df(spark, f"{KEY_SCHEMA}, x double, `y (%)` double", rows),
        columns=["x", "y (%)"],
    )
    expected = [
        (2024, "A", -(1.5**0.5), 0.0),
        (2024, "B", 0.0, 0.0),
        (2024, "C", 1.5**0.5, 0.0),
        (2023, "A", 0.0, 0.0),
    ]
    assert_same_rows(scores.drop("league"), expected)


def test_flatten_headers_joins_nested_names_and_is_idempotent(spark):
    nested_df = make_df(
        spark,
        f"{KEY_SCHEMA}, Poss double, Tackles struct<`Att 3rd`: bigint>, standard struct<sh: bigint>",
        [],
    )
    assert flatten_headers(nested_df).columns[3:] == [
        "Poss_",
        "Tackles_Att 3rd",
        "shots",
    ]
    assert (
        flatten_headers(flatten_headers(nested_df)).columns
        == flatten_headers(nested_df).columns
    )


@pytest.mark.parametrize("merge", [merge_stat_tables, settle_stat_tables])
def test_extra_columns_pass_through_and_name_collisions_are_case_insensitive(
    spark, merge
):
    stats = dict(make_providers(spark, make_cohort_rows("L", 2024, ["A"], 0)).stats)
    stats["passing"] = stats["passing"].selectExpr(
        "*", "7 AS AGE", "struct(double('nan') AS `G+A.pk`) AS per90"
    )
    assert_same_rows(merge(stats).select("AGE__pass", "`per90_G+A.pk`"), [(7, None)])


def test_duplicates_fan_out_in_merged_table_but_not_in_feature_input(spark):
    rows = {
        name: team_rows * 4
        for name, team_rows in make_cohort_rows("L", 2024, ["A", "B"], 0).items()
    }
    rows["stats_defense"].append(make_stats_row("defense", "B", err=1000))
    stats = make_providers(spark, rows).stats
    assert_same_rows(
        merge_stat_tables(stats).groupBy("team").count(), [("A", 4**5), ("B", 4**4 * 5)]
    )
    assert_same_rows(
        settle_stat_tables(stats).select("team", "conflicting"),
        [("A", False), ("B", True)],
    )


def test_team_aliases_conflict_only_if_merged_rows_differ(spark):
    base_row = {"league": "L", "season": 2024}
    rows = merge_table_rows(
        {
            "match_stats": [make_match_row(1, "A", "B")],
            "stats_standard": [
                base_row | {"team": team, "age": age}
                for team, age in [("A", 0.0), ("a", -0.0), ("B", 1.0), ("b", 1.0)]
            ],
            "stats_passing": [
                base_row | {"team": "a"},
                base_row | {"team": "B", "prgp": 5},
                base_row | {"team": "b", "players_used": 5},
            ],
            "team_aliases": [("L", "a", "A"), ("L", "b", "B")],
        }
    )
    deduplicated_df = merge_and_deduplicate(
        make_providers(spark, rows), table(spark, "leagues", [("L",)])
    )
    assert_same_rows(
        deduplicated_df.select("team", "conflicting"), [("A", False), ("B", True)]
    )


def test_columns_shared_by_both_providers_get_source_suffixes(spark):
    joined_df = join_sources(
        make_df(spark, f"{KEY_SCHEMA}, xG double, age double", []),
        make_df(spark, f"{KEY_SCHEMA}, xg double", []),
    )
    assert joined_df.columns[3:] == ["xG_stats", "age", "xg_matches"]
