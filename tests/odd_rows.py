"""Synthetic edge-case and invalid provider rows for tests."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    KICKOFF,
    make_cohort_rows,
    merge_table_rows,
    make_match_row,
    make_stats_row,
)
from touchline.sources import schemas

LEAGUES = [
    "",
    "007",
    "a/b=c%20 ${env:HOME}",
    "Лига d'été\\",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
TEAMS = [
    "",
    " Ajax",
    "Ajax",
    "ajax",
    "Málaga",
    "Málaga",
    '"Old, Mill"\nFC',
    "\U0001d400 United",
    "￮ Town",
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    league_cohorts = [
        make_cohort_rows(league, 2024, TEAMS[: 2 + i], 1000 * i)
        for i, league in enumerate(LEAGUES)
    ]
    season_cohorts = [
        make_cohort_rows("L", season, TEAMS, 1000 * season)
        for season in (2021, 2023, 2024)
    ]
    extra_teams = [
        "Lone",
        "No xG",
        "Twice",
        "Torn",
        "Level",
        "Old name",
        "Older name",
        None,
    ]
    later_fetched_at = KICKOFF + timedelta(days=9)
    sunday_night = datetime(2024, 8, 11, 23, 59, 59, tzinfo=UTC)
    dirty_rows = {
        "match_stats": [
            make_match_row(9001, "Lone", None, season=2019),
            make_match_row(9002, "No xG", "Twice", xg=(nan, inf), ppda=(None, 0.0)),
            *[make_match_row(9003, "Twice", "Torn", home_points=2, away_points=None)]
            * 3,
            make_match_row(
                9004,
                "Level",
                "Level",
                goals=(0, 0),
                xg=(0.1, 0.2),
                kickoff=sunday_night,
            ),
            make_match_row(
                9005,
                "New name",
                "Ajax",
                goals=(-1, 4),
                home_points=3,
                fetched_at=later_fetched_at,
            ),
            make_match_row(9006, None, None, league="Unlisted"),
        ],
        "match_updates": [
            make_match_row(
                9001, "Lone", None, season=2018, fetched_at=later_fetched_at
            ),
            *[make_match_row(9003, "Twice", "Torn", goals=(5, 5))] * 2,
            make_match_row(9005, "Stale", "Ajax"),
            make_match_row(9007, "Ajax", "Level", xg=(nan, 2.0)),
        ],
        "stats_standard": [
            make_stats_row("standard", "Twice"),
            make_stats_row("standard", "Torn", poss=140.0),
        ],
        "stats_shooting": [
            make_stats_row("shooting", "Twice"),
            make_stats_row("shooting", "Orphan", league="Only here"),
        ],
        "stats_passing": [
            make_stats_row("passing", "Hollow", total=total)
            for total in (None, {"cmp": None, "att": None})
        ],
        "stats_possession": [
            make_stats_row("possession", "Hollow", poss=poss)
            for poss in (nan, nan, -inf)
        ],
        "leagues": [{"league": league} for league in [*LEAGUES, "L", "Empty"]],
        "team_aliases": [
            {"league": "L", "alias": alias, "canonical": canonical}
            for alias, canonical in [
                ("Old name", "New name"),
                ("Older name", "New name"),
                *zip("abcxyz", "bcayzz"),
            ]
        ],
        "style_tags": [
            {
                "league": "L",
                "season": season,
                "team": team,
                "style_tag": tags[i % len(tags)],
            }
            for season, tags in (
                (2023, ["direct"]),
                (2024, ["direct", "counter", "pressing", "low_block", "direct"]),
            )
            for i, team in [*enumerate(TEAMS[:7])] * 2
        ],
    }
    extra_team_stats = {
        f"stats_{stat_type}": [
            make_stats_row(stat_type, team, season=2019 if team == "Lone" else 2024)
            for team in extra_teams
        ]
        for stat_type in list(schemas.STATS_SCHEMAS)[:-1]
    }
    return merge_table_rows(
        *league_cohorts, *season_cohorts, dirty_rows, extra_team_stats
    )


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> None:
    for table_name, rows in make_edge_case_rows().items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(rows, source_table.schema)]
            ),
            target_dir / f"{table_name}.parquet",
        )
