"""Builders for small test input tables. All teams and statistics are synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.formulas import FEATURES
from touchline.keys import TEAM_KEY
from touchline.sources import schemas
from touchline.sources.tables import Providers

KICKOFF = datetime(2024, 8, 10, 15, tzinfo=UTC)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing dictionary keys become nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def table(spark: SparkSession, name: str, rows: Iterable) -> DataFrame:
    return make_df(spark, schemas.TABLE_SCHEMAS[name], rows)


def make_match_row(
    game_id: int,
    home="A",
    away="B",
    goals=(1, 0),
    xg=(1.5, 0.5),
    ppda=(8.0, 12.0),
    **overrides,
) -> dict:
    """Build a valid match row. Keyword arguments override any column."""
    points = (
        (1, 1) if goals[0] == goals[1] else (3, 0) if goals[0] > goals[1] else (0, 3)
    )
    value_pairs = {
        "team": (home, away),
        "points": points,
        "goals": goals,
        "xg": xg,
        "ppda": ppda,
        "deep_completions": (6, 4),
    }
    side_columns = {
        f"{side}_{name}": pair[i]
        for name, pair in value_pairs.items()
        for i, side in enumerate(("home", "away"))
    }
    timestamps = {"kickoff": KICKOFF, "fetched_at": KICKOFF + timedelta(hours=3)}
    return {
        "game_id": game_id,
        "league": "L",
        "season": 2024,
        **timestamps,
        **side_columns,
        **overrides,
    }


def make_stats_row(
    stat_type: str, team: str | None, league="L", season=2024, **overrides
) -> dict:
    """Build a statistics row with deterministic values seeded by its key."""
    rng = random.Random(f"{stat_type} {league} {season} {team}")

    def generate_value(data_type):
        if isinstance(data_type, StructType):
            return {field.name: generate_value(field.dataType) for field in data_type}
        return {
            schemas.COUNT: rng.randint(5, 95),
            schemas.NUMBER: rng.randint(200, 700) / 10,
        }.get(data_type, "/squad")

    return {
        **generate_value(schemas.STATS_SCHEMAS[stat_type]),
        "league": league,
        "season": season,
        "team": team,
        **overrides,
    }


def make_cohort_rows(
    league: str, season: int, teams: Sequence[str], first_game_id: int
) -> dict[str, list[dict]]:
    """Build both providers' rows for a double round-robin cohort, keyed by table name."""
    rng = random.Random(first_game_id)

    def random_pair(low, high):
        return round(rng.uniform(low, high), 2), round(rng.uniform(low, high), 2)

    games = [
        make_match_row(
            first_game_id + i,
            *matchup,
            (rng.randint(0, 3), rng.randint(0, 2)),
            random_pair(0.2, 3),
            random_pair(5, 18),
            league=league,
            season=season,
        )
        for i, matchup in enumerate(itertools.permutations(teams, 2))
    ]
    stats = {
        f"stats_{stat_type}": [
            make_stats_row(stat_type, team, league, season) for team in teams
        ]
        for stat_type in schemas.STATS_SCHEMAS
    }
    return {"match_stats": games, **stats}


def merge_table_rows(*datasets: Mapping[str, list]) -> dict[str, list]:
    """Concatenate the rows of all datasets for each input table."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in schemas.TABLE_SCHEMAS
    }


def make_providers(spark: SparkSession, rows_by_table: Mapping[str, list]) -> Providers:
    stats = {
        stat_type: table(
            spark, f"stats_{stat_type}", rows_by_table[f"stats_{stat_type}"]
        )
        for stat_type in schemas.STATS_SCHEMAS
    }
    return Providers(
        stats,
        table(spark, "match_stats", rows_by_table["match_stats"]),
        table(spark, "team_aliases", rows_by_table.get("team_aliases", [])),
    )


def make_landing_row(
    file_id: int, stat_type: str, payload: str | None, hour=0, league="L", season=2025
) -> dict:
    fetched_at = KICKOFF + timedelta(hours=hour)
    return dict(
        file_id=file_id,
        league=league,
        season=season,
        stat_type=stat_type,
        fetched_at=fetched_at,
        payload=payload,
    )


def make_blobs(
    n_rows: int, centres: int = 4, spread: float = 1.0, seed: int = 0
) -> np.ndarray:
    """Generate Gaussian clusters of feature vectors. Row i belongs to cluster i modulo ``centres``."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(centres, len(FEATURES)))
    return centroids[np.arange(n_rows) % centres] + rng.normal(
        scale=spread, size=(n_rows, len(FEATURES))
    )


def make_feature_table(
    vectors_by_league: Mapping[str, np.ndarray], season: int = 2024
) -> pd.DataFrame:
    """Build a sorted feature table with one cohort per matrix. Team names sort in row order."""
    cohorts = [
        pd.DataFrame(vectors, columns=FEATURES).assign(
            league=league, team=[f"T{i:05d}" for i in range(len(vectors))]
        )
        for league, vectors in sorted(vectors_by_league.items())
    ]
    return pd.concat(cohorts, ignore_index=True).assign(season=np.int32(season))[
        [*TEAM_KEY, *FEATURES]
    ]


def make_shuffled_df(
    spark: SparkSession, pdf: pd.DataFrame, seed: int = 0
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pandas(
            pdf.sample(frac=1, random_state=seed), preserve_index=False
        )
    )


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(TEAM_KEY, ignore_index=True)
