"""Running aggregates over a stream of matches.

Matches can arrive months late and must still be counted, while duplicates must not be. The streams
therefore have no watermark and keep every game in state; run them with the RocksDB state store.
Each micro-batch upserts only the rows it changed, so replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DateType

from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.matches import (
    SEASON_TOTALS_SCHEMA,
    compute_season_totals,
    compute_weekly_league_totals,
)
from touchline.operators.names import canonical_names, find_unknown_names
from touchline.sources import schemas
from touchline.sources.keyed_table import KeyedTable

WEEKLY_TOTALS_SCHEMA = schemas.columns(
    league=schemas.TEXT,
    week_start=DateType(),
    games=schemas.COUNT,
    goals=schemas.COUNT,
    xg=schemas.NUMBER,
    late_games=schemas.COUNT,
)
UNKNOWN_NAMES_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS,
    games=schemas.COUNT,
    first_seen=schemas.INSTANT,
    last_seen=schemas.INSTANT,
)


def season_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``keep_season_totals``."""
    return KeyedTable(spark, path, SEASON_TOTALS_SCHEMA, TEAM_KEY)


def keep_season_totals(matches: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a stream writer that maintains season totals per team."""
    return _upsert_changes(
        compute_season_totals(_deduplicate_matches(matches.drop("fetched_at"))), table
    )


def weekly_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``keep_weekly_totals``."""
    return KeyedTable(spark, path, WEEKLY_TOTALS_SCHEMA, ["league", "week_start"])


def keep_weekly_totals(matches: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a stream writer that maintains weekly totals of games, goals, xG and late arrivals per league."""
    projected = matches.select(
        "game_id",
        "league",
        "kickoff",
        "fetched_at",
        matches.colRegex("`(home|away)_(goals|xg)`"),
    )
    return _upsert_changes(
        compute_weekly_league_totals(_deduplicate_matches(projected)), table
    )


def open_unknown_names_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sink table for ``build_unknown_names_writer``."""
    return KeyedTable(spark, path, UNKNOWN_NAMES_SCHEMA, TEAM_KEY)


def build_unknown_names_writer(
    matches: DataFrame,
    standard_stats: DataFrame,
    aliases: DataFrame,
    leagues: DataFrame,
    table: KeyedTable,
) -> DataStreamWriter:
    """Build a stream writer that records unmatched teams the merge would drop. Only their games are kept in state."""
    known_teams = canonical_names(standard_stats, aliases).selectExpr(
        *COHORT_KEY, "canonical_name AS team"
    )
    projected = matches.select(
        "game_id", *COHORT_KEY, "home_team", "away_team", "fetched_at"
    )
    return _upsert_changes(
        find_unknown_names(_drop_nearby_duplicates(projected), known_teams, leagues),
        table,
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    return _drop_nearby_duplicates(matches).dropDuplicates(["game_id"])


def _drop_nearby_duplicates(matches: DataFrame) -> DataFrame:
    """Deduplicate by ``game_id`` within each Arrow record batch.

    Streaming deduplication has no map-side step before its shuffle, so a burst of duplicates would
    otherwise all be sent to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["game_id"], return_index=True)[1])

    return matches.mapInArrow(deduplicate_batches, matches.schema)


def _upsert_changes(totals: DataFrame, table: KeyedTable) -> DataStreamWriter:
    return totals.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.put(batch_df)
    )
