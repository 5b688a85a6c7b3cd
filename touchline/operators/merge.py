"""Join each team's season statistics with its match totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import column_list
from touchline.keys import TEAM_KEY
from touchline.operators.groups import join_group_summary
from touchline.operators.matches import SEASON_TOTALS_SCHEMA, compute_season_totals
from touchline.operators.names import to_match_spelling, to_stats_spelling
from touchline.operators.stats import (
    resolve_name_collisions,
    merge_stat_tables,
    get_merged_columns,
    settle_stat_tables,
)
from touchline.operators.versions import deduplicate_teams, with_fingerprint
from touchline.sources import schemas
from touchline.sources.tables import Providers

MERGED_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS,
    **{
        column.name: column.kind
        for columns in get_merged_columns(schemas.STATS_SCHEMAS).values()
        for column in columns
    },
    **{
        field.name: field.dataType
        for field in SEASON_TOTALS_SCHEMA
        if field.name not in TEAM_KEY
    },
)


def join_sources(
    stats: DataFrame, totals: DataFrame, repeats: bool = False
) -> DataFrame:
    """Inner join on the team key, suffixing colliding column names with ``_stats`` and ``_matches``.

    Set ``repeats`` if ``stats`` may be skewed by a very large number of rows for one team.
    """
    left = stats.withColumnsRenamed(
        resolve_name_collisions(stats.columns, totals.columns, "_stats")
    )
    right = totals.withColumnsRenamed(
        resolve_name_collisions(totals.columns, stats.columns, "_matches")
    )
    return (
        join_group_summary(left, right, TEAM_KEY)
        if repeats
        else left.join(right, TEAM_KEY)
    )


def merge_providers(providers: Providers, leagues: DataFrame) -> DataFrame:
    """Merge both providers' data for the supported leagues, using the match provider's team names."""
    stats = merge_stat_tables(providers.stats).join(leagues, "league", "left_semi")
    renamed = to_match_spelling(stats, providers.aliases).selectExpr(
        *TEAM_KEY, f"* EXCEPT ({column_list(TEAM_KEY)})"
    )
    return join_sources(renamed, compute_season_totals(providers.matches), repeats=True)


def deduplicate_merged(merged: DataFrame) -> DataFrame:
    """Deduplicate the merged table to one row per team, flagged as ``conflicting`` if its rows differ."""
    return deduplicate_teams(with_fingerprint(merged)).drop("version")


def merge_and_deduplicate(providers: Providers, leagues: DataFrame) -> DataFrame:
    """Compute ``deduplicate_merged(merge_providers(...))`` without generating the intermediate duplicates."""
    stats = settle_stat_tables(providers.stats).join(leagues, "league", "left_semi")
    teams = deduplicate_teams(to_match_spelling(stats, providers.aliases)).drop(
        "version"
    )
    return join_sources(teams, compute_season_totals(providers.matches))


def merge_and_deduplicate_in_stats_spelling(providers: Providers) -> DataFrame:
    """Like ``merge_and_deduplicate``, but for all leagues and using the statistics provider's team names."""
    totals = deduplicate_merged(
        to_stats_spelling(compute_season_totals(providers.matches), providers.aliases)
    )
    return join_sources(
        settle_stat_tables(providers.stats).drop("version"), totals
    ).selectExpr(
        "* EXCEPT (conflicting_stats, conflicting_matches)",
        "conflicting_stats OR conflicting_matches AS conflicting",
    )
