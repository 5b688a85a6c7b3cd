"""Data quality checks for provider data, and reports on records excluded by merging and cleaning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from touchline.functions.expressions import (
    finite_or_null,
    is_finite,
    quoted,
    string_array,
    array_of_columns,
)
from touchline.functions.formulas import FEATURES
from touchline.keys import COHORT_KEY, DEFAULT_SEASONS, TEAM_KEY
from touchline.operators.features import compute_provider_features
from touchline.operators.groups import aggregate, union_by_name
from touchline.operators.matches import SIDES, repartition_by_game
from touchline.operators.names import to_match_spelling
from touchline.operators.selection import Selection
from touchline.operators.sweep import K_MIN
from touchline.session import materialize
from touchline.sources import schemas
from touchline.sources.tables import Providers

PERCENT_COLUMNS = ("poss", "tkl_pct")
# 2^14 buckets give a standard error below 1%.
SKETCH_PRECISION_BITS = 14


class UnsupportedLeagueError(ValueError):
    """Raised in strict mode when the data contains an unsupported league."""


class MatchValidationResult(NamedTuple):
    """Deduplicated valid games, quarantined games with their ``reasons``, and one row per rule violation."""

    clean: DataFrame
    quarantined: DataFrame
    problems: DataFrame


def _build_match_rules() -> dict[str, str]:
    def check_either_side(rule: str) -> str:
        return " OR ".join(
            rule.format(own=side, other=opponent)
            for side, opponent in (SIDES, SIDES[::-1])
        )

    expected_points = "CASE WHEN {own}_goals > {other}_goals THEN 3 WHEN {own}_goals = {other}_goals THEN 1 ELSE 0 END"
    has_result = " AND ".join(
        f"{side}_{metric} IS NOT NULL"
        for side in SIDES
        for metric in ("points", "goals")
    )
    return {
        "repeated": "copies > 1",
        "missing_team": check_either_side("coalesce({own}_team, '') = ''"),
        "same_team": "home_team = away_team",
        "missing_measure": " OR ".join(
            f"({is_finite(name)}) IS NOT TRUE" for name in schemas.MATCH_MEASURES
        ),
        "negative_measure": " OR ".join(
            f"{finite_or_null(name)} < 0" for name in schemas.MATCH_MEASURES
        ),
        "odd_points": check_either_side("{own}_points NOT IN (0, 1, 3)"),
        "points_contradict_goals": f"{has_result} AND ({check_either_side('{own}_points != ' + expected_points)})",
    }


def validate_matches(matches: DataFrame) -> MatchValidationResult:
    """Validate each game against the data quality rules. Duplicates are reported but do not trigger quarantine."""
    schemas.require_columns(matches, schemas.MATCHES_SCHEMA, "matches")
    columns = schemas.MATCHES_SCHEMA.names
    rule_exprs = ", ".join(
        f"if({rule}, '{rule_name}', NULL)"
        for rule_name, rule in _build_match_rules().items()
    )
    deduplicated = aggregate(
        repartition_by_game(matches), columns, "count(*) AS copies"
    )
    games = materialize(
        deduplicated.selectExpr("*", f"array_compact(array({rule_exprs})) AS problems")
    )
    validated = games.selectExpr(
        *columns, "array_remove(problems, 'repeated') AS reasons"
    )
    return MatchValidationResult(
        clean=validated.filter("size(reasons) = 0").drop("reasons"),
        quarantined=validated.filter("size(reasons) > 0"),
        problems=games.selectExpr(
            "game_id", "explode(problems) AS problem", *COHORT_KEY, "copies"
        ),
    )


def validate_stats(stats: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate, conflicting, missing, orphaned and out-of-range records per statistics table and cohort."""
    teams = union_by_name(
        _check_team_stats(stat_type, table) for stat_type, table in stats.items()
    )
    per_team = aggregate(
        teams,
        TEAM_KEY,
        "map_from_entries(collect_list(struct(stat_type, checks))) AS tables",
    ).selectExpr(
        *TEAM_KEY,
        "tables",
        "map_contains_key(tables, 'standard') AS in_standard",
        f"explode({string_array(stats)}) AS stat_type",
    )
    return aggregate(
        per_team.selectExpr(
            "*", "team IS NOT NULL AS named", "tables[stat_type] AS here"
        ),
        ["stat_type", *COHORT_KEY],
        "coalesce(sum(here.row_count), 0) AS row_count",
        "coalesce(sum(here.row_count) FILTER (WHERE NOT named), 0) AS null_team_rows",
        "count_if(named AND here.row_count > 1) AS repeated_teams",
        "count_if(named AND here.conflicting) AS conflicting_teams",
        "count_if(named AND in_standard AND here IS NULL) AS absent_teams",
        "count_if(named AND NOT in_standard AND here IS NOT NULL) AS orphan_teams",
        "coalesce(sum(here.impossible_rows), 0) AS impossible_rows",
    )


def _check_team_stats(stat_type: str, df: DataFrame) -> DataFrame:
    schemas.require_columns(df, schemas.STATS_SCHEMAS[stat_type], f"stats_{stat_type}")
    metrics, violations = [], []
    for path, data_type in schemas.leaves(df.drop(*TEAM_KEY).schema):
        metrics.append(".".join(map(quoted, path)))
        if isinstance(data_type, NumericType):
            violations.append(f"{finite_or_null(metrics[-1])} < 0")
        if path[-1] in PERCENT_COLUMNS:
            violations.append(f"{finite_or_null(metrics[-1])} > 100")
    flagged = df.selectExpr(
        *TEAM_KEY,
        f"struct({', '.join(metrics)}) AS figures",
        f"{' OR '.join(violations)} AS impossible",
    )
    checks_expr = """struct(
        count(*) AS row_count, min(figures) != max(figures) AS conflicting, count_if(impossible) AS impossible_rows
    )"""
    return aggregate(
        flagged, TEAM_KEY, f"'{stat_type}' AS stat_type", f"{checks_expr} AS checks"
    )


def find_unsupported_leagues(
    sources: Mapping[str, DataFrame], leagues: DataFrame, strict: bool = False
) -> DataFrame:
    """Find unsupported leagues in each source table. If ``strict``, raise ``UnsupportedLeagueError`` when any exist."""
    combined = union_by_name(
        df.selectExpr(f"'{name}' AS source_table", *COHORT_KEY)
        for name, df in sources.items()
    )
    league_counts = aggregate(
        combined,
        ["source_table", "league"],
        "count(*) AS row_count",
        "min(season) AS first_season",
        "max(season) AS last_season",
    )
    unsupported = league_counts.join(leagues, "league", "left_anti").select(
        league_counts.columns
    )
    if strict and (first := unsupported.orderBy("league", "source_table").first()):
        raise UnsupportedLeagueError(
            f"League {first.league!r} in {first.source_table} is not supported"
        )
    return unsupported


def compute_source_coverage(
    providers: Providers, leagues: DataFrame, requested: DataFrame
) -> DataFrame:
    """Count source rows per requested or ingested cohort, reporting any reason it cannot be merged as ``obstacle``."""
    cohort_rows = union_by_name(
        [
            requested,
            providers.stats["standard"].selectExpr(*COHORT_KEY, "1 AS stat_row"),
            providers.matches.selectExpr(*COHORT_KEY, "1 AS match_row"),
        ]
    )
    reason_expr = """CASE
        WHEN supported IS NULL THEN 'unsupported_league'
        WHEN stat_rows = 0 THEN 'no_stats'
        WHEN match_rows = 0 THEN 'no_matches'
    END"""
    return (
        aggregate(
            cohort_rows,
            COHORT_KEY,
            "count(stat_row) AS stat_rows",
            "count(match_row) AS match_rows",
        )
        .join(leagues.selectExpr("league", "true AS supported"), "league", "left")
        .selectExpr("* EXCEPT (supported)", f"{reason_expr} AS obstacle")
    )


def compute_cohort_status(
    providers: Providers, leagues: DataFrame, seasons: Sequence[int] = DEFAULT_SEASONS
) -> DataFrame:
    """Report each cohort's status and row counts across the three pipeline stages."""
    teams = (
        compute_provider_features(providers, leagues)
        .fillna(0, FEATURES)
        .join(_count_merged_rows(providers), TEAM_KEY)
        .selectExpr(
            *COHORT_KEY,
            "outcome",
            "merged_rows",
            f"if(outcome = 'kept', {array_of_columns(FEATURES)}, NULL) AS vector",
        )
    )
    stage_counts = aggregate(
        teams,
        COHORT_KEY,
        "sum(merged_rows) AS raw_rows",
        "count_if(outcome = 'set_aside') AS set_aside",
        "count_if(outcome = 'kept') AS teams",
        "count(DISTINCT vector) AS vectors",
    )
    status_expr = f"""CASE
        WHEN obstacle IS NOT NULL THEN obstacle
        WHEN teams = 0 THEN 'no_valid_teams'
        WHEN vectors <= {K_MIN} THEN 'too_small_to_cluster'
        ELSE 'ok'
    END"""
    coverage = compute_source_coverage(
        providers, leagues, Selection(seasons=seasons).requested(leagues)
    )
    counts = coverage.join(stage_counts, COHORT_KEY, "left").fillna(0)
    return counts.selectExpr("* EXCEPT (obstacle, vectors)", f"{status_expr} AS status")


def _count_merged_rows(providers: Providers) -> DataFrame:
    """Compute each team's merged row count by multiplying per-table counts, without running the merge."""
    combined = union_by_name(
        df.selectExpr(*TEAM_KEY, f"1 AS {stat_type}")
        for stat_type, df in providers.stats.items()
    )
    cardinality_expr = " * ".join(
        f"greatest(count({stat_type}), {int(stat_type != 'standard')})"
        for stat_type in providers.stats
    )
    teams = aggregate(combined, TEAM_KEY, f"{cardinality_expr} AS merged_rows")
    return aggregate(
        to_match_spelling(teams, providers.aliases),
        TEAM_KEY,
        "sum(merged_rows) AS merged_rows",
    )


def compare_provider_counts(team_features: DataFrame) -> DataFrame:
    """Reconcile each team's match and goal counts between providers, excluding ``set_aside`` teams."""
    status_expr = """CASE
        WHEN match_gap IS NULL THEN 'unknown'
        WHEN match_gap = 0 THEN 'complete'
        WHEN match_gap < 0 THEN 'matches_missing'
        ELSE 'matches_extra'
    END"""
    diff_exprs = (
        "try_subtract(played, playing_time_mp) AS match_gap",
        "try_subtract(goals, performance_gls) AS goal_gap",
    )
    teams = team_features.filter("outcome != 'set_aside'").selectExpr(
        *TEAM_KEY, "played", *diff_exprs
    )
    return teams.selectExpr("*", f"{status_expr} AS verdict")


def audit_undefined_features(team_features: DataFrame) -> DataFrame:
    """Count dropped teams and zero-imputed values per cohort and feature."""
    null_counts = ", ".join(
        f"count_if(outcome = 'kept' AND {name} IS NULL)" for name in FEATURES
    )
    agg_exprs = (
        "count(*) AS teams",
        "count_if(outcome = 'dropped') AS dropped",
        f"array({null_counts}) AS gaps",
    )
    return (
        aggregate(
            team_features.filter("outcome != 'set_aside'"), COHORT_KEY, *agg_exprs
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays({string_array(FEATURES)}, gaps)) AS (feature, filled)",
        )
        .select(*COHORT_KEY, "feature", "teams", "dropped", "filled")
    )


def get_distinct_match_counts(teams: DataFrame) -> DataFrame:
    """Count teams per cohort and ``played`` value, flagging cohorts with multiple values as ``uneven``."""
    counts = aggregate(teams, [*COHORT_KEY, "played"], "count(*) AS teams")
    return counts.selectExpr(
        "*", "count(*) OVER (PARTITION BY league, season) > 1 AS uneven"
    )


def compute_coverage_counts(matches: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct game and team counts by league, by season and overall.

    A single scan builds HyperLogLog sketches per cohort, which are then merged for the coarser grains.
    """
    home_sketch, away_sketch = (
        f"hll_sketch_agg(if({side}_team IS NULL, NULL, xxhash64(league, {side}_team)), {SKETCH_PRECISION_BITS})"
        for side in SIDES
    )
    cohorts = aggregate(
        matches,
        COHORT_KEY,
        "count(*) AS row_count",
        f"hll_sketch_agg(game_id, {SKETCH_PRECISION_BITS}) AS games",
        f"hll_union({home_sketch}, {away_sketch}) AS teams",
    )
    grains = "stack(3, 'league', league, 'season', string(season), 'all', 'all') AS (grain, label)"
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
        for name in ("games", "teams")
    )
    return aggregate(
        cohorts.selectExpr("*", grains),
        ["grain", "label"],
        "sum(row_count) AS row_count",
        *estimates,
    )
