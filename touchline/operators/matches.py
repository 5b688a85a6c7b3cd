"""Transform matches into per-team match rows and season aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.expressions import finite_or_null
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import (
    ROWS_PER_PARTITION,
    aggregate,
    compute_task_count,
    get_top_n_per_group,
)
from touchline.operators.ordered import with_distinct_running_totals
from touchline.sources import schemas

SIDES = ("home", "away")
GAMES_PER_TASK = 250_000
LATE_AFTER_HOURS = 48
SUMMED_COUNTS = ("pts", "goals", "goals_against", "deep_completions", "deep_allowed")

SEASON_TOTALS_SCHEMA = schemas.columns(
    **schemas.TEAM_COLUMNS,
    **dict.fromkeys(
        ["wins", "draws", "losses", "pts", "goals", "goals_against"], schemas.COUNT
    ),
    **dict.fromkeys(["xg", "xga", "ppda", "ppda_allowed"], schemas.NUMBER),
    **dict.fromkeys(["deep_completions", "deep_allowed"], schemas.COUNT),
)


def repartition_by_game(matches: DataFrame) -> DataFrame:
    """Repartition by ``game_id`` into partitions of bounded size, co-locating duplicates.

    Duplicates are rare, so map-side aggregation would only hold an entire input split in memory.
    """
    return matches.repartition(
        compute_task_count(matches, matches.count(), GAMES_PER_TASK), "game_id"
    )


def distinct_games(matches: DataFrame) -> DataFrame:
    """Return one row per game. Rows that share a ``game_id`` are assumed to be exact duplicates.

    Deduplication sorts by ``game_id`` first, so input already partitioned by it is not shuffled.
    """
    columns = schemas.MATCHES_SCHEMA.names
    return get_top_n_per_group(matches.select(columns), columns, "game_id", 1).drop(
        "place"
    )


def team_match_rows(matches: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row in a single scan.

    The win, draw and loss flags are derived from points rather than goals, so a shoot-out sets none of them.
    """
    team_matches = matches.selectExpr(
        "*", "explode(array(true, false)) AS at_home"
    ).selectExpr(
        "game_id",
        *COHORT_KEY,
        "kickoff",
        "if(at_home, 'home', 'away') AS side",
        f"{_team_value_expr('team')} AS team",
        f"{_team_value_expr('points')} AS pts",
        f"{_team_value_expr('goals')} AS goals",
        f"{_opponent_value_expr('goals')} AS goals_against",
        f"{finite_or_null(_team_value_expr('xg'))} AS xg",
        f"{finite_or_null(_opponent_value_expr('xg'))} AS xga",
        f"{finite_or_null(_team_value_expr('ppda'))} AS ppda",
        f"{finite_or_null(_opponent_value_expr('ppda'))} AS ppda_allowed",
        f"{_team_value_expr('deep_completions')} AS deep_completions",
        f"{_opponent_value_expr('deep_completions')} AS deep_allowed",
    )
    return team_matches.selectExpr(
        "*", "int(pts <=> 3) AS win", "int(pts <=> 1) AS draw", "int(pts <=> 0) AS loss"
    )


def _team_value_expr(suffix: str) -> str:
    return f"if(at_home, home_{suffix}, away_{suffix})"


def _opponent_value_expr(suffix: str) -> str:
    return f"if(at_home, away_{suffix}, home_{suffix})"


def get_team_appearances(matches: DataFrame) -> DataFrame:
    """Return one row for each distinct, non-null team in each match row."""
    team_expr = "explode(array_distinct(array(home_team, away_team))) AS team"
    return matches.selectExpr("game_id", *COHORT_KEY, "fetched_at", team_expr).filter(
        "team IS NOT NULL"
    )


def compute_season_totals(matches: DataFrame) -> DataFrame:
    """Aggregate each team's results, metric totals and mean PPDA per season. Supports streaming input.

    Nulls are ignored. An integer sum that overflows returns null instead of failing the job.
    """
    return aggregate(
        team_match_rows(matches).filter("team IS NOT NULL"),
        TEAM_KEY,
        "sum(win) AS wins",
        "sum(draw) AS draws",
        "sum(loss) AS losses",
        *map(_safe_sum_expr, ["pts", "goals", "goals_against", "xg", "xga"]),
        "avg(ppda) AS ppda",
        "avg(ppda_allowed) AS ppda_allowed",
        *map(_safe_sum_expr, ["deep_completions", "deep_allowed"]),
    )


def _safe_sum_expr(name: str) -> str:
    return f"try_sum(coalesce({name}, 0)) AS {name}"


def compute_home_away_splits(matches: DataFrame) -> DataFrame:
    """Compute each team's home and away win rate and xG difference, plus its home advantage."""
    agg_exprs = [
        expression
        for side in SIDES
        for expression in (
            f"count_if(side = '{side}' AND win + draw + loss = 1) AS {side}_played",
            f"count_if(side = '{side}' AND win = 1) AS {side}_wins",
            f"avg(if(side = '{side}', xg - xga, NULL)) AS {side}_xg_balance",
        )
    ]
    return aggregate(
        team_match_rows(matches).filter("team IS NOT NULL"), TEAM_KEY, *agg_exprs
    ).selectExpr(
        *TEAM_KEY,
        *(f"{side}_played" for side in SIDES),
        *(
            f"try_divide({side}_wins, {side}_played) AS {side}_win_rate"
            for side in SIDES
        ),
        *(f"{side}_xg_balance" for side in SIDES),
        "home_xg_balance - away_xg_balance AS home_edge",
    )


def season_to_date(
    matches: DataFrame, window_rows: int = ROWS_PER_PARTITION
) -> DataFrame:
    """Compute each team's running totals and finishing efficiency after every match, ordered by kickoff."""
    measures = {f"{name}_to_date": name for name in ("pts", "goals", "xg", "xga")}
    team_df = team_match_rows(matches).filter("team IS NOT NULL")
    team_df = team_df.selectExpr(
        "game_id",
        "side",
        *TEAM_KEY,
        "kickoff",
        "side = 'away' AS is_away",
        *measures.values(),
    )
    totals = with_distinct_running_totals(
        team_df,
        TEAM_KEY,
        ["kickoff", "game_id", "is_away"],
        window_rows,
        match_no="1",
        **measures,
    )
    return totals.selectExpr(
        "game_id",
        "side",
        *TEAM_KEY,
        "int(match_no) AS match_no",
        *measures,
        "try_divide(goals_to_date, xg_to_date) AS attack_eff_to_date",
    )


def compute_weekly_league_totals(games: DataFrame) -> DataFrame:
    """Aggregate games, goals, xG and late-arriving games per league and UTC week. Supports streaming input."""
    utc_day = "date_from_unix_date(int(floor(unix_seconds(kickoff) / 86400)))"
    delay_hours = "(unix_micros(fetched_at) - unix_micros(kickoff)) / 3600e6"
    return aggregate(
        games.selectExpr("*", f"trunc({utc_day}, 'week') AS week_start"),
        ["league", "week_start"],
        "count(*) AS games",
        "coalesce(sum(home_goals), 0) + coalesce(sum(away_goals), 0) AS goals",
        f"coalesce(sum({finite_or_null('home_xg')}), 0) + coalesce(sum({finite_or_null('away_xg')}), 0) AS xg",
        f"count_if({delay_hours} > {LATE_AFTER_HOURS}) AS late_games",
    )
