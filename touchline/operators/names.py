"""Map team names between the two providers.

Names are matched exactly, and aliases are scoped to a league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import aggregate, join_group_summary, union_by_name
from touchline.operators.matches import get_team_appearances
from touchline.session import materialize_step

_TEAM_NAME_KEY = ["league", "team"]

LEAGUE_SALT_BUCKETS = 64


def to_match_spelling(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``team`` with the match provider's spelling. Unmapped names are left unchanged."""
    mapped = _with_canonical_name(df, aliases)
    return mapped.withColumn("team", col("canonical_name")).drop(
        "canonical_name", "listed"
    )


def to_stats_spelling(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``team`` with the statistics provider's spelling. Unmapped names are left unchanged."""
    mapped = _with_stats_name(df, aliases)
    return mapped.withColumn("team", col("stats_name")).drop("stats_name", "candidates")


def canonical_names(standard_stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each team in the statistics data to the name used by the match provider."""
    teams = standard_stats.select(*TEAM_KEY).filter("team IS NOT NULL").distinct()
    return _with_canonical_name(teams, aliases).selectExpr(
        *TEAM_KEY, "canonical_name", "listed", "canonical_name != team AS changed"
    )


def get_provider_names(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each team in the match data to the statistics provider's name, taking the alias that sorts first."""
    teams = get_team_appearances(matches).select(*TEAM_KEY).distinct()
    return _with_stats_name(teams, aliases).select(
        *TEAM_KEY, "stats_name", "candidates"
    )


def _with_canonical_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    lookup = aliases.selectExpr("league", "alias AS team", "canonical")
    return df.join(lookup, _TEAM_NAME_KEY, "left").selectExpr(
        "* EXCEPT (canonical)",
        "coalesce(canonical, team) AS canonical_name",
        "canonical IS NOT NULL AS listed",
    )


def _with_stats_name(df: DataFrame, aliases: DataFrame) -> DataFrame:
    lookup = aggregate(
        aliases.withColumnRenamed("canonical", "team"),
        _TEAM_NAME_KEY,
        "min(alias) AS alias",
        "count(*) AS entries",
    )
    return df.join(lookup, _TEAM_NAME_KEY, "left").selectExpr(
        "* EXCEPT (alias, entries)",
        "coalesce(alias, team) AS stats_name",
        "coalesce(entries, 0) AS candidates",
    )


def list_team_names(
    standard_stats: DataFrame, matches: DataFrame, aliases: DataFrame
) -> DataFrame:
    """List teams in the statistics data and home teams in the match data, flagging those that need an alias."""
    home_teams = (
        matches.selectExpr(*COHORT_KEY, "home_team AS team")
        .filter("team IS NOT NULL")
        .distinct()
    )
    lookup = home_teams.selectExpr(
        *COHORT_KEY, "team AS canonical_name", "true AS found"
    )
    stats_teams = canonical_names(standard_stats, aliases).join(
        lookup, [*COHORT_KEY, "canonical_name"], "left"
    )
    all_teams = union_by_name(
        [
            stats_teams.selectExpr(
                *TEAM_KEY, "true AS in_stats", "found IS NULL AS needs_alias"
            ),
            home_teams.selectExpr(*TEAM_KEY, "true AS in_matches"),
        ]
    )
    flags = ("in_stats", "in_matches", "needs_alias")
    return aggregate(
        all_teams, TEAM_KEY, *(f"count_if({flag}) > 0 AS {flag}" for flag in flags)
    )


def find_unknown_names(
    matches: DataFrame, known_teams: DataFrame, leagues: DataFrame
) -> DataFrame:
    """Find teams in supported leagues' matches that are missing from ``known_teams``. Supports streaming input.

    Stateful streaming queries get no skew join optimization, so the league join key is salted.
    """
    salted_leagues = leagues.selectExpr(
        "league", f"explode(sequence(0, {LEAGUE_SALT_BUCKETS - 1})) AS salt"
    )
    unmatched = (
        get_team_appearances(matches)
        .join(known_teams, TEAM_KEY, "left_anti")
        .selectExpr("*", f"pmod(hash(game_id), {LEAGUE_SALT_BUCKETS}) AS salt")
        .join(salted_leagues, ["league", "salt"], "left_semi")
        .drop("salt")
        .dropDuplicates(["game_id", "team"])
    )
    return aggregate(
        unmatched,
        TEAM_KEY,
        "count(*) AS games",
        "min(fetched_at) AS first_seen",
        "max(fetched_at) AS last_seen",
    )


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias transitively to its final name, or flag it as ``endless`` if it reaches a cycle.

    Uses pointer jumping: each iteration extends a path by the full path of its current endpoint, so
    the iteration count is logarithmic in the longest chain. While any unresolved path is acyclic, the
    next iteration resolves at least one path; if it resolves none, all remaining paths lead to cycles.
    """
    paths = aliases.selectExpr(
        "league",
        "alias",
        "canonical AS reached",
        "bigint(alias != canonical) AS hops",
        "alias = canonical AS ended",
    )
    prev_unresolved_count = None
    unresolved_count = paths.filter("NOT ended").count()
    while unresolved_count and unresolved_count != prev_unresolved_count:
        next_paths = paths.selectExpr(
            "league", "alias AS reached", "struct(reached, hops, ended) AS onward"
        )
        extended = join_group_summary(
            paths.filter("NOT ended"), next_paths, ["league", "reached"], "left"
        ).selectExpr(
            "league",
            "alias",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = materialize_step(paths.filter("ended").unionByName(extended))
        prev_unresolved_count = unresolved_count
        unresolved_count = paths.filter("NOT ended").count()
    return paths.selectExpr(
        "league",
        "alias",
        "if(ended, reached, NULL) AS final_name",
        "int(if(ended, hops, NULL)) AS hops",
        "NOT ended AS endless",
    )
