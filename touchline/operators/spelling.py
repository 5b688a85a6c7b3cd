"""Alias suggestions for teams in the statistics tables that are missing from the match data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.functions.text import fold_name_column
from touchline.functions.udfs import call_kernel
from touchline.kernels.spelling import contenders
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import (
    aggregate,
    broadcast_if_small,
    union_by_name,
    compute_task_count,
    get_top_n_per_group,
)
from touchline.operators.matches import get_team_appearances
from touchline.operators.names import canonical_names
from touchline.operators.points import pair_blocks, unpack_blocks
from touchline.session import materialize

MAX_TASK_NAMES = 2048

_SIMILARITY_EXPR = "1 - levenshtein(name, target_folded[at]) / greatest(length(name), length(target_folded[at]), 1)"


def alias_suggestions(
    standard_stats: DataFrame,
    matches: DataFrame,
    aliases: DataFrame,
    max_task_names: int = MAX_TASK_NAMES,
) -> DataFrame:
    """For each unmatched statistics team, suggest the most similar unmatched name in the match data.

    Names are compared by Levenshtein distance, ignoring accents and case. Ties go to the team with
    more games. Candidates whose characters rule out beating an initial guess are pruned before the
    distance is computed, so the result is still exact.
    """
    stats_teams = canonical_names(standard_stats, aliases).selectExpr(
        *COHORT_KEY, "team AS stats_name", "canonical_name AS team"
    )
    match_teams = (
        get_team_appearances(matches)
        .selectExpr(*TEAM_KEY, "true AS in_matches")
        .distinct()
    )
    all_teams = stats_teams.join(match_teams, TEAM_KEY, "full")
    unmatched = materialize(
        all_teams.filter("stats_name IS NULL OR in_matches IS NULL")
    )
    name_count = unmatched.count()

    query_names = unmatched.filter("in_matches IS NULL").selectExpr(
        *COHORT_KEY, "stats_name AS member"
    )
    games = get_team_appearances(matches).join(
        broadcast_if_small(unmatched.select(*TEAM_KEY), name_count),
        TEAM_KEY,
        "left_semi",
    )
    candidates = aggregate(
        games, TEAM_KEY, "count(DISTINCT game_id) AS games"
    ).withColumnRenamed("team", "member")
    names = materialize(
        union_by_name([query_names, candidates]).withColumn(
            "folded", fold_name_column("member")
        )
    )

    num_tasks = compute_task_count(names, name_count, max_task_names)
    block_pairs = pair_blocks(
        names.filter("games IS NULL"),
        names.filter("games IS NOT NULL"),
        COHORT_KEY,
        max_task_names,
        num_tasks,
    )
    query_key = [*COHORT_KEY, "member"]
    return query_names.join(
        get_top_n_per_group(_get_best_candidates(block_pairs), query_key, "offer", 1),
        query_key,
        "left",
    ).selectExpr(
        *COHORT_KEY,
        "member AS team",
        "offer.name AS suggestion",
        "0 - offer.unlikeness AS similarity",
    )


def _get_best_candidates(block_pairs: DataFrame) -> DataFrame:
    """Return the best candidate per query name and block, as an ``offer`` struct that sorts best first."""
    candidate_indices = call_kernel(
        contenders, "array<array<int>>", "query_folded", "target_folded"
    )
    candidate_expr = f"struct(-({_SIMILARITY_EXPR}) AS unlikeness, -target_games[at] AS rarity, target_member[at] AS name)"
    best_expr = f"zip_with(query_folded, shortlist, (name, places) -> array_min(transform(places, at -> {candidate_expr})))"
    shortlisted = block_pairs.withColumn("shortlist", candidate_indices)
    best_candidates = shortlisted.selectExpr(
        *COHORT_KEY, "query_member AS member", f"{best_expr} AS offer"
    )
    return unpack_blocks(best_candidates, "member", "offer", keep=COHORT_KEY)
