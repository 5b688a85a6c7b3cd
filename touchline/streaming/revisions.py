"""Streaming jobs that apply match revisions to the stored matches and features."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from touchline.operators.selection import EVERYTHING
from touchline.plans.revisions import upsert_matches, winning_revisions
from touchline.plans.stages import run_feature_stage_on_providers
from touchline.plans.store import Store
from touchline.session import materialize, materialize_step
from touchline.sources import schemas
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.tables import Providers


def build_match_upsert_writer(
    updates: DataFrame, match_table: KeyedTable
) -> DataStreamWriter:
    """Build a stream writer that idempotently upserts each micro-batch into the match table."""
    return updates.writeStream.foreachBatch(
        lambda batch_df, _: upsert_matches(match_table, batch_df)
    )


def build_feature_refresh_writer(
    updates: DataFrame,
    match_table: KeyedTable,
    store: Store,
    providers: Providers,
    leagues: DataFrame,
) -> DataStreamWriter:
    """Build a stream writer that upserts match revisions and recomputes features for the affected cohorts.

    ``match_table`` is used instead of ``providers.matches``.
    """
    return updates.writeStream.foreachBatch(
        lambda batch_df, _: refresh_features(
            batch_df, match_table, store, providers, leagues
        )
    )


def refresh_features(
    batch_df: DataFrame,
    match_table: KeyedTable,
    store: Store,
    providers: Providers,
    leagues: DataFrame,
) -> None:
    """Process one micro-batch for ``build_feature_refresh_writer``.

    The match table is written last, so a batch retried after a failure at any earlier step detects
    the same changes, including the cohorts that matches have moved out of.
    """
    unchanged_condition = " AND ".join(
        f"{name} <=> replaces.{name}" for name in schemas.MATCHES_SCHEMA.names
    )
    changes = materialize(
        winning_revisions(match_table, batch_df).filter(f"NOT ({unchanged_condition})")
    )
    if changes.isEmpty():
        return
    cohort_keys_expr = "inline(array(struct(league, season), struct(replaces.league, replaces.season)))"
    affected_cohorts = (
        changes.selectExpr(cohort_keys_expr).filter("league IS NOT NULL").distinct()
    )
    selection = EVERYTHING.narrowed_to(materialize_step(affected_cohorts))
    unchanged_matches = match_table.read(selection.apply).join(
        changes, "game_id", "left_anti"
    )
    current_matches = materialize(
        unchanged_matches.unionByName(changes.drop("replaces"))
    )
    run_feature_stage_on_providers(
        store, replace(providers, matches=current_matches), leagues, selection
    )
    match_table.put(changes)
