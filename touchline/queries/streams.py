"""Queries that replay a table through a streaming job and return the job's stored output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.revisions import load_matches, match_table
from touchline.plans.stages import run_feature_stage_on_providers
from touchline.plans.store import Store
from touchline.queries import inputs
from touchline.session import new_scratch_path
from touchline.sources.tables import read_table, read_tables
from touchline.streaming import totals
from touchline.streaming.downloads import LandedStatsStore
from touchline.streaming.inbox import backfill_stream
from touchline.streaming.revisions import (
    build_feature_refresh_writer,
    build_match_upsert_writer,
)


def stream_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each team's season totals as matches arrive, counting each game once."""
    scratch_dir = new_scratch_path(spark, "season-totals")
    table = totals.season_totals_table(spark, f"{scratch_dir}/table")
    backfill_stream(
        inputs.matches(spark, data_dir),
        scratch_dir,
        lambda matches_df: totals.keep_season_totals(matches_df, table),
    )
    return table.read()


def stream_weekly_league_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate games, goals, xG and late-arriving records per league and week."""
    scratch_dir = new_scratch_path(spark, "weekly-totals")
    table = totals.weekly_totals_table(spark, f"{scratch_dir}/table")
    backfill_stream(
        inputs.matches(spark, data_dir),
        scratch_dir,
        lambda matches_df: totals.keep_weekly_totals(matches_df, table),
    )
    return table.read()


def stream_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming team names that have no statistics or alias and would be dropped by the join."""
    scratch_dir = new_scratch_path(spark, "unknown-names")
    table = totals.open_unknown_names_table(spark, f"{scratch_dir}/table")
    history_df, *static_dfs = read_tables(
        spark, data_dir, "match_stats", "stats_standard", "team_aliases", "leagues"
    )
    backfill_stream(
        history_df,
        scratch_dir,
        lambda matches_df: totals.build_unknown_names_writer(
            matches_df, *static_dfs, table
        ),
    )
    return table.read()


def stream_match_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of revisions into the match table and return the result."""
    scratch_dir = new_scratch_path(spark, "match-upsert")
    table = match_table(spark, f"{scratch_dir}/matches")
    load_matches(table, inputs.matches(spark, data_dir))
    backfill_stream(
        read_table(spark, data_dir, "match_updates"),
        scratch_dir,
        lambda updates_df: build_match_upsert_writer(updates_df, table),
    )
    return table.read().drop("outcome")


def stream_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored unscaled features from a stream of match revisions and return them."""
    scratch_dir = new_scratch_path(spark, "feature-refresh")
    table = match_table(spark, f"{scratch_dir}/matches")
    store = Store(spark, f"{scratch_dir}/store")
    providers, leagues_df = inputs.load_sources(spark, data_dir)
    load_matches(table, providers.matches)
    run_feature_stage_on_providers(
        store, replace(providers, matches=table.read()), leagues_df
    )
    history_df = read_table(spark, data_dir, "match_updates")
    backfill_stream(
        history_df,
        scratch_dir,
        lambda updates_df: build_feature_refresh_writer(
            updates_df, table, store, providers, leagues_df
        ),
    )
    return store.features.read()


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files as a stream and return each team's latest statistics."""
    scratch_dir = new_scratch_path(spark, "landed-stats")
    stats_store = LandedStatsStore(spark, scratch_dir)
    backfill_stream(
        read_table(spark, data_dir, "landed_files"), scratch_dir, stats_store.follow
    )
    return stats_store.figures()
