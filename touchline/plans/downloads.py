"""Ingesting the current season from raw downloads."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from touchline.keys import COHORT_KEY
from touchline.operators.groups import get_latest_records
from touchline.operators.selection import EVERYTHING, Selection
from touchline.plans.stages import run_raw_stage
from touchline.plans.store import Store
from touchline.session import run_in_parallel, materialize, write_tables
from touchline.sources import match_files, stats_files
from touchline.sources.files import create_writer
from touchline.sources.tables import Providers


def load_stats_files(raw_files: DataFrame, output_dir: str) -> DataFrame:
    """Parse the statistics files into named cells, writing rejected lines to ``<output_dir>/quarantine``."""
    lines = materialize(stats_files.parse_lines(raw_files))
    create_writer(stats_files.rejected(lines)).parquet(f"{output_dir}/quarantine")
    return stats_files.explode_named_cells(stats_files.accepted(lines))


def load_match_files(raw_files: DataFrame, output_dir: str) -> DataFrame:
    """Split match lines into ``<output_dir>/matches`` and ``<output_dir>/quarantine``; return a per-line report."""
    lines = materialize(match_files.parse_lines(raw_files))
    tables = {
        f"{output_dir}/matches": match_files.get_accepted_lines(lines),
        f"{output_dir}/quarantine": match_files.get_rejected_lines(lines),
    }
    write_tables(raw_files.sparkSession, tables)
    return match_files.build_line_report(lines)


def run_raw_stage_on_files(
    store: Store,
    raw_files: DataFrame,
    aliases: DataFrame,
    leagues: DataFrame,
    selection: Selection = EVERYTHING,
) -> DataFrame:
    """Run the raw stage on the latest record for each game and team, adding a ``quarantine`` report.

    All match files are parsed regardless of the selection, since a newer record can move a game
    to another cohort.
    """
    parsed = [
        stats_files.parse_lines(selection.apply(raw_files)),
        match_files.parse_lines(raw_files),
    ]
    stat_lines, match_lines = run_in_parallel(store.spark, materialize, parsed)
    team_lines = materialize(
        get_latest_records(
            stats_files.accepted(stat_lines),
            stats_files.LINE_KEY,
            stats_files.LINE_VERSION,
        )
    )
    games = get_latest_records(
        match_files.get_accepted_lines(match_lines),
        ["game_id"],
        stats_files.LINE_VERSION,
    )
    quarantine = stats_files.rejected(stat_lines).unionByName(
        selection.apply(match_files.get_rejected_lines(match_lines))
    )
    providers = Providers(stats_files.build_stats_tables(team_lines), games, aliases)
    input_selection = replace(
        selection, cohorts=selection.apply(raw_files).select(*COHORT_KEY).distinct()
    )
    return run_raw_stage(
        store, providers, leagues, input_selection, reports={"quarantine": quarantine}
    )
