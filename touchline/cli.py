"""The command line: run the stages, apply corrections, follow an inbox, or run one query."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.quality import UnsupportedLeagueError
from touchline.operators.selection import Selection
from touchline.plans.downloads import run_raw_stage_on_files
from touchline.plans.one_shot import run_one_shot
from touchline.plans.profiling import ProfileSettings, SettingsError
from touchline.plans.progress import FAILED
from touchline.plans.revisions import refresh_changed_cohorts
from touchline.plans.stages import (
    STAGES,
    run_feature_stage,
    run_profile_stage,
    run_raw_stage,
    run_stages,
)
from touchline.plans.store import Store
from touchline.queries.catalogue import get_all_queries
from touchline.session import build_session
from touchline.sources import big_five
from touchline.sources.files import require_path, create_writer
from touchline.sources.schemas import MATCHES_SCHEMA, SchemaError
from touchline.sources.tables import (
    Providers,
    read_downloads,
    read_providers,
    read_table,
)
from touchline.streaming import totals
from touchline.streaming.inbox import run_available_now, read_file_stream

Options = argparse.Namespace

BUILT_IN_TABLES = {"leagues": big_five.leagues, "team_aliases": big_five.team_aliases}
RUNNING_TOTALS = {
    "season": (totals.season_totals_table, totals.keep_season_totals),
    "weekly": (totals.weekly_totals_table, totals.keep_weekly_totals),
}


def raw(options: Options) -> DataFrame:
    """Stage 1: merge both providers' tables."""
    return run_raw_stage(
        _open_store(options),
        *_load_sources(options),
        _build_selection(options),
        strict=options.strict,
    )


def raw_from_files(options: Options) -> DataFrame:
    """Stage 1 from raw downloads."""
    store = _open_store(options)
    landed = (
        read_downloads(store.spark, options.downloads)
        if options.downloads
        else _table(options, "landed_files")
    )
    aliases = _table(options, "team_aliases")
    leagues = _table(options, "leagues")
    return run_raw_stage_on_files(
        store, landed, aliases, leagues, _build_selection(options)
    )


def features(options: Options) -> DataFrame:
    """Stage 2: build the unscaled and scaled features from the stored merged table."""
    return run_feature_stage(
        _open_store(options),
        _build_selection(options),
        source=_open_source_store(options),
    )


def profile(options: Options) -> DataFrame:
    """Stage 3: cluster and map the teams from the stored scaled features."""
    settings = _build_settings(options)
    return run_profile_stage(
        _open_store(options),
        _build_selection(options),
        source=_open_source_store(options),
        settings=settings,
    )


def run(options: Options) -> DataFrame:
    """Run the stages in order, skipping what an earlier start has finished."""
    manner = {"resume": not options.redo, "settings": _build_settings(options)}
    return run_stages(
        _open_store(options),
        *_load_sources(options),
        _build_selection(options),
        options.stages,
        **manner,
    )


def one_shot(options: Options) -> DataFrame:
    """Build the features and the full CSV straight from the providers' tables."""
    return run_one_shot(
        _open_store(options), _load_providers(options), _build_selection(options)
    )


def refresh(options: Options) -> None:
    """Rebuild the league seasons that match_updates touches."""
    refresh_changed_cohorts(
        _open_store(options), *_load_sources(options), _table(options, "match_updates")
    )


def follow(options: Options) -> None:
    """Work off an inbox of match files, keeping a table of running totals current."""
    spark = build_session()
    open_table, keep_current = RUNNING_TOTALS[options.totals]
    matches = read_file_stream(
        spark,
        require_path(spark, options.inbox),
        MATCHES_SCHEMA,
        options.files_per_batch,
    )
    run_available_now(
        keep_current(matches, open_table(spark, options.table)), options.checkpoint
    )


def query(options: Options) -> None:
    """Run one query, and store its result or show the first rows."""
    result = get_all_queries()[options.name](*_data(options))
    if options.output:
        create_writer(result).parquet(options.output)
    else:
        result.show()


def list_queries(_: Options) -> None:
    """List the queries."""
    for name, function in get_all_queries().items():
        print(f"{name:30}{function.__doc__}")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a league season failed, and 2 if the input was refused."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options = _build_parser().parse_args(arguments)
    try:
        outcomes = options.command(options)
    except (
        FileNotFoundError,
        SchemaError,
        SettingsError,
        UnsupportedLeagueError,
    ) as refusal:
        print(f"touchline: {refusal}", file=sys.stderr)
        return 2
    return int(
        outcomes is not None and not outcomes.filter(f"status IN {FAILED}").isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    data, store, source, cohorts, models = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder of input tables")
    data.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", "json"],
        help="their file format",
    )
    data.add_argument(
        "--big-five",
        action="store_true",
        help="use the built-in league list and name map",
    )
    store.add_argument(
        "--store", required=True, help="folder for tables, reports and progress"
    )
    source.add_argument("--source", help="store to read from, if it is another")
    cohorts.add_argument("--leagues", nargs="+", help="default: all")
    cohorts.add_argument("--seasons", nargs="+", type=int, help="default: all")
    for setting in fields(ProfileSettings):
        models.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=get_type_hints(ProfileSettings)[setting.name],
            default=setting.default,
            help=f"{setting.metadata['help']}; default: %(default)s",
        )

    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(raw, data, store, cohorts).add_argument(
        "--strict", action="store_true", help="refuse unsupported leagues"
    )
    from_files = add(raw_from_files, data, store, cohorts)
    from_files.add_argument(
        "--downloads", help="folder of downloaded files to use in place of landed_files"
    )
    add(features, store, source, cohorts)
    add(profile, store, source, cohorts, models)
    all_stages = add(run, data, store, cohorts, models)
    all_stages.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    all_stages.add_argument(
        "--redo",
        action="store_true",
        help="repeat finished work, as after new data or settings",
    )
    add(one_shot, data, store, cohorts)
    add(refresh, data, store)
    stream = add(follow)
    stream.add_argument("totals", choices=RUNNING_TOTALS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files of matches arrive"
    )
    stream.add_argument("--table", required=True, help="folder of the totals")
    stream.add_argument(
        "--checkpoint", required=True, help="folder from which the next start resumes"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    one_query = add(query)
    one_query.add_argument("name", choices=get_all_queries(), metavar="name")
    one_query.add_argument(
        "--data", required=True, help="folder of Parquet input tables"
    )
    one_query.add_argument("--output", help="new folder for the result")
    add(list_queries)
    return parser


def _open_store(options: Options) -> Store:
    return Store(build_session(), options.store)


def _open_source_store(options: Options) -> Store:
    return Store(build_session(), options.source or options.store)


def _build_selection(options: Options) -> Selection:
    return Selection(options.leagues, options.seasons)


def _build_settings(options: Options) -> ProfileSettings:
    return ProfileSettings(
        **{
            setting.name: getattr(options, setting.name)
            for setting in fields(ProfileSettings)
        }
    )


def _data(options: Options) -> tuple[SparkSession, str]:
    spark = build_session()
    return spark, require_path(spark, options.data)


def _table(options: Options, name: str) -> DataFrame:
    if options.big_five and name in BUILT_IN_TABLES:
        return BUILT_IN_TABLES[name](build_session())
    return read_table(*_data(options), name, options.format)


def _load_providers(options: Options) -> Providers:
    return read_providers(
        *_data(options), options.format, _table(options, "team_aliases")
    )


def _load_sources(options: Options) -> tuple[Providers, DataFrame]:
    return _load_providers(options), _table(options, "leagues")
