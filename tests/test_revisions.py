"""Tests for the stored match table and the streaming jobs that update stored tables."""

import re
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    KICKOFF,
    make_cohort_rows,
    make_df,
    make_landing_row,
    make_match_row,
    table,
)
from tests.compare import assert_same_rows
from touchline.operators.matches import compute_season_totals
from touchline.operators.names import find_unknown_names
from touchline.operators.quality import validate_matches
from touchline.sources import schemas
from touchline.sources.keyed_table import KeyedTable
from touchline.streaming.downloads import LandedStatsStore
from touchline.streaming.inbox import (
    run_available_now,
    read_file_stream,
    backfill_stream,
)
from touchline.streaming.totals import keep_season_totals, season_totals_table


def make_match_revision(game_id: int, day_offset: int, **overrides) -> dict:
    return make_match_row(
        game_id, fetched_at=KICKOFF + timedelta(days=day_offset), **overrides
    )


def stop(*_) -> None:
    raise RuntimeError("stop made up for the test")


def test_validation_partition_count_scales_with_game_count(spark, monkeypatch):
    monkeypatch.setattr("touchline.operators.matches.GAMES_PER_TASK", 20)
    valid_df = validate_matches(
        table(spark, "match_stats", [make_match_row(game % 390) for game in range(400)])
    ).clean
    assert (valid_df.rdd.getNumPartitions(), valid_df.count()) == (20, 390)


def test_find_unknown_names_does_not_partition_by_league_alone(spark, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    games = table(
        spark,
        "match_stats",
        [
            make_match_row(game, league="L" if game else "Unlisted")
            for game in range(200)
        ],
    )
    known_names = make_df(
        spark, "league string, season int, team string", [("L", 2024, "A")]
    )
    unknown_names = find_unknown_names(
        games, known_names, table(spark, "leagues", [("L",)])
    )
    unknown_names.explain()
    assert not re.search(
        r"hashpartitioning\(league#\d+, \d+\)", capsys.readouterr().out
    )
    assert_same_rows(unknown_names.select("league", "team", "games"), [("L", "B", 199)])


def test_backfill_inherits_session_config_without_modifying_it(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_conf, observed = spark.conf.getAll, []

    def build_writer(matches):
        inherited_threshold = matches.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        observed.append((spark.conf.getAll == original_conf, inherited_threshold))
        return matches.writeStream.format("noop")

    backfill_stream(
        table(spark, "match_stats", [make_match_row(1)]),
        str(tmp_path),
        build_writer,
        deliveries=1,
    )
    assert observed == [(True, "-1")]


def test_totals_count_games_exactly_once_across_batches_failures_and_redeliveries(
    spark, tmp_path, monkeypatch
):
    games = make_cohort_rows("L", 2024, list("ABCD"), 0)["match_stats"]
    inbox = f"{tmp_path}/inbox"
    totals = season_totals_table(spark, f"{tmp_path}/totals")
    original_put = KeyedTable.put

    def append_and_run_stream(rows):
        table(spark, "match_stats", rows).coalesce(1).write.mode("append").parquet(
            inbox
        )
        run_available_now(
            keep_season_totals(
                read_file_stream(
                    spark, inbox, schemas.MATCHES_SCHEMA, files_per_batch=1
                ),
                totals,
            ),
            f"{tmp_path}/checkpoint",
        )

    append_and_run_stream(games[:5])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            KeyedTable, "put", lambda target, df: stop(original_put(target, df))
        )
        append_and_run_stream(games[3:9])
    append_and_run_stream(games[9:] + games[:1])
    assert_same_rows(
        totals.read(), compute_season_totals(table(spark, "match_stats", games))
    )


def test_merge_replaces_entire_row_with_latest_and_quarantines_rejects_once(
    spark, tmp_path
):
    newer = make_landing_row(
        1, "passing", "team,PrgP,PrgP\n,,\nA,1,9\nA,2,9\nB", hour=5
    )
    older = make_landing_row(2, "passing", "team,PrgP,Age\n,,\nA,3,30\nB,4,", hour=1)
    stats = LandedStatsStore(spark, str(tmp_path))
    for file in (older, newer, older, newer):
        stats.merge(table(spark, "landed_files", [file]))

    expected = [("A", "PrgP_", 2.0, 1), ("B", "PrgP_", 4.0, 2), ("B", "Age_", None, 2)]
    assert_same_rows(
        stats.figures().select("team", "header", "amount", "file_id"), expected
    )
    assert_same_rows(
        stats.quarantine.read().select("file_id", "line_no", "reason"),
        [(1, 5, "wrong_width")],
    )
