import json
import shutil
from pathlib import Path

from tests.compare import assert_same_rows, run_sql
from touchline.cli import main
from touchline.streaming.totals import weekly_totals_table


def test_lists_queries_and_writes_query_output(spark, tiny_dir, tmp_path, capsys):
    assert main(["list-queries"]) == 0
    assert "finishing_leaders" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "finishing_leaders",
                "--data",
                tiny_dir,
                "--output",
                f"{tmp_path}/leaders",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/leaders"),
        run_sql("finishing_leaders", tiny_dir),
    )


def test_follow_processes_inbox_files(spark, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{tiny_dir}/match_stats.parquet", tmp_path / "inbox")
    assert (
        main(
            [
                "follow",
                "weekly",
                *(
                    f"--{name}={tmp_path / name}"
                    for name in ("inbox", "table", "checkpoint")
                ),
            ]
        )
        == 0
    )
    stored_df = weekly_totals_table(spark, f"{tmp_path}/table").read()
    assert_same_rows(stored_df, run_sql("stream_weekly_league_totals", tiny_dir))


def test_rejects_nonexistent_store_path(spark, tmp_path, capsys):
    assert main(["features", "--store", f"{tmp_path}/absent"]) == 2
    assert f"There is no table at {tmp_path}/absent/raw" in capsys.readouterr().err
