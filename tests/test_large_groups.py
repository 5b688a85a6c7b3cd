"""Test that operators distribute large groups across tasks without changing the results."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows, run_sql
from touchline.operators.groups import (
    aggregate,
    join_group_summary,
    broadcast_if_small,
    get_top_n_per_group,
)
from touchline.operators.leagues import compute_league_profiles
from touchline.operators.matches import season_to_date
from touchline.operators.ordered import with_running_totals
from touchline.operators.points import group_points
from touchline.operators.styles import with_style_tags
from touchline.queries import inputs, leagues, matches


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 30,000 rows, a third of them in one group."""
    return spark.range(30_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 900) AS league", "double(id % 17) AS x"
    )


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "19",
        }
    )


def test_running_totals_carry_over_between_partitions(skewed, many_slices):
    expected = skewed.toPandas()
    expected["total"] = (
        expected.x.where(expected.x > 3, 0).groupby(expected.league).cumsum()
    )
    assert_same_rows(
        with_running_totals(skewed, ["league"], ["id"], total="if(x > 3, x, NULL)"),
        expected,
    )


def test_season_to_date_handles_teams_exceeding_window_row_limit(
    spark, odd_dir, many_slices
):
    assert_same_rows(
        season_to_date(inputs.matches(spark, odd_dir), window_rows=20),
        run_sql("season_to_date", odd_dir),
    )


def test_summary_join_splits_skewed_partition(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    assert "skew=true" in get_executed_plan(
        join_group_summary(
            skewed, aggregate(skewed, ["league"], "avg(x) AS mean"), ["league"]
        )
    )


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_executed_plan(get_top_n_per_group(skewed, ["league"], "x DESC, id", 3))
    assert (
        "Partial"
        in plan[plan.index("Exchange") :].split("WindowGroupLimit")[1].splitlines()[0]
    )


def test_blocks_have_bounded_size_and_preserve_all_rows(skewed):
    points = group_points(
        skewed, by=["league"], key=["id"], features=["x"], task_rows=200
    )
    blocks = pd.concat(
        df.selectExpr("member.id", "spark_partition_id() AS task").toPandas()
        for df in (points.whole, points.split)
    )
    assert sorted(np.concatenate(blocks.id.tolist())) == list(range(30_000))
    assert blocks.id.map(len).max() <= 200
    assert (
        blocks.id.map(len).groupby(blocks.task).sum().max()
        <= 1.5 * 30_000 / points.sizes.tasks
    )


def test_broadcast_hint_is_applied_only_within_size_limit(skewed):
    assert broadcast_if_small(skewed, 1000) is not skewed
    assert broadcast_if_small(skewed, 1000, row_bytes=2**20) is skewed


def test_season_totals_scan_once_with_predicate_pushdown_and_column_pruning(
    spark, tiny_dir, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    plan = get_executed_plan(
        matches.season_totals(spark, tiny_dir)
        .where("season = 2024")
        .select("team", "goals")
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "EqualTo(season,2024)" in plan
    assert "kickoff" not in plan


def test_style_tags_are_not_broadcast_even_when_small(spark):
    scores = spark.range(9).selectExpr(
        "'L' AS league", "2024 AS season", "string(id) AS team"
    )
    assert "Broadcast" not in get_executed_plan(
        with_style_tags(scores, scores.selectExpr("*", "'direct' AS style_tag"))
    )
