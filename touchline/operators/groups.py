"""Per-group operations that stay parallel when group sizes are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from touchline.functions.expressions import column_list, quoted, text
from touchline.session import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
KEY_BYTES = 1024
ROWS_PER_PARTITION = 100_000


def aggregate(df: DataFrame, by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the ``by`` columns and compute the SQL aggregates in ``agg_exprs``."""
    return df.groupBy(*by).agg(*map(expr, agg_exprs))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each row to its group's row in ``summary``, avoiding a window over the group.

    The join key is a struct of the ``by`` columns and a tag. A join on the columns themselves would
    share its partitioning with the surrounding aggregates and joins, and adaptive query execution
    (AQE) cannot split a skewed partition of such a join.
    """
    join_key = f"struct({column_list(by)}, {text(summary.columns[-1])} AS join_tag)"
    keyed_summary = summary.withColumn("summary_key", expr(join_key)).drop(*by)
    return df.join(keyed_summary, expr(f"{join_key} = summary_key"), how).drop(
        "summary_key"
    )


def fits_broadcast(row_count: int, row_bytes: int = 0) -> bool:
    """Return whether ``row_count`` rows, each a key plus ``row_bytes``, fit within the broadcast threshold."""
    return row_count * (KEY_BYTES + row_bytes) <= BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if ``df``, with at most ``row_count`` rows, fits within the broadcast threshold."""
    return broadcast(df) if fits_broadcast(row_count, row_bytes) else df


def with_row_number(df: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Add a 1-based row number within each group as ``place``. Use only for groups of bounded size."""
    return df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {column_list(by)} ORDER BY {order_by}) AS place",
    )


def get_top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every input partition before the shuffle, so groups may be large.
    """
    return with_row_number(df, by, order_by).filter(f"place <= {n}")


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by ``version_columns``."""
    order_by = ", ".join(f"{quoted(name)} DESC" for name in version_columns)
    return get_top_n_per_group(df, key_columns, order_by, 1).drop("place")


def with_previous_season(
    df: DataFrame, key_columns: Sequence[str], column: str, how: str = "inner"
) -> DataFrame:
    """Add ``previous_<column>`` from the previous season's row with the same key."""
    previous_season = df.selectExpr(
        *key_columns, "try_add(season, 1) AS season", f"{column} AS previous_{column}"
    )
    return df.join(previous_season, [*key_columns, "season"], how)


def compute_task_count(
    df: DataFrame, row_count: int, rows_per_task: int = ROWS_PER_PARTITION
) -> int:
    """Return a task count for compute-heavy work that AQE would coalesce into too few partitions.

    The count is a multiple of the core count, so no cores sit idle during a final wave of long tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(row_count / rows_per_task / cores))


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics for a table, including how many groups exceed ``limit`` rows."""

    limit: int
    rows: int
    largest: int
    groups: int
    large_groups: int
    tasks: int

    @property
    def most_large_rows(self) -> int:
        """Upper bound on the total number of rows in large groups."""
        return min(self.rows, self.large_groups * self.largest)


def split_by_group_size(
    df: DataFrame, by: Sequence[str], limit: int
) -> tuple[DataFrame | None, DataFrame | None, GroupSizes]:
    """Separate groups that fit in one task from those that must be distributed across many.

    Returns the rows of groups with at most ``limit`` rows, the rows of larger groups with their
    ``group_rows``, and the size statistics. Either DataFrame is ``None`` if the other holds all rows.
    """
    group_counts = aggregate(df, by, "count(*) AS group_rows")
    total_rows, max_group_rows, num_groups, num_large_groups = group_counts.selectExpr(
        "coalesce(sum(group_rows), 0)",
        "coalesce(max(group_rows), 0)",
        "count(*)",
        f"count_if(group_rows > {limit})",
    ).first()
    sizes = GroupSizes(
        limit,
        total_rows,
        max_group_rows,
        num_groups,
        num_large_groups,
        compute_task_count(df, total_rows),
    )
    if not num_large_groups:
        return df, None, sizes
    if num_groups == 1:
        return None, df.selectExpr("*", f"{total_rows}L AS group_rows"), sizes
    large_group_counts = broadcast_if_small(
        materialize(group_counts.filter(f"group_rows > {limit}")), num_large_groups
    )
    small_group_rows = (
        join_group_summary(df, large_group_counts, by, "left_anti")
        if num_large_groups < num_groups
        else None
    )
    return small_group_rows, join_group_summary(df, large_group_counts, by), sizes
