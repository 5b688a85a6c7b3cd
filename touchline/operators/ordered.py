"""Compute running totals and ranks without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from touchline.functions.expressions import column_list, quoted
from touchline.operators.groups import (
    aggregate,
    join_group_summary,
    split_by_group_size,
    union_by_name,
)
from touchline.session import materialize


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], **measures: str
) -> DataFrame:
    """Add a running sum of each measure within the group, up to and including the current row.

    ``order`` lists ascending sort columns that uniquely identify a row within its group; null measures
    count as zero. The table is range-partitioned in that order. Each partition is summed independently
    and then offset by the group's total from the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("slice", spark_partition_id())
    )
    sum_exprs = {
        name: f"sum(coalesce({measure}, 0))" for name, measure in measures.items()
    }

    group_window = f"PARTITION BY {column_list(by)} ORDER BY slice"
    preceding_window = (
        f"{group_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets = (
        aggregate(
            partitioned,
            [*by, "slice"],
            *(f"{expr} AS {name}" for name, expr in sum_exprs.items()),
        )
        .selectExpr(
            *by,
            "slice",
            f"row_number() OVER ({group_window}) > 1 AS continues",
            *(
                f"sum({name}) OVER ({preceding_window}) AS carried_{name}"
                for name in sum_exprs
            ),
        )
        .filter("continues")
    )

    running_window = f"PARTITION BY {column_list(by)}, slice ORDER BY {column_list(order)} ROWS UNBOUNDED PRECEDING"
    # Safe to broadcast: only a partition's first group can need an offset, so there is at most one row per partition.
    return partitioned.join(broadcast(offsets), [*by, "slice"], "left").selectExpr(
        *map(quoted, df.columns),
        *(
            f"coalesce(carried_{name}, 0) + {expr} OVER ({running_window}) AS {name}"
            for name, expr in sum_exprs.items()
        ),
    )


def with_rank(df: DataFrame, by: Sequence[str], **sort_exprs: str) -> DataFrame:
    """Add an ascending rank for each expression: 1 plus the number of rows in the group with a smaller value."""
    rank_key, ranked = [*by, "level"], df
    for name, expr in sort_exprs.items():
        value_counts = aggregate(
            df.selectExpr(*by, f"{expr} AS level"), rank_key, "count(*) AS tied"
        )
        cumulative_counts = with_running_totals(
            value_counts, by, ["level"], reached="tied"
        )
        ranks = cumulative_counts.selectExpr(
            *rank_key, f"int(reached - tied + 1) AS {name}"
        )
        ranked = join_group_summary(
            ranked.selectExpr("*", f"{expr} AS level"), ranks, rank_key
        ).drop("level")
    return ranked


def with_distinct_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    window_rows: int,
    **measures: str,
) -> DataFrame:
    """Deduplicate rows and add running totals, optimized for a large table of mostly small groups.

    Groups of up to ``window_rows`` rows need a single shuffle and sort. Only larger ones use ``with_running_totals``.
    """
    small, large, _ = split_by_group_size(df, by, window_rows)
    results = (
        []
        if large is None
        else [
            with_running_totals(
                large.drop("group_rows").distinct(), by, order, **measures
            )
        ]
    )
    if small is not None:
        window = f"PARTITION BY {column_list(by)} ORDER BY {column_list(order)}"
        flagged = small.selectExpr(
            "*", f"row_number() OVER ({window}) = rank() OVER ({window}) AS is_first"
        )
        sum_exprs = (
            f"sum(coalesce({measure}, 0)) OVER ({window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, measure in measures.items()
        )
        results.append(
            flagged.filter("is_first").selectExpr("* EXCEPT (is_first)", *sum_exprs)
        )
    return union_by_name(results)
