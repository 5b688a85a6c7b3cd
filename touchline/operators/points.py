"""Pack feature vectors into blocks of bounded size, the input format for every model.

Most cohorts have a couple of dozen teams, but a skewed one may hold much of the table. A group that
fits in one task becomes a single block and is fitted in that task. A larger group is split into
multiple blocks, which the models process in passes that exchange only partial aggregates.

A block is a row with the group key in ``grp`` and one array per input column: ``member``
(the row key), ``vector`` and any passthrough columns, all sorted by ``member``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from touchline.functions.expressions import column_list, quoted, array_of_columns
from touchline.functions.formulas import FEATURES
from touchline.functions.udfs import call_kernel
from touchline.kernels import landmarks, pca
from touchline.keys import COHORT_KEY, TEAM_KEY
from touchline.operators.groups import (
    GroupSizes,
    aggregate,
    join_group_summary,
    broadcast_if_small,
    split_by_group_size,
    union_by_name,
    compute_task_count,
)
from touchline.session import materialize

MAX_TASK_ROWS = 8192
# Larger blocks reduce shuffle volume for pairwise algorithms without increasing memory use.
MAX_PAIRWISE_TASK_ROWS = 16_384
# Maximum number of block aggregates merged in one task. More blocks add levels to the aggregation tree.
FAN_IN = 32
CORESET_ROWS = 4096

SEED = 42
MATRIX_TYPE = "array<array<double>>"


@dataclass(frozen=True)
class PointBlocks:
    """Packed feature vectors: ``whole`` has one block per small group, ``split`` several per large group.

    ``task_rows`` also limits the size of any blocks that an algorithm builds itself.
    """

    by: list[str]
    features: list[str]
    whole: DataFrame | None
    split: DataFrame | None
    sizes: GroupSizes
    task_rows: int

    def combine(
        self,
        whole_fn: Callable[[DataFrame], DataFrame],
        split_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``whole_fn`` to ``whole`` and ``split_fn`` to ``split``, where present, and union the results."""
        branches = ((whole_fn, self.whole), (split_fn, self.split))
        return union_by_name(
            transform(blocks) for transform, blocks in branches if blocks is not None
        )

    def limited_to(self, task_rows: int) -> PointBlocks:
        """Return these points, repacked if a task would receive more than ``task_rows`` rows of a group."""
        if min(self.sizes.limit, self.sizes.largest) <= task_rows:
            return self
        blocks = union_by_name(df for df in (self.whole, self.split) if df is not None)
        return pack_points(
            unpack_blocks(blocks, "member", "vector"), self.by, self.features, task_rows
        )

    def named(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the original group key columns from ``grp``, followed by ``columns``."""
        return df.selectExpr(*(f"grp.{quoted(name)}" for name in self.by), *columns)

    def with_model(
        self, blocks: DataFrame, models: DataFrame, model_size: int
    ) -> DataFrame:
        """Join each large group's blocks to its model, which holds at most ``model_size`` values."""
        return join_group_summary(
            blocks,
            broadcast_if_small(models, self.sizes.large_groups, 16 * model_size),
            ["grp"],
        )

    def summed(self, blocks: DataFrame, partial_agg: Column) -> DataFrame:
        """Sum an array element-wise over each large group's blocks, in deterministic order, as ``total``."""
        return _tree_sum(blocks, partial_agg, self._levels()).select("grp", "total")

    def condensed(
        self, blocks: DataFrame, partial_agg: Column, merge_expr: Column
    ) -> DataFrame:
        """Tree-reduce the per-block results into ``parts``, leaving at most ``FAN_IN`` rows per group.

        ``merge_expr`` merges an array of partial results into one.
        """
        results = blocks.select("grp", "blocks", "block", partial_agg.alias("parts"))
        for _ in range(self._levels() - 1):
            results = collect_blocks(results, "parts").withColumn("parts", merge_expr)
        return results

    def pooled_sum(self, partial_agg: Column) -> np.ndarray:
        """Like ``summed``, but return the sum for pooled points on the driver. Collects at most ``FAN_IN`` arrays."""
        if self.by:
            raise ValueError("Only pooled points have a single sum")
        if self.split is None:
            sums = self.whole.select("block", partial_agg.alias("total"))
        else:
            sums = _tree_sum(self.split, partial_agg, self._levels() - 1).select(
                "block", "total"
            )
        return np.sum([total for _, total in sorted(sums.collect())], axis=0)

    def moments(self) -> DataFrame:
        """Compute each group's count, sums and sums of products, as ``total``."""
        partial_agg = call_kernel(pca.moments, "array<double>", "vector")
        return self.combine(
            lambda df: df.select("grp", partial_agg.alias("total")),
            lambda df: self.summed(df, partial_agg),
        )

    def coreset(self) -> DataFrame:
        """Sample a few thousand weighted vectors per large group for landmark selection."""
        # Groups that need fewer tree levels than the largest pass through unchanged once reduced to one block.
        sample_size = (
            f"if(blocks = 1, size(vector), {CORESET_ROWS} / least(blocks, {FAN_IN}))"
        )
        sample_schema = f"vector {MATRIX_TYPE}, weight array<double>"
        block_sample = call_kernel(
            landmarks.thin, sample_schema, "vector", "weight", sample_size, "block"
        )
        sample = self.split.selectExpr(
            "grp", "blocks", "block", "vector", "CAST(NULL AS array<double>) AS weight"
        )
        for _ in range(self._levels()):
            sample = collect_blocks(
                sample.withColumn("kept", block_sample), "kept"
            ).selectExpr(
                "grp",
                "blocks",
                "block",
                "flatten(kept.vector) AS vector",
                "flatten(kept.weight) AS weight",
            )
        return sample.select("grp", "vector", "weight")

    @property
    def split_tasks(self) -> int:
        """The number of tasks needed to process only the large groups."""
        return compute_task_count(self.split, self.sizes.most_large_rows)

    def _levels(self) -> int:
        depth = 1
        num_blocks = math.ceil(2 * self.sizes.largest / self.sizes.limit)
        while FAN_IN**depth < num_blocks:
            depth += 1
        return depth


def group_points(
    scores: DataFrame,
    by: Sequence[str] = COHORT_KEY,
    key: Sequence[str] = TEAM_KEY,
    features: Sequence[str] = FEATURES,
    carry: Sequence[str] = (),
    task_rows: int = MAX_TASK_ROWS,
) -> PointBlocks:
    """Pack a table into blocks for fitting one model per ``by`` group, or one pooled model if ``by`` is empty.

    ``key`` must uniquely identify a row, and the features must be finite. Each task receives at most
    roughly ``task_rows`` rows of any one group.
    """
    points = scores.selectExpr(
        f"struct({column_list(by) or '0 AS pooled'}) AS grp",
        f"struct({column_list(name for name in key if name not in by)}) AS member",
        f"{array_of_columns(features)} AS vector",
        *carry,
    )
    return pack_points(points, by, features, task_rows)


def pack_points(
    df: DataFrame, by: Sequence[str], features: Sequence[str], task_rows: int
) -> PointBlocks:
    """Pack rows that already have the columns ``grp``, ``member`` and ``vector``."""
    small, large, sizes = split_by_group_size(df, ["grp"], task_rows)
    if small is not None:
        small = materialize(
            pack_blocks(small.withColumn("block", lit(0)), ["grp"], sizes.tasks)
        )
    if large is not None:
        points = large.withColumn(
            "blocks", expr(block_count_expr("group_rows", task_rows))
        )
        # Exclude small groups from the partition count: each of a model's hundreds of passes runs a task per partition.
        num_tasks = compute_task_count(large, sizes.most_large_rows)
        large = materialize(
            pack_blocks(
                assign_blocks(points, "blocks"),
                ["grp", "group_rows", "blocks"],
                num_tasks,
            )
        )
    return PointBlocks(list(by), list(features), small, large, sizes, task_rows)


def block_count_expr(row_count_expr: str, task_rows: int) -> str:
    """Return a SQL expression for the block count. Blocks are half full on average to allow for uneven hashing."""
    return f"int(ceil(2 * {row_count_expr} / {task_rows}))"


def assign_blocks(df: DataFrame, num_blocks_expr: str) -> DataFrame:
    """Deterministically assign each row to one of ``num_blocks_expr`` blocks by hashing its key."""
    return df.withColumn(
        "block", expr(f"int(pmod(xxhash64(member), {num_blocks_expr}))")
    )


def pack_blocks(df: DataFrame, by: Sequence[str], num_tasks: int) -> DataFrame:
    """Group on ``by`` and ``block``, collecting the other columns into arrays with the same sort order."""
    fields = [name for name in df.columns if name not in (*by, "block")]
    assigned = df.withColumn(
        "task", expr(f"int(pmod(bigint(hash({column_list(by)})) + block, {num_tasks}))")
    )
    entries_expr = f"sort_array(collect_list(struct({column_list(fields)}))) AS entries"
    return aggregate(
        assigned.repartitionById(num_tasks, "task"),
        ["task", *by, "block"],
        entries_expr,
    ).selectExpr(*by, "block", *(f"entries.{quoted(name)}" for name in fields))


def unpack_blocks(
    blocks: DataFrame, *fields: str, keep: Sequence[str] = ("grp",)
) -> DataFrame:
    """Zip the array columns ``fields`` and explode them into one row per element."""
    return blocks.selectExpr(*keep, f"inline(arrays_zip({column_list(fields)}))")


def pair_blocks(
    queries: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    task_rows: int,
    num_tasks: int,
) -> DataFrame:
    """Return one row for each pair of query block and target block in the same ``by`` group.

    Array columns are prefixed with ``query_`` and ``target_``. Both block IDs are part of the
    join key, so the pairs of a large group are distributed across all tasks.
    """
    sides = {"query": queries, "target": targets}
    block_counts = aggregate(
        union_by_name(
            df.selectExpr(*by, f"'{side}' AS side") for side, df in sides.items()
        ),
        by,
        *(
            block_count_expr(f"count_if(side = '{side}')", task_rows)
            + f" AS {side}_blocks"
            for side in sides
        ),
    ).filter("query_blocks > 0 AND target_blocks > 0")
    join_key = [*by, "query_block", "target_block"]

    def replicate_blocks(side: str, other_side: str) -> DataFrame:
        assigned = assign_blocks(
            join_group_summary(sides[side], block_counts, by), f"{side}_blocks"
        )
        fields = (
            f"{name} AS {side}_{name}"
            for name in ["block", *sides[side].columns]
            if name not in by
        )
        blocks = pack_blocks(
            assigned, [*by, "query_blocks", "target_blocks"], num_tasks
        )
        other_block_expr = (
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block"
        )
        return blocks.selectExpr(*by, *fields, other_block_expr).repartition(
            num_tasks, *join_key
        )

    return replicate_blocks("query", "target").join(
        replicate_blocks("target", "query").hint("merge"), join_key
    )


def pair_stored_blocks(
    queries: DataFrame, targets: DataFrame, join_condition: str = "true"
) -> DataFrame:
    """Join materialized blocks on ``grp`` and the SQL predicate ``join_condition``.

    The other columns are prefixed with ``query_`` and ``target_``. Each task reads one materialized
    partition from each side, which avoids writing a copy of a block to disk for every pair.
    """
    left = queries.toDF(
        *(name if name == "grp" else f"query_{name}" for name in queries.columns)
    )
    right = targets.toDF(*(f"target_{name}" for name in targets.columns)).hint(
        "shuffle_replicate_nl"
    )
    return left.join(right, expr(f"grp = target_grp AND {join_condition}")).drop(
        "target_grp"
    )


def _tree_sum(blocks: DataFrame, partial_agg: Column, depth: int) -> DataFrame:
    sum_expr = f"reduce(slice(total, 2, {FAN_IN}), total[0], (so_far, part) -> zip_with(so_far, part, (l, r) -> l + r))"
    sums = blocks.select("grp", "blocks", "block", partial_agg.alias("total"))
    for _ in range(depth):
        sums = collect_blocks(sums, "total").withColumn("total", expr(sum_expr))
    return sums


def collect_blocks(blocks: DataFrame, column: str) -> DataFrame:
    """Collect ``column`` from each batch of ``FAN_IN`` blocks into an array, in block order."""
    parents = blocks.selectExpr(
        "grp",
        f"int(ceil(blocks / {FAN_IN})) AS blocks",
        f"int(block DIV {FAN_IN}) AS block",
        f"struct(block AS child, {column}) AS part",
    )
    return aggregate(
        parents,
        ["grp", "blocks", "block"],
        f"sort_array(collect_list(part)).{column} AS {column}",
    )
