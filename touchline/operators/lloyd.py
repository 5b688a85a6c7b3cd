"""Distributed k-means for groups too large for one task, with the same result as a single-task fit.

Each iteration is one pass over the data that covers all large groups, values of k and initializations
together, whereas MLlib would need a series of jobs for each. The search state is a table with one
row per group. If it is small enough, it is updated on the driver, which saves a stage per iteration.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from touchline.functions.expressions import is_in, text
from touchline.functions.udfs import call_kernel
from touchline.kernels import lloyd as kernel
from touchline.operators.groups import aggregate, fits_broadcast, union_by_name
from touchline.operators.points import FAN_IN, MATRIX_TYPE, PointBlocks, collect_blocks
from touchline.session import materialize, materialize_counting

# Iterations per query plan. Materializing the state after each one would take longer than the iterations.
STEPS_PER_PLAN = 6
# If an iteration's partial aggregates may exceed this size, merge them to one per group before collecting.
FETCH_BYTES = 2**20

FIT_SCHEMA = f"ks array<int>, centres {MATRIX_TYPE}, labels array<array<int>>, distances {MATRIX_TYPE}"
_GROUP_KEY_EXPR = "to_json(grp)"


@dataclass(frozen=True)
class DistributedLloyd:
    """Fits k-means to the large groups of ``points``, each with at most ``centre_count`` centres across all fits."""

    points: PointBlocks
    centre_count: int

    def fit(self, groups: DataFrame, as_model: bool, **settings: int) -> DataFrame:
        """Return the blocks with a ``fit`` column for the ``ks`` of each ``grp`` in ``groups``."""
        initial_states = groups.select(
            "grp", call_kernel(kernel.begin, "binary", "ks", **settings).alias("search")
        )
        fits_on_driver = fits_broadcast(
            self.points.sizes.large_groups * FAN_IN, self._report_bytes
        )
        blocks = self._attach(
            self.points.split,
            (
                self._search_few(initial_states)
                if fits_on_driver
                else self._search_many(initial_states)
            ),
        )
        first_rows = call_kernel(
            kernel.first_rows, "array<int>", "vector", "search", as_model=as_model
        )
        block_first_members = blocks.withColumn("firsts", first_rows).selectExpr(
            "grp",
            "posexplode(transform(firsts, at -> get(member, at))) AS (centre, member)",
        )
        first_members = aggregate(
            block_first_members.filter("member IS NOT NULL"),
            ["grp", "centre"],
            "min(member) AS founder",
        )
        cluster_order = aggregate(
            first_members,
            ["grp"],
            "sort_array(collect_list(struct(founder, centre))).centre AS in_order",
        )
        fit_expr = call_kernel(
            kernel.label_block,
            FIT_SCHEMA,
            "vector",
            "search",
            "in_order",
            as_model=as_model,
        )
        return self._attach(blocks, materialize(cluster_order)).withColumn(
            "fit", fit_expr
        )

    @property
    def _report_bytes(self) -> int:
        return 16 * self.centre_count * len(self.points.features)

    def _search_few(self, states: DataFrame) -> DataFrame:
        states = materialize(states)
        active_states = {
            group_key: bytes(state)
            for group_key, state in states.selectExpr(
                _GROUP_KEY_EXPR, "search"
            ).collect()
        }
        finished_states = {}

        def compute_block_stats(vectors: np.ndarray, group_key: str) -> bytes:
            return kernel.survey(vectors, active_states[group_key], carry=False)

        while active_states:
            stats_expr = call_kernel(
                compute_block_stats, "binary", "vector", _GROUP_KEY_EXPR
            )
            partial_stats = self._reports(
                self.points.split.filter(
                    is_in(_GROUP_KEY_EXPR, map(text, active_states))
                ),
                stats_expr,
            )
            if len(active_states) * FAN_IN * self._report_bytes > FETCH_BYTES:
                partial_stats = collect_blocks(partial_stats, "parts").withColumn(
                    "parts", call_kernel(kernel.merge, "binary", "parts")
                )
            sorted_stats = sorted(
                partial_stats.selectExpr(_GROUP_KEY_EXPR, "block", "parts").collect()
            )
            for group_key, rows in groupby(sorted_stats, lambda row: row[0]):
                active_states[group_key], done = kernel.advance(
                    [row.parts for row in rows], active_states[group_key]
                )
                if done:
                    finished_states[group_key] = active_states.pop(group_key)
        return states.select(
            "grp",
            call_kernel(finished_states.get, "binary", _GROUP_KEY_EXPR).alias("search"),
        )

    def _search_many(self, states: DataFrame) -> DataFrame:
        stats_expr = call_kernel(kernel.survey, "binary", "vector", "search")
        update_expr = call_kernel(
            kernel.advance, "search binary, done boolean", "parts"
        )
        finished_states, num_active = [], True
        while num_active:
            for _ in range(STEPS_PER_PLAN):
                partial_stats = collect_blocks(
                    self._reports(self._with_searches(states), stats_expr), "parts"
                )
                states = partial_stats.withColumn("step", update_expr).select(
                    "grp", "step.*"
                )
            states, (num_active, num_done) = materialize_counting(
                states, "count_if(NOT done)", "count_if(done)"
            )
            if num_done or not num_active:
                finished_states.append(states.filter("done"))
            states = states.filter("NOT done")
        return union_by_name(finished_states)

    def _with_searches(self, states: DataFrame) -> DataFrame:
        """Join each block to its group's search state. A small state table is replicated through a shuffle.

        A broadcast would send all centres through the driver in each of hundreds of iterations.
        """
        if not fits_broadcast(self.points.sizes.large_groups, self._report_bytes):
            return self._attach(self.points.split, states)
        replicated_states = (
            states.selectExpr("grp AS searched", "search")
            .repartition(1)
            .hint("shuffle_replicate_nl")
        )
        return self.points.split.join(replicated_states, expr("grp = searched")).drop(
            "searched"
        )

    def _reports(self, blocks: DataFrame, stats_expr: Column) -> DataFrame:
        return self.points.condensed(
            blocks, stats_expr, call_kernel(kernel.merge, "binary", "parts")
        )

    def _attach(self, df: DataFrame, models: DataFrame) -> DataFrame:
        return self.points.with_model(
            df, models, self.centre_count * len(self.points.features)
        )
