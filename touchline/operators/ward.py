"""Ward's hierarchical clustering for every group of a table at once.

Reciprocal nearest neighbours are always merged, regardless of the order of other merges (Sumengen
et al., 2021). For a large group, each pass merges all such pairs until the clusters fit in one
task, which completes the hierarchy. The result is the same as merging one pair at a time.

A merge never reduces the distance to a third cluster, so a cluster's nearest neighbour remains
valid between passes unless either of the two has been merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from touchline.functions.expressions import TIE_DECIMALS
from touchline.functions.udfs import call_kernel
from touchline.kernels.ward import ward_levels
from touchline.operators.groups import (
    aggregate,
    join_group_summary,
    get_top_n_per_group,
)
from touchline.operators.neighbours import nearest_neighbours, with_weights
from touchline.operators.points import PointBlocks, pack_points, unpack_blocks
from touchline.session import materialize_step

CUT_LEVELS = (4, 3, 2)

_CLUSTER_KEY = ["grp", "member"]


def fit_ward_clusters(
    points: PointBlocks, levels: Sequence[int] = CUT_LEVELS
) -> DataFrame:
    """Return each row's ``cluster_of_<n>`` label for a cut at n clusters, for every n in ``levels``.

    Clusters are numbered by their first member. Groups with fewer rows than the highest level are omitted.
    """
    if points.task_rows < 2 * max(levels):
        raise ValueError(
            f"A task must hold at least {2 * max(levels)} rows to cut at {max(levels)} clusters"
        )

    def cluster_whole_groups(blocks: DataFrame) -> DataFrame:
        cuts = call_kernel(
            ward_levels,
            "array<array<int>>",
            "vector",
            "weight",
            levels=list(levels),
            decimals=TIE_DECIMALS,
        )
        return unpack_blocks(
            with_weights(blocks).withColumn("cuts", cuts).filter("cuts IS NOT NULL"),
            "member",
            "cuts",
        )

    def cluster_split_groups(_: DataFrame) -> DataFrame:
        clusters, assignments = _reduce_large_groups(
            points, last_merges=max(levels) - 1
        )
        return join_group_summary(
            assignments, cluster_whole_groups(clusters), _CLUSTER_KEY
        ).selectExpr("grp", "origin AS member", "cuts")

    label_exprs = (f"cuts[{i}] AS cluster_of_{level}" for i, level in enumerate(levels))
    return points.named(
        points.combine(cluster_whole_groups, cluster_split_groups),
        "member.*",
        *label_exprs,
    )


def _reduce_large_groups(
    points: PointBlocks, last_merges: int
) -> tuple[DataFrame, DataFrame]:
    """Return one block of weighted clusters per large group, and each ``origin`` row's cluster assignment."""
    clusters = unpack_blocks(with_weights(points.split), "member", "vector", "weight")
    assignments = clusters.selectExpr("grp", "member", "member AS origin")
    centre_exprs = ", ".join(
        f"sum(vector[{i}] * weight) / sum(weight)" for i in range(len(points.features))
    )

    # Merge duplicate vectors in a dedicated pass; otherwise only one pair of them would merge per pass.
    representatives = aggregate(clusters, ["grp", "vector"], "min(member) AS neighbour")
    duplicates = join_group_summary(
        clusters, representatives, ["grp", "vector"]
    ).filter("member != neighbour")
    merges = _select_merge_pairs(
        materialize_step(
            duplicates.selectExpr(*_CLUSTER_KEY, "neighbour", "0D AS compared")
        ),
        last_merges,
    )
    links = None
    while True:
        merges = materialize_step(merges)
        assignments = materialize_step(_relabel_merged_clusters(assignments, merges))
        clusters = materialize_step(
            aggregate(
                _relabel_merged_clusters(clusters, merges),
                _CLUSTER_KEY,
                f"array({centre_exprs}) AS vector",
                "sum(weight) AS weight",
            )
        )
        packed = pack_points(clusters, points.by, points.features, points.task_rows)
        if packed.split is None:
            return packed.whole, assignments
        links = _find_nearest_clusters(replace(packed, whole=None), links, merges)
        merges = (
            _select_merge_pairs(links, last_merges)
            .groupBy(*_CLUSTER_KEY, "joins")
            .count()
            .filter("count = 2")
            .drop("count")
        )


def _find_nearest_clusters(
    clusters: PointBlocks, previous_links: DataFrame | None, merges: DataFrame
) -> DataFrame:
    """Find each cluster's nearest neighbour, reusing the ``previous_links`` unaffected by ``merges``."""
    find_neighbours = partial(nearest_neighbours, clusters, 1, decimals=TIE_DECIMALS)
    if previous_links is None:
        return materialize_step(find_neighbours())
    merged_clusters = merges.selectExpr(
        "grp", "explode(array(member, joins)) AS member"
    )
    valid_links = join_group_summary(
        previous_links, clusters.split.select("grp").distinct(), ["grp"], "left_semi"
    )
    for endpoint_col in ("member", "neighbour"):
        valid_links = join_group_summary(
            valid_links,
            merged_clusters.toDF("grp", endpoint_col),
            ["grp", endpoint_col],
            "left_anti",
        )
    return materialize_step(find_neighbours(known=valid_links).unionByName(valid_links))


def _select_merge_pairs(links: DataFrame, last_merges: int) -> DataFrame:
    """Convert links to merge pairs that map the larger ID (``member``) to the smaller (``joins``).

    Each group's longest links are excluded because they may belong to the final merges, which
    determine the cuts and must happen in order.
    """
    pairs = links.select("grp", "member", "neighbour", "compared")
    order_by = "compared DESC, least(member, neighbour) DESC, greatest(member, neighbour) DESC, member"
    longest_links = get_top_n_per_group(pairs, ["grp"], order_by, 2 * last_merges)
    return pairs.join(longest_links, _CLUSTER_KEY, "left_anti").selectExpr(
        "grp",
        "greatest(member, neighbour) AS member",
        "least(member, neighbour) AS joins",
    )


def _relabel_merged_clusters(df: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        join_group_summary(df, merges, _CLUSTER_KEY, "left")
        .withColumn("member", coalesce("joins", "member"))
        .drop("joins")
    )
