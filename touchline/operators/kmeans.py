"""k-means clustering for all groups of a DataFrame at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from touchline.functions.expressions import column_list, quoted
from touchline.functions.udfs import call_kernel
from touchline.kernels.lloyd import best_fits
from touchline.operators.groups import aggregate
from touchline.operators.lloyd import FIT_SCHEMA, DistributedLloyd
from touchline.operators.points import SEED, PointBlocks, unpack_blocks

DEFAULT_NUM_CLUSTERS = 4
DEFAULT_NUM_STARTS = 20


@dataclass(frozen=True)
class KMeansResult:
    """The result of ``fit_kmeans``, still packed in blocks."""

    points: PointBlocks
    blocks: DataFrame

    @property
    def members(self) -> DataFrame:
        """Each row's assigned ``cluster`` and its ``distance`` to that cluster's centre."""
        assignments = unpack_blocks(self.blocks, "member", "cluster", "distance")
        return self.points.named(assignments, "member.*", "cluster", "distance")

    @property
    def centres(self) -> DataFrame:
        """The centre of each ``cluster``, with one column per feature."""
        group_centres = aggregate(self.blocks, ["grp"], "any_value(centres) AS centres")
        cluster_centres = group_centres.selectExpr(
            "grp", "posexplode(centres) AS (cluster, centre)"
        )
        feature_exprs = (
            f"centre[{i}] AS {quoted(name)}"
            for i, name in enumerate(self.points.features)
        )
        return self.points.named(cluster_centres, "cluster", *feature_exprs)


def fit_kmeans(
    points: PointBlocks,
    k: int | DataFrame = DEFAULT_NUM_CLUSTERS,
    starts: int = DEFAULT_NUM_STARTS,
    seed: int = SEED,
    as_model: bool = False,
) -> KMeansResult:
    """Cluster each group that has at least k distinct vectors, keeping the best of ``starts`` initializations.

    ``k`` is an integer, or a DataFrame with each group's ``k``. Clusters are numbered in order of their
    first member, and centres are the cluster means. With ``as_model``, the few rows that are closer to
    another centre are reassigned to it, matching predictions from the stored centres. Every run uses
    all rows, and the clusters are the same whether a group is fitted in one task or across many.
    """

    def with_k_values(df: DataFrame) -> DataFrame:
        if isinstance(k, int):
            return df.selectExpr("*", f"array({k}) AS ks")
        return df.join(
            k.selectExpr(f"struct({column_list(points.by)}) AS grp", "array(k) AS ks"),
            "grp",
        )

    fit_params = {"as_model": as_model, "starts": starts, "seed": seed}

    def fit_small_groups(blocks: DataFrame) -> DataFrame:
        return with_k_values(blocks).withColumn(
            "fit", call_kernel(best_fits, FIT_SCHEMA, "vector", "ks", **fit_params)
        )

    def fit_large_groups(blocks: DataFrame) -> DataFrame:
        max_k = (
            k if isinstance(k, int) else k.selectExpr("coalesce(max(k), 0)").first()[0]
        )
        return DistributedLloyd(points, starts * max_k).fit(
            with_k_values(blocks.select("grp").distinct()), **fit_params
        )

    fitted = points.combine(fit_small_groups, fit_large_groups).filter(
        "fit IS NOT NULL"
    )
    result_exprs = (
        "flatten(fit.labels) AS cluster",
        "flatten(fit.distances) AS distance",
        "fit.centres",
    )
    return KMeansResult(points, fitted.selectExpr("grp", "member", *result_exprs))
