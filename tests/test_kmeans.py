from functools import reduce

import numpy as np
import pytest

from tests import brute_force
from tests.builders import (
    make_blobs,
    make_df,
    to_sorted_pandas,
    make_feature_table,
    make_shuffled_df,
)
from tests.compare import assert_same_rows
from tests.plans import capture_plans
from touchline.functions.formulas import FEATURES
from touchline.kernels import kmeans as kernel
from touchline.kernels.kmeans import (
    DONE,
    MOVING,
    VectorBlock,
    KMeansSearch,
    PartialAggregate,
)
from touchline.kernels.lloyd import best_fits
from touchline.operators import lloyd
from touchline.operators.kmeans import fit_kmeans
from touchline.operators.points import group_points

COHORTS = {
    "large": make_blobs(600, centres=7, spread=1.5),
    "mostly copies": np.vstack(
        [np.repeat(make_blobs(3, seed=1), 100, axis=0), make_blobs(2, seed=2)]
    ),
    "only copies": np.repeat(make_blobs(3, seed=3), 80, axis=0),
    "ordinary": make_blobs(20, seed=4),
    "four distinct": make_blobs(4, seed=5)[[0, 1, 0, 2, 3, 3]],
    "three": make_blobs(3, seed=6),
}
IN_ONE_TASK, IN_BLOCKS = 1000, 100
parametrize_execution_modes = pytest.mark.parametrize(
    "task_rows", [IN_ONE_TASK, IN_BLOCKS], ids=["in one task", "in blocks"]
)


@parametrize_execution_modes
def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, task_rows):
    clustering = fit_kmeans(
        group_points(
            make_shuffled_df(spark, make_feature_table(COHORTS)), task_rows=task_rows
        )
    )
    members = to_sorted_pandas(clustering.members)
    centroids = clustering.centres.toPandas().sort_values("cluster")

    assert set(members.league) == {
        "large",
        "mostly copies",
        "ordinary",
        "four distinct",
    }
    for league, teams in members.groupby("league"):
        vectors = COHORTS[league]
        labels = teams.cluster.to_numpy()
        brute_force.assert_valid_clustering(vectors, labels, 4)
        means = brute_force.means(vectors, labels)
        np.testing.assert_allclose(
            centroids[centroids.league == league][FEATURES], means, atol=1e-9
        )
        np.testing.assert_allclose(
            teams.distance, np.linalg.norm(vectors - means[labels], axis=1), atol=1e-9
        )
        assert (teams.distance**2).sum() <= 1.02 * brute_force.best_inertia(
            vectors, 4, 20
        ) + 1e-9


@parametrize_execution_modes
def test_clusters_are_invariant_to_row_order_rounding_error_and_other_cohorts(
    spark, task_rows
):
    noisy_features = make_feature_table({"large": COHORTS["large"] * (1 + 2e-16)})
    input_dfs = [
        make_shuffled_df(spark, make_feature_table(COHORTS)),
        make_shuffled_df(spark, noisy_features, seed=1).repartition(3),
    ]
    first, second = (
        fit_kmeans(group_points(df, task_rows=task_rows)).members.where(
            "league = 'large'"
        )
        for df in input_dfs
    )
    assert_same_rows(first, second)


def test_task_size_does_not_affect_labels_of_overlapping_clusters(spark):
    df = make_shuffled_df(
        spark,
        make_feature_table({"L": make_blobs(1500, centres=9, spread=2.5), **COHORTS}),
    )
    single_task_df, distributed_df = (
        fit_kmeans(group_points(df, task_rows=limit)).members for limit in (2000, 80)
    )
    assert_same_rows(distributed_df, single_task_df)


def test_clusters_are_unchanged_when_search_state_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lloyd, "fits_broadcast", lambda *_: False)
    df = make_shuffled_df(
        spark, make_feature_table(COHORTS | {"large": make_blobs(120, spread=0.7)})
    )
    single_task_df, distributed_df = (
        fit_kmeans(group_points(df, task_rows=limit), starts=3).members
        for limit in (2000, 100)
    )
    assert_same_rows(distributed_df, single_task_df)


def test_iterations_do_not_broadcast_large_search_state(spark, monkeypatch):
    plans = capture_plans(monkeypatch, lloyd, "materialize_counting")
    df = make_shuffled_df(
        spark,
        make_feature_table(
            {league: make_blobs(40, centres=2, spread=0.01) for league in "AB"}
        ),
    )
    fit_kmeans(group_points(df, task_rows=30), k=2, starts=800)
    assert plans
    assert not any("Broadcast" in plan for plan in plans)


def run_search(search: KMeansSearch, vectors: np.ndarray, blocks: int) -> KMeansSearch:
    partitions = [VectorBlock(vectors[i::blocks]) for i in range(blocks)]
    while search.phase != DONE:
        search.advance(reduce(PartialAggregate.merged, map(search.survey, partitions)))
    return search


def test_restarts_are_partition_invariant_and_lowest_inertia_is_selected():
    vectors = make_blobs(4000, centres=9, spread=2.5)[[*range(4000), *[0] * 2000]]
    single_block, multi_block = (
        run_search(KMeansSearch([4, 9], starts=5, seed=1), vectors, blocks)
        for blocks in (1, 7)
    )
    np.testing.assert_array_equal(multi_block.borders, single_block.borders)
    np.testing.assert_allclose(multi_block.inertias, single_block.inertias, rtol=1e-12)
    inertias = [
        brute_force.inertia(vectors, labels)
        for labels in multi_block.labels(VectorBlock(vectors), multi_block.borders)
    ]
    np.testing.assert_allclose(
        inertias, multi_block.inertias.reshape(2, 5).min(axis=1), rtol=1e-6
    )


def test_empty_cluster_is_reseeded_at_farthest_point():
    search = KMeansSearch([2], 1, 0, phase=MOVING, borders=np.array([[[1.0], [99.0]]]))
    search.moving, search.inertias = np.arange(1), np.zeros(1)
    assert run_search(
        search, np.array([[0.0], [1.0], [2.0], [9.0]]), blocks=2
    ).means.ravel().tolist() == [1, 9]


def test_coreset_is_unaffected_by_a_larger_cohort(spark):
    cohorts = {"L": make_blobs(6000), "far larger": make_blobs(9000, seed=1)}
    feature_tables = [
        make_feature_table(cohorts),
        make_feature_table({"L": cohorts["L"]}),
    ]
    coresets = (
        group_points(make_shuffled_df(spark, features), task_rows=400).coreset()
        for features in feature_tables
    )
    first, second = (coreset.where("grp.league = 'L'").first() for coreset in coresets)
    assert first == second
    assert sum(first.weight) == pytest.approx(6000, rel=0.05)


def test_pooled_fit_over_many_blocks_isolates_outlier(spark):
    vectors = make_blobs(9000, centres=3)
    vectors[4321] += 60
    df = make_shuffled_df(
        spark, make_feature_table({"A": vectors[:5000], "B": vectors[5000:]})
    )
    labels = to_sorted_pandas(
        fit_kmeans(group_points(df, by=[], task_rows=200)).members
    ).cluster.to_numpy()

    brute_force.assert_valid_clustering(vectors, labels, 4)
    assert np.flatnonzero(labels == 3).tolist() == [4321]
    assert (labels == np.arange(9000) % 3).mean() > 0.99


@parametrize_execution_modes
def test_each_cohort_can_have_its_own_k(spark, task_rows):
    k_by_cohort = make_df(
        spark,
        "league string, season int, k int",
        [("large", 2024, 7), ("ordinary", 2024, 5)],
    )
    members = fit_kmeans(
        group_points(
            make_shuffled_df(spark, make_feature_table(COHORTS)), task_rows=task_rows
        ),
        k_by_cohort,
    ).members
    assert members.toPandas().groupby("league").cluster.nunique().to_dict() == {
        "large": 7,
        "ordinary": 5,
    }


def test_near_duplicate_vectors_leave_no_empty_clusters():
    vectors = np.ones((5, 3)) + np.arange(5)[:, None] * 1e-15
    _, _, labels, _ = best_fits(vectors, [4], starts=3, seed=1)
    assert set(labels[:, 0]) == {0, 1, 2, 3}


@pytest.mark.parametrize("league", COHORTS)
@pytest.mark.parametrize("spare", [0, 1])
def test_single_block_seeding_matches_iterative_seeding(league, spare, monkeypatch):
    block = VectorBlock(COHORTS[league])
    k_values = range(2, 16)
    params = {"starts": 10, "seed": 42, "spare": spare}
    iterative = KMeansSearch(k_values, **params)
    direct = KMeansSearch(k_values, **params)
    while iterative.phase < MOVING:
        iterative.advance(iterative.survey(block))

    monkeypatch.setattr(KMeansSearch, "_draw_seeds", None)
    assert best_fits(COHORTS[league], k_values, **params)[0] == iterative.ks
    direct.seed_from(block)
    np.testing.assert_array_equal(direct.borders, iterative.borders)


def test_centroid_padding_adds_little_overhead_on_large_blocks(monkeypatch):
    block = VectorBlock(make_blobs(4000, centres=7, spread=1.5))
    search = KMeansSearch(range(4, 16), starts=10, seed=42)
    while search.phase != MOVING:
        search.advance(search.survey(block))
    centroid_counts = []
    original_nearest = kernel._nearest

    def nearest_spy(points, centroids, penalties):
        centroid_counts.append(centroids[..., 0].size)
        return original_nearest(points, centroids, penalties)

    monkeypatch.setattr(kernel, "_nearest", nearest_spy)
    totals = search.survey(block).totals
    k_values = np.repeat(search.ks, 10)
    assert sum(centroid_counts) <= 1.1 * k_values.sum()
    for i in (0, 19, 119):
        labels = (
            np.square(block.points[:, None] - search.borders[i, : k_values[i]])
            .sum(-1)
            .argmin(1)
        )
        np.testing.assert_array_equal(
            totals[i, :, :-2],
            [block.points[labels == cluster].sum(0) for cluster in range(15)],
        )
