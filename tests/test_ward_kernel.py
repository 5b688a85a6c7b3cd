"""Tests for the computational cost of Ward hierarchical clustering within a single block."""

import numpy as np
import pytest

from tests.builders import make_blobs
from touchline.kernels import ward


def cluster_all_levels(vectors: np.ndarray) -> np.ndarray:
    count = len(vectors)
    return ward.ward_levels(
        vectors, 1 + np.arange(count) % 2, levels=list(range(count, 0, -1)), decimals=9
    )


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the number of clusters passed to each nearest-neighbour search."""
    cluster_counts = []
    original_search = ward._nearest_later

    def search_spy(index, centroids, *args):
        cluster_counts.append(len(centroids))
        return original_search(index, centroids, *args)

    monkeypatch.setattr(ward, "_nearest_later", search_spy)
    return cluster_counts


@pytest.mark.parametrize(
    "vectors", [make_blobs(24), np.random.default_rng(0).integers(0, 3, (60, 3)) / 10]
)
def test_small_group_yields_same_hierarchy_without_neighbour_search(
    vectors, searched, monkeypatch
):
    cost_matrix_result = cluster_all_levels(vectors)
    assert not searched
    monkeypatch.setattr(ward, "TABLE_ROWS", 0)
    np.testing.assert_array_equal(cost_matrix_result, cluster_all_levels(vectors))


def test_neighbour_search_excludes_merged_clusters(searched):
    cluster_all_levels(make_blobs(400))
    assert searched[0] == 400 and searched[-1] == 2
