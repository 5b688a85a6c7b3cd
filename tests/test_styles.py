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
from touchline.functions.formulas import FEATURES
from touchline.operators.leagues import compute_league_style_mix
from touchline.operators.styles import (
    assign_to_centres,
    fit_kmeans_from_tags,
    predict_styles,
)

MEMBERS_SCHEMA = "league string, season int, team string, cluster int"


@pytest.mark.parametrize(
    "task_rows, steps",
    [(5000, 300), (200, 300), (200, 3)],
    ids=["in one task", "in blocks", "cut short"],
)
def test_tag_seeded_kmeans_matches_lloyd_reference(spark, task_rows, steps):
    vectors = make_blobs(1500, centres=5, spread=2.5)
    features = make_feature_table({"L": vectors}).assign(
        style_tag=np.resize(["wide", None, "deep", "high", None, "deep", "wide"], 1500)
    )
    tag_means = features.groupby("style_tag")[FEATURES].mean()
    labels, centroids = brute_force.lloyd(vectors, tag_means.to_numpy(), steps)

    result = to_sorted_pandas(
        fit_kmeans_from_tags(make_shuffled_df(spark, features), steps, task_rows)
    )
    assert result.style_cluster.tolist() == tag_means.index[labels].tolist()
    assert result.style_tag.tolist() == features.style_tag.tolist()
    np.testing.assert_allclose(
        result.distance, np.linalg.norm(vectors - centroids[labels], axis=1)
    )


def test_centroid_ties_are_broken_by_tag_order(spark):
    features = make_feature_table(
        {"L": np.array([[1.0] * 23, [-1.0] * 23] * 2)}
    ).assign(style_tag=["b", "b", "a", "a"])
    assert set(
        fit_kmeans_from_tags(make_shuffled_df(spark, features)).toPandas().style_cluster
    ) == {"a"}


def test_fit_and_predict_return_no_rows_without_tags(spark):
    teams = make_shuffled_df(
        spark, make_feature_table({"L": make_blobs(6)})
    ).selectExpr("*", "string(NULL) AS style_tag")
    assert fit_kmeans_from_tags(teams).collect() == []
    assert predict_styles(teams, teams).collect() == []


def test_one_tagged_team_per_style_is_enough_to_predict(spark):
    features = make_feature_table({"L": make_blobs(8, centres=2, spread=0.1)}).assign(
        style_tag=["a", "b", *[None] * 6]
    )
    teams = make_shuffled_df(spark, features)
    assert (
        to_sorted_pandas(predict_styles(teams, teams)).predicted_style.tolist()
        == ["a", "b"] * 4
    )


def test_stored_model_resolves_features_by_name(spark):
    centroids = make_df(
        spark, "y double, cluster int, x double", [(0.0, 1, 4.0), (0.0, 0, 0.0)]
    )
    teams = make_df(
        spark,
        "team string, x double, y double",
        [("near 1", 4.0, 3.0), ("between", 2.0, 0.0)],
    )
    assert_same_rows(
        assign_to_centres(teams, centroids).drop("x", "y"),
        [("near 1", 1, 3.0), ("between", 0, 2.0)],
    )


def members(spark, clusters_by_cohort: dict[tuple[str, int], str]):
    rows = [
        (*cohort, f"T{i}", int(cluster))
        for cohort, clusters in clusters_by_cohort.items()
        for i, cluster in enumerate(clusters)
    ]
    return make_df(spark, MEMBERS_SCHEMA, rows)


def test_style_mix_includes_styles_with_zero_teams(spark):
    style_mix = compute_league_style_mix(
        members(spark, {("A", 2024): "001", ("B", 2024): "0"})
    ).drop("season")
    assert_same_rows(
        style_mix,
        [
            ("A", 0, 3, 2, 2 / 3, 8 / 9),
            ("A", 1, 3, 1, 1 / 3, 4 / 3),
            ("B", 0, 1, 1, 1.0, 4 / 3),
            ("B", 1, 1, 0, 0.0, 0.0),
        ],
    )
