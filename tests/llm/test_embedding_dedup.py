import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force
from tests.llm.corpus import to_sorted_tuples
from touchline.llm.embedding_dedup import find_near_duplicate_vectors
from touchline.llm.kernels.cross_polytope import (
    CrossPolytope,
    hadamard_transform,
    normalize_vectors,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_edge_case_vectors() -> list[tuple]:
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(40, 64)))
    dense_cluster = make_vectors_at_cosine(np.repeat(base[:1], 90, axis=0), 0.9903, rng)
    chain = [
        math.cos(0.15 * step) * np.eye(64)[0] + math.sin(0.15 * step) * np.eye(64)[1]
        for step in range(9)
    ]
    vectors = np.vstack(
        [
            base,
            3 * make_vectors_at_cosine(base, 0.9805, rng),
            make_vectors_at_cosine(base, 0.9795, rng),
            dense_cluster,
            chain,
        ]
    )
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    duplicate = base[1].tolist()
    invalid_vectors = [
        None,
        [],
        [0.0] * 64,
        [None, *duplicate[1:]],
        [math.nan, *duplicate[1:]],
        [math.inf, *duplicate[1:]],
    ]
    return [
        *rows,
        *((500 + i, duplicate, 1) for i in range(60)),
        *((600 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (700, duplicate, 2),
            (701, duplicate, None),
            (702, duplicate, None),
            (None, duplicate, 1),
        ],
        *[
            (703, [1.0, 2.0, 3.0], 1),
            (704, [1e30, 2e30, 3.1e30], 1),
            (705, [1.0, 2.0, 3.0, 0.0], 1),
        ],
        *[
            (706, base[2].tolist(), 3),
            (706, base[2].tolist(), 3),
            (707, base[3].tolist(), 1),
            (707, duplicate, 2),
        ],
    ]


@pytest.mark.parametrize(
    "block_rows", [512, 16], ids=["whole buckets", "buckets in blocks"]
)
def test_link_counts_and_components_match_brute_force(spark, block_rows):
    rows = make_edge_case_vectors()
    conflicting_columns = {
        name: lit("x") for name in ("copies", "bucket", "n_links", "kept", "comparable")
    }
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    assert to_sorted_tuples(
        find_near_duplicate_vectors(vectors_df, block_rows=block_rows)
    ) == to_sorted_tuples(brute_force.vector_components(rows))


def test_empty_input_returns_no_rows(spark):
    result_df = find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA))
    assert (result_df.columns, result_df.count()) == (
        ["vec_id", "n_links", "component_id", "kept"],
        0,
    )


def test_pairs_at_threshold_collide_and_orthogonal_pairs_rarely_do():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_vectors(rng.normal(size=(3000, 64)))
    base_buckets, near_buckets, far_buckets = map(
        CrossPolytope().buckets,
        (
            unit_vectors,
            make_vectors_at_cosine(unit_vectors, 0.98, rng),
            make_vectors_at_cosine(unit_vectors, 0.0, rng),
        ),
    )

    def find_collisions(other_buckets: np.ndarray) -> np.ndarray:
        return (base_buckets[:, :, :1] == other_buckets).any(axis=2) | (
            other_buckets[:, :, :1] == base_buckets
        ).any(axis=2)

    assert find_collisions(near_buckets).any(axis=1).all()
    assert np.prod(1 - find_collisions(near_buckets).mean(axis=0)) < 1e-5
    assert (
        find_collisions(near_buckets).mean()
        > 1.5 * (base_buckets[:, :, 0] == near_buckets[:, :, 0]).mean()
    )
    assert find_collisions(far_buckets).mean() < 1e-3


@pytest.mark.parametrize(
    "threshold, count, length",
    [
        (0.98, 10, 64),
        (0.98, 10**10, 64),
        (0.98, 10**6, 300),
        (0.9, 10**4, 64),
        (1, 1, 2),
    ],
)
def test_tuned_lsh_has_sparse_buckets_and_low_false_negative_rate(
    threshold, count, length
):
    lsh = CrossPolytope.tuned(threshold, count, length)
    rng = np.random.default_rng(2)
    unit_vectors = normalize_vectors(rng.normal(size=(1000, length)))
    base_buckets = lsh.buckets(unit_vectors)
    near_buckets = lsh.buckets(make_vectors_at_cosine(unit_vectors, threshold, rng))
    collisions = (
        (base_buckets[:, :, :1] == near_buckets)
        | (near_buckets[:, :, :1] == base_buckets)
    ).any(axis=2)
    assert collisions.any(axis=1).all()
    assert np.prod(1 - collisions.mean(axis=0)) < 2e-5
    assert (2 * max(length, 64)) ** lsh.hashes > 10 * count


def test_finds_all_pairs_at_lower_threshold(spark):
    rng = np.random.default_rng(3)
    unit_vectors = normalize_vectors(rng.normal(size=(300, 64)))
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate(
            [*unit_vectors, *make_vectors_at_cosine(unit_vectors, 0.851, rng)]
        )
    ]
    expected = [(vec_id, 1, vec_id % 300, vec_id < 300) for vec_id in range(600)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.85)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("threshold", [0.2, 0, 1.5])
def test_rejects_unsupported_threshold(spark, threshold):
    with pytest.raises(ValueError, match="cosine"):
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA), threshold)


def test_fast_hadamard_transform_matches_matrix_multiplication():
    matrix = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    values = np.random.default_rng(0).normal(size=(16, 5))
    np.testing.assert_allclose(
        hadamard_transform(values.copy()), matrix @ values, atol=1e-12
    )
