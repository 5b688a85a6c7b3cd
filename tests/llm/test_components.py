import random

import numpy as np

from tests.llm import brute_force
from tests.llm.corpus import to_sorted_tuples
from touchline.llm.components import connected_components
from touchline.llm.kernels.arrays import argsort_hashes, label_components


def test_assigns_min_node_id_for_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(300, 700)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    edges_df = spark.createDataFrame([*edges, (7, None)], "one long, other long")
    expected = brute_force.min_component_ids(
        [node for edge in edges for node in edge], edges
    )
    assert to_sorted_tuples(connected_components(edges_df)) == to_sorted_tuples(
        [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_label_components_matches_brute_force():
    edges = np.random.default_rng(0).integers(0, 300, (220, 2))
    expected = brute_force.min_component_ids(list(range(300)), edges.tolist())
    assert label_components(300, *edges.T).tolist() == list(expected.values())


def test_argsort_is_stable_for_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 50, 1000).astype(np.uint64) + 2**63
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()
