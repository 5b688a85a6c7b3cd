import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    Docs,
    documents,
    replace_random_words,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
    words,
)
from touchline.kernels.hashing import mix64
from touchline.llm.jaccard_join import JaccardJoin
from touchline.llm.kernels.divide_skip import split_posting_lists, find_first_match
from touchline.llm.kernels.parcels import Cells, decompress_records
from touchline.llm.occurrences import ChunkConfig


def make_similar_docs() -> Docs:
    base_text = make_prose(200, 1)
    other_text = make_prose(120, 2)
    boilerplate = make_prose(60, 3)
    tokens = words(400, 4)
    texts = [
        *(replace_random_words(base_text, seed % 7, seed) for seed in range(70)),
        *(
            replace_random_words(
                replace_random_words(other_text, 2, seed % 9), 1, 20 + seed % 5
            )
            for seed in range(45)
        ),
        *[other_text.replace("a", "A").replace(" ", "\t ")] * 3,
        *(
            f"{boilerplate} {make_prose(3 + seed % 12, 100 + seed)}"
            for seed in range(30)
        ),
        *(" ".join(tokens[start : start + 104]) for start in range(0, 120, 10)),
        # Threshold boundary: a full text, one with exactly 80% of its shingles, and one with a shingle fewer.
        *(
            " ".join(words(104, 5)[word_slice])
            for word_slice in (slice(104), slice(84), slice(21, 104))
        ),
        *[
            "one two",
            "ONE two",
            "one two three",
            "two one",
            "É a",
            "é a",
            "a a a a a a a",
            "a a a a a",
        ],
    ]
    return list(zip(random.Random(0).sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_rows=6, chunking=ChunkConfig(2**15, 4)),
        JaccardJoin(2, 55, block_rows=10),
    ],
    ids=["defaults", "small blocks and several hops", "other parameters"],
)
def test_components_match_brute_force(spark, join):
    rows = make_similar_docs() + make_edge_case_docs()
    expected = brute_force.jaccard_components(rows, join.words, join.percent)
    assert to_sorted_tuples(
        join.components(documents(spark, rows))
    ) == to_sorted_tuples(expected)


def test_keeps_one_row_per_component(spark):
    text = make_prose(100, 1)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 0)),
        (2, replace_random_words(text, 1, 0)),
        (4, None),
        (5, None),
        (None, text),
        (6, "a"),
    ]
    deduplicated_df = JaccardJoin().keep_one(documents(spark, rows))
    assert to_sorted_tuples(deduplicated_df) == to_sorted_tuples(
        documents(spark, rows[2:])
    )


def test_empty_input_returns_no_rows(spark):
    result_df = JaccardJoin().components(documents(spark, []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_shingles", "component_id"],
        0,
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        JaccardJoin(percent=0)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 15), min_size=1).map(sorted), st.integers(1, 4)
        ),
        max_size=12,
    ),
    st.dictionaries(st.integers(0, 15), st.integers(1, 14), min_size=1),
)
def test_divide_skip_finds_first_candidate_meeting_overlap_threshold(
    posting_lists, min_overlaps
):
    candidates = sorted(min_overlaps)
    matches = (
        candidate
        for candidate in candidates
        if sum(weight for postings, weight in posting_lists if candidate in postings)
        >= min_overlaps[candidate]
    )
    short_lists, long_lists = split_posting_lists(
        posting_lists, min(min_overlaps.values())
    )
    assert find_first_match(
        short_lists,
        long_lists,
        candidates,
        [min_overlaps[candidate] for candidate in candidates],
    ) == next(matches, None)


def test_routes_records_to_target_cells_with_bounded_fan_out():
    cells = Cells.at_least(100, max_fan_out=5)
    records = mix64(np.arange(5000)).view([("key", "u8")])
    partitions = [(77, records)]
    for hop in range(cells.hops):
        batches = [
            cells.send(partition, "key", cell, hop) for cell, partition in partitions
        ]
        assert max(len(targets) for targets, _ in batches) <= 5
        partitions = [
            (cell, decompress_records([payload], records.dtype))
            for batch in batches
            for cell, payload in zip(*batch)
        ]
    cell_by_key = {
        key: cell for cell, partition in partitions for key in partition["key"].tolist()
    }
    assert cell_by_key == {key: cells.cell_of(key) for key in records["key"].tolist()}
