import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
    words,
)
from touchline.llm import decontamination
from touchline.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from touchline.llm.kernels.spaced_seeds import MASKS

BENCHMARK_ITEMS = [
    " ".join(words(count, 5000 + count))
    for count in (7, 8, 11, 12, 13, 14, 15, 16, 17, 40)
]


@pytest.fixture
def benchmark(spark):
    items_df = documents(
        spark,
        [*enumerate(BENCHMARK_ITEMS), (9, BENCHMARK_ITEMS[9]), (20, None), (21, "")],
    )
    return items_df.withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("width, substitutions", [(16, 3), (14, 2), (12, 1), (8, 0)])
def test_spaced_seeds_tolerate_all_allowed_substitutions(width, substitutions):
    placements = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in MASKS
        for start in range(width - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(width), substitutions):
        assert any(
            seed_positions.isdisjoint(substituted_positions)
            for seed_positions in placements
        )


@pytest.mark.parametrize(
    "filter_bytes", [2**20, 8], ids=["roomy filter", "full filter"]
)
def test_contamination_flags_match_brute_force(
    spark, benchmark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    rng, rows = random.Random(0), []
    for doc_id in range(250):
        passage = replace_random_words(
            " ".join(rng.choice(BENCHMARK_ITEMS).split()[rng.choice((0, 0, 2)) :][:18]),
            doc_id % 5,
            doc_id,
        )
        rows.append(
            (
                doc_id,
                f"{make_prose(doc_id % 7, doc_id)} {passage} {make_prose(doc_id % 3, 300 + doc_id)}",
            )
        )
    expected = [
        (doc_id, any(brute_force.overlaps_item(text, item) for item in BENCHMARK_ITEMS))
        for doc_id, text in rows
    ]
    assert 50 < sum(flag for _, flag in expected) < 200
    flags_df = flag_contaminated(documents(spark, rows), benchmark)
    assert to_sorted_tuples(
        flags_df.select("doc_id", "contaminated")
    ) == to_sorted_tuples(expected)


def test_find_overlaps_ignores_case_and_punctuation(spark, benchmark):
    reformatted_item = (
        "“" + BENCHMARK_ITEMS[9].upper().replace(" ", ", ", 9).replace(" ", " — ") + "”"
    )
    item_tokens = BENCHMARK_ITEMS[7].split()
    rows = [
        (1, f"{make_prose(70_000, 1)} {reformatted_item}"),
        (2, " ".join(item_tokens[:8])),
        (3, " ".join(item_tokens[8:])),
    ]
    assert to_sorted_tuples(
        find_overlaps(documents(spark, rows), benchmark).drop("row_key")
    ) == [(1, 9, 70_000, 70_040)]


def test_edge_case_rows_are_checked_independently(spark, benchmark):
    contaminated_rows = [
        (None, BENCHMARK_ITEMS[9]),
        (9009, BENCHMARK_ITEMS[9]),
        (1, f"{BENCHMARK_ITEMS[9]} and {BENCHMARK_ITEMS[7]}"),
        (1, f"{BENCHMARK_ITEMS[9]} and {BENCHMARK_ITEMS[7]}"),
    ]
    docs = documents(spark, make_edge_case_docs() + contaminated_rows)
    expected_flagged = [
        (None, True, 1, 1, 40),
        (9009, True, 1, 1, 40),
        (1, True, 2, 2, 40),
        (1, True, 2, 2, 40),
    ]
    expected_clean = [(doc_id, False, 0, 0, 0) for doc_id, _ in make_edge_case_docs()]
    assert to_sorted_tuples(flag_contaminated(docs, benchmark)) == to_sorted_tuples(
        expected_flagged + expected_clean
    )
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == to_sorted_tuples(
        documents(spark, make_edge_case_docs())
    )


def test_item_with_null_id_flags_document_but_is_not_counted(spark):
    null_id_benchmark = documents(
        spark, [(None, BENCHMARK_ITEMS[9])]
    ).withColumnRenamed("doc_id", "item_id")
    assert to_sorted_tuples(
        flag_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[9])]), null_id_benchmark
        )
    ) == [(1, True, 0, 1, 40)]


def test_empty_corpus_or_benchmark_has_no_contamination(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEMS[9])]), benchmark.limit(0)
        ).count()
        == 1
    )
