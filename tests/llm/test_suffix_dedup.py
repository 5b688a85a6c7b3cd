import os
import random
import tracemalloc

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
)
from touchline.llm.kernels.induced_sorting import sort_suffixes
from touchline.llm.kernels.spill import DiskPriorityQueue, SpillWorkspace
from touchline.llm.occurrences import ChunkConfig
from touchline.llm.suffix_dedup import SuffixArrayDeduplicator


def make_repetitive_docs() -> Docs:
    base = make_prose(300, 1)
    passage = make_prose(60, 2)
    letters = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        *(replace_random_words(base, seed % 9, seed) for seed in range(12)),
        *(
            f"{make_prose(seed % 9, 10 + seed)} {passage} {make_prose(seed % 4, 50 + seed)}"
            for seed in range(30)
        ),
        *("a" * count for count in (49, 50, 51, 3000)),
        *(
            "ab" * 40,
            "ba" * 700,
            make_prose(30, 3) * 3,
            "é" * 24 + "ñ!",
            "?" + "é" * 24 + "ñ!",
        ),
    ]
    shuffled = list(zip(random.Random(0).sample(range(100, 1000), len(texts)), texts))
    # Boundary cases: repeats of 49 and 50 bytes, two adjacent repeats, and a string that spans two consecutive documents.
    boundary_texts = [
        letters,
        f"<{letters[:49]}>",
        f"<{letters[9:59]}>",
        letters[100:150] + letters[:50],
    ]
    return [
        *shuffled,
        *enumerate([*boundary_texts, "X" * 30, "Y" * 30, "X" * 30 + "Y" * 30]),
    ]


def collect_results(result_df) -> list[tuple]:
    return to_sorted_tuples(
        [
            (*row[:2], list(map(tuple, row.removed)), bytes(row.kept))
            for row in result_df.collect()
        ]
    )


def test_edge_cases_match_brute_force(spark):
    rows = [
        *make_repetitive_docs(),
        *make_edge_case_docs(),
        (9500, make_edge_case_docs()[5][1][-70_000:]),
    ]
    assert collect_results(
        SuffixArrayDeduplicator().remove_repeats(documents(spark, rows))
    ) == to_sorted_tuples(brute_force.remove_repeated_spans(rows))


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixArrayDeduplicator(
            shard_bytes=5000, memory_bytes=2**15, chunking=ChunkConfig(2**12, 3)
        ),
        SuffixArrayDeduplicator(window=7),
    ],
    ids=["dissolved shards and spilled queues", "short window"],
)
def test_non_default_settings_match_brute_force(spark, dedup):
    rows = make_repetitive_docs()
    expected = brute_force.remove_repeated_spans(rows, dedup.window)
    assert collect_results(
        dedup.remove_repeats(documents(spark, rows))
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert SuffixArrayDeduplicator().remove_repeats(documents(spark, [])).count() == 0


@settings(max_examples=150, deadline=None)
@given(
    unit=st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1, max_size=40).map(bytes),
    copies=st.integers(1, 5),
    cap=st.sampled_from([1, 4, 50, 255]),
    memory=st.sampled_from([256, 2**20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, unit, copies, cap, memory
):
    text = unit * copies
    workspace = SpillWorkspace(str(tmp_path_factory.getbasetemp() / "suffixes"), memory)
    positions, lcp_lengths = map(
        np.concatenate,
        zip(*sort_suffixes(np.frombuffer(text, np.uint8), 256, cap, workspace)),
    )
    suffixes = sorted((text[start:] for start in range(len(text))), reverse=True)
    assert [text[start:] for start in positions] == suffixes
    assert lcp_lengths.tolist() == [
        min(len(os.path.commonprefix(pair)), cap)
        for pair in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory_limit(tmp_path):
    text = np.frombuffer(make_prose(60_000, 1).encode(), np.uint8)

    def measure_checksum_and_peak_memory(memory_bytes: int) -> tuple[int, int]:
        checksum = offset = 0
        tracemalloc.start()
        for positions, lcp_lengths in sort_suffixes(
            text, 256, 50, SpillWorkspace(str(tmp_path), memory_bytes)
        ):
            checksum += int(
                (positions + lcp_lengths) @ (offset + np.arange(len(positions)))
            )
            offset += len(positions)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return checksum, peak_bytes

    (spilled_checksum, spilled_peak), (in_memory_checksum, in_memory_peak) = map(
        measure_checksum_and_peak_memory, (2**16, 2**30)
    )
    assert spilled_checksum == in_memory_checksum
    assert spilled_peak < in_memory_peak / 10
    assert not list(tmp_path.iterdir())


def test_priority_queue_spills_pages_to_disk_until_popped(tmp_path):
    queue = DiskPriorityQueue(1000, SpillWorkspace(str(tmp_path), 512))
    for priorities in np.random.default_rng(0).permutation(1000).reshape(20, 50):
        queue.push(priorities, priorities + 1)
    assert list(tmp_path.iterdir())
    popped = []
    while queue.remaining:
        popped += queue.pop().tolist()
    assert popped == list(range(1, 1001))
    assert not list(tmp_path.iterdir())
