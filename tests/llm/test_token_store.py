import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
)
from touchline.llm.files import tokenizer_path
from touchline.llm.kernels.addressable_codes import WIDTHS, AddressableCodes, encode
from touchline.llm.kernels.byte_bpe import TextEncoder
from touchline.llm.token_store import TokenStore

ROWS = [
    *make_edge_case_docs(),
    *((doc_id, make_prose(doc_id % 60, doc_id)) for doc_id in range(200)),
]
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    "　",
    "a",
    "'s",
    "'",
    "1",
    "é",
    ".",
]
texts = st.text(max_size=20) | st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=20
).map("".join)


@pytest.fixture(scope="module")
def store(spark, byte_path, tmp_path_factory):
    store = TokenStore(spark, str(tmp_path_factory.mktemp("tokens") / "store"))
    store.write(documents(spark, ROWS), byte_path, block_bytes=4096)
    return store


@pytest.fixture(scope="module")
def encoder(byte_path):
    return TextEncoder(Path(byte_path).read_bytes())


def test_documents_are_stored_contiguously_in_id_order(store, byte_library):
    stored_rows = store.documents().orderBy("start").collect()
    expected = [
        (doc_id, [*byte_library.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in ROWS
    ]
    assert to_sorted_tuples(
        [(row.doc_id, row.ids) for row in stored_rows]
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in ROWS if row[0] is not None),
    ]
    assert [row.start for row in stored_rows] == np.cumsum(
        [0, *(len(row.ids) for row in stored_rows[:-1])]
    ).tolist()
    checksums = [
        (row.doc_id, row.start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in stored_rows
    ]
    assert to_sorted_tuples(store.checksums()) == to_sorted_tuples(checksums)


def test_tokens_support_random_access_by_position(spark, store):
    tokens = [
        token
        for row in store.documents().orderBy("start").collect()
        for token in row.ids
    ]
    valid_positions = [*range(0, len(tokens), 97), len(tokens) - 1]
    positions_df = spark.createDataFrame(
        [(pos,) for pos in [*valid_positions, 0, -1, len(tokens), None]],
        "position long",
    )
    assert store.blocks().count() > 5
    assert to_sorted_tuples(store.tokens_at(positions_df)) == to_sorted_tuples(
        [(pos, tokens[pos]) for pos in set(valid_positions)]
    )


def test_ignores_orphan_file_from_failed_task(store):
    checksums_before = to_sorted_tuples(store.checksums())
    Path(store.path, "codes", "000000-abandoned.dac").write_bytes(b"DAC1 cut short")
    assert to_sorted_tuples(store.checksums()) == checksums_before


def test_write_fails_if_store_exists(spark, store, byte_path):
    with pytest.raises(FileExistsError):
        store.write(documents(spark, ROWS[:1]), byte_path)


def test_empty_input_creates_empty_store(spark, byte_path, tmp_path):
    empty_store = TokenStore(spark, (tmp_path / "store").as_uri())
    empty_store.write(documents(spark, []), byte_path)
    assert empty_store.documents().count() == 0


@settings(max_examples=400, deadline=None)
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer_on_full_text(
    encoder, byte_library, batch
):
    expected = [
        byte_library.encode(text, add_special_tokens=False).ids for text in batch
    ]
    assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    batch = ["Hello  World\n", make_prose(50, 1), ""]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            batch, add_special_tokens=False
        )
    ]
    assert (
        TextEncoder(Path(path).read_bytes()).encode(pa.array(batch)).to_pylist()
        == expected
    )


@pytest.mark.parametrize("widths", [WIDTHS, (1, 2, 1, 4, 8, 8, 8)])
@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 20_000])
def test_addressable_codes_round_trip_values_of_all_bit_lengths(widths, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    codes = AddressableCodes(encode(values, widths))
    indices = rng.permutation(count)
    assert len(codes) == count
    np.testing.assert_array_equal(codes.values(), values)
    np.testing.assert_array_equal(codes.at(indices), values[indices])


def test_small_values_encode_with_low_overhead():
    assert len(encode(np.append(np.arange(100_000) % 256, 2**32 - 1))) < 1.15 * 100_000
