from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
)
from touchline.llm.kernels.backtracking import BacktrackingEncoder
from touchline.llm.kernels.piece_model import SentencePieceModel
from touchline.llm.kernels.texts import as_bytes
from touchline.llm.kernels.word_memo import WordTokenCache
from touchline.llm.sentence_pieces import SentencePieceTokenizer

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "a",
    "aa",
    "=",
    "--",
    "*",
    "0",
    "é",
    "中",
    "𝔘",
]
texts = st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
)
# Mostly byte pieces, plus control pieces, spaces and both bytes of a two-byte UTF-8 character.
id_lists = st.lists(
    st.integers(0, 300) | st.sampled_from([1, 2, 35, 172, 198, 28705]), max_size=6
)

USER_DEFINED_PIECES = ["<turn>", "<turn>\n", "▁[TOOL]", "e=", "\n\n"]
marked_up_texts = st.lists(
    st.sampled_from([*FRAGMENTS, *USER_DEFINED_PIECES, "[TOOL]", "<turn"]), max_size=12
).map("".join)


def encode_proto_field(field_number: int, payload: bytes) -> bytes:
    """Encode a short length-delimited protobuf field. Appending it to a model adds a piece or overrides settings."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def with_user_defined_pieces(model: bytes) -> bytes:
    return model + b"".join(
        encode_proto_field(1, encode_proto_field(1, text.encode()) + bytes([3 << 3, 4]))
        for text in USER_DEFINED_PIECES
    )


def without_extra_spaces(model: bytes) -> bytes:
    return model + encode_proto_field(3, bytes([4 << 3, 1]))


def without_dummy_prefix(model: bytes) -> bytes:
    return model + encode_proto_field(3, bytes([3 << 3, 0]))


def without_byte_fallback(model: bytes) -> bytes:
    """Convert byte pieces (type 6) to control pieces (type 3) and disable byte_fallback (trainer spec field 35)."""
    type_prefix = b">\x15\0\0\0\0\x18"
    return model.replace(
        type_prefix + b"\x06", type_prefix + b"\x03"
    ) + encode_proto_field(2, b"\x98\x02\0")


def with_all_changes(model: bytes) -> bytes:
    return with_user_defined_pieces(
        without_extra_spaces(without_dummy_prefix(without_byte_fallback(model)))
    )


MODEL_VARIANTS = [
    with_user_defined_pieces,
    without_extra_spaces,
    without_dummy_prefix,
    without_byte_fallback,
]


@pytest.fixture(scope="module", params=[*MODEL_VARIANTS, with_all_changes])
def variant(request, piece_path):
    """Return the encoder and the reference SentencePiece processor for a model with modified settings."""
    model_proto = request.param(Path(piece_path).read_bytes())
    return BacktrackingEncoder(SentencePieceModel(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@pytest.fixture(scope="module")
def encoder(piece_path):
    return BacktrackingEncoder(SentencePieceModel(Path(piece_path).read_bytes()))


def test_edge_case_round_trip_matches_sentencepiece(spark, piece_path, piece_library):
    rows = [
        *make_edge_case_docs(),
        (1, " " * 5000),
        (2, "=" * 5001 + "-" * 777),
        *((doc_id, make_prose(50, doc_id)) for doc_id in range(3, 50)),
    ]
    tokenizer = SentencePieceTokenizer(spark, piece_path)
    docs = documents(spark, rows)
    encoded = [(doc_id, piece_library.encode(text or "")) for doc_id, text in rows]
    expected = [(doc_id, ids, piece_library.decode(ids)) for doc_id, ids in encoded]
    assert to_sorted_tuples(tokenizer.round_trip(docs)) == to_sorted_tuples(expected)
    assert to_sorted_tuples(
        tokenizer.decode(tokenizer.encode(docs))
    ) == to_sorted_tuples([(doc_id, text) for doc_id, _, text in expected])


def test_empty_input_returns_no_rows(spark, piece_path):
    assert (
        SentencePieceTokenizer(spark, piece_path)
        .round_trip(documents(spark, []))
        .count()
        == 0
    )


@settings(max_examples=400, deadline=None)
@given(batch=st.lists(texts, min_size=1, max_size=4))
def test_encoding_arbitrary_text_matches_sentencepiece(encoder, piece_library, batch):
    assert encoder.encode(pa.array(batch)).to_pylist() == [
        piece_library.encode(text) for text in batch
    ]


def test_encoding_concatenated_pieces_matches_sentencepiece(encoder, piece_library):
    pieces = list(encoder.model.ids)
    batch = [piece + pieces[i * 7919 % len(pieces)] for i, piece in enumerate(pieces)]
    assert encoder.encode(pa.array(batch)).to_pylist() == piece_library.encode(batch)


@settings(max_examples=400, deadline=None)
@given(batch=st.lists(id_lists, max_size=4))
def test_decoding_arbitrary_ids_matches_sentencepiece(encoder, piece_library, batch):
    decoded = encoder.model.decode(pa.array([*batch, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        *(piece_library.decode(ids) if ids else "" for ids in batch),
        "",
    ]


@settings(max_examples=200, deadline=None)
@given(
    batch=st.lists(texts | marked_up_texts, min_size=1, max_size=4),
    odd_ids=st.lists(id_lists, max_size=4),
)
def test_model_variants_match_sentencepiece(variant, batch, odd_ids):
    encoder, reference = variant
    encoded = [reference.encode(text) for text in batch]
    assert encoder.encode(pa.array([*batch, None])).to_pylist() == [*encoded, []]
    decoded = encoder.model.decode(pa.array(encoded + odd_ids, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids) if ids else "" for ids in encoded + odd_ids
    ]


@pytest.mark.parametrize("wrong", [-1, 32_000, None])
def test_decode_rejects_invalid_token_ids(encoder, wrong):
    with pytest.raises(ValueError, match="Token ids"):
        encoder.model.decode(pa.array([[5, wrong]], pa.list_(pa.int32())))


def test_rejects_non_bpe_model(piece_path):
    unigram_settings = encode_proto_field(2, bytes([3 << 3, 1]))
    with pytest.raises(ValueError, match="merges pairs"):
        SentencePieceModel(Path(piece_path).read_bytes() + unigram_settings)


@pytest.mark.parametrize(
    "capacity, asked_again",
    [(2**20, []), (0, [b"ab", b" c"])],
    ids=["with room", "when full"],
)
def test_cache_encodes_each_word_once_until_full(capacity, asked_again):
    cache_misses = []

    def encode_words(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordTokenCache(encode_words, capacity)
    batch = as_bytes(pa.array(["ab c c", "", "ab"]))
    for _ in range(2):
        assert cache.encode_texts(batch, batch.data == ord(" ")).to_pylist() == [
            list(b"ab c c"),
            [],
            list(b"ab"),
        ]
    assert cache_misses == [b"ab", b" c", *asked_again]
