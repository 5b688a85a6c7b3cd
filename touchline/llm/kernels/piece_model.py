"""Parse the vocabulary and settings of a SentencePiece model file and use them to decode token ids."""

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.kernels.texts import as_bytes, binary_array, flatten_lists

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6
_BPE_MODEL_TYPE = 2

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieceModel:
    """A SentencePiece BPE model whose normalization only affects spaces.

    Other models are rejected to avoid producing encodings that differ from the sentencepiece library's.
    ``ids`` and ``scores`` cover the normal pieces, with the space marker replaced by a literal space.
    ``fixed_ids`` holds the user-defined pieces, which are never split or merged, and ``byte_ids`` is
    empty unless the model uses byte fallback.
    """

    def __init__(self, model_proto: bytes) -> None:
        fields = list(_iter_proto_fields(model_proto))
        pieces = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self.dummy_prefix = bool(normalizer.get(_DUMMY_PREFIX, 1))
        self._squeezes_spaces = bool(normalizer.get(_SQUEEZE_SPACES, 1))
        self._read_pieces(
            pieces, trainer.get(_UNKNOWN_SURFACE, " \N{DOUBLE QUESTION MARK} ".encode())
        )

        requirements = {
            "merges pairs": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "rewrites no characters": not (
                normalizer.get(_CHARACTER_MAP) or denormalizer.get(_CHARACTER_MAP)
            ),
            "marks spaces before words": normalizer.get(_ESCAPE_SPACES, 1)
            and not trainer.get(_SPACE_AS_SUFFIX),
            "has no unmarked space in a piece": not any(
                b" " in piece[_TEXT] for piece in pieces
            ),
            "has no unused pieces": _UNUSED not in self._types,
            "has each character of its pieces as a piece": set("".join(self.ids))
            <= self.ids.keys() | self.fixed_ids,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(
                f"Only a SentencePiece model is supported that {' and '.join(unmet)}"
            )

    def _read_pieces(self, pieces: list[dict], unknown_surface: bytes) -> None:
        self.ids, self.scores, self.fixed_ids, self.byte_ids = {}, {}, {}, {}
        self._types = np.array(
            [piece.get(_TYPE, _NORMAL) for piece in pieces], np.uint8
        )
        self.unknown_id = int(np.argmax(self._types == _UNKNOWN))
        surfaces = []
        for piece_id, (piece, piece_type) in enumerate(
            zip(pieces, self._types.tolist())
        ):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            surface = text.encode()
            if piece_type == _NORMAL:
                self.ids[text] = piece_id
                (self.scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
            elif piece_type == _USER_DEFINED:
                self.fixed_ids[text] = piece_id
            elif piece_type == _BYTE:
                surface = bytes.fromhex(text[3:-1])
                self.byte_ids[surface[0]] = piece_id
            else:
                surface = unknown_surface if piece_type == _UNKNOWN else b""
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.large_binary())

        # Decoding strips the space prepended by the encoder from the first piece that produces output.
        is_strippable = np.isin(self._types, (_NORMAL, _USER_DEFINED)) & (
            self.dummy_prefix or self._squeezes_spaces
        )
        self._loses_space = is_strippable & [
            surface.startswith(b" ") for surface in surfaces
        ]
        is_extra_space = (
            is_strippable
            & self._squeezes_spaces
            & [surface == b" " for surface in surfaces]
        )
        self._is_silent = (self._types == _CONTROL) | is_extra_space

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Replace space markers with spaces, and remove extra spaces if the model is configured to."""
        if not self._squeezes_spaces:
            return pc.replace_substring(texts, SPACE_MARK, " ")
        collapsed = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        return pc.ascii_rtrim(pc.replace_substring(collapsed, SPACE_MARK, " "), " ")

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. A null list decodes to an empty string."""
        ids, bounds = flatten_lists(id_lists)
        if not ((ids >= 0) & (ids < len(self._types))).all():
            raise ValueError(
                f"Token ids must be integers from 0 to {len(self._types) - 1}"
            )
        types = self._types[ids]
        data, offsets = as_bytes(self._surfaces.take(ids))
        visible_tokens = np.append(np.flatnonzero(~self._is_silent[ids]), len(ids))
        first_visible = np.minimum(
            visible_tokens[np.searchsorted(visible_tokens, bounds[:-1])], bounds[1:]
        )
        starts = offsets[first_visible]
        ends = offsets[bounds[1:]]
        has_visible = first_visible < bounds[1:]
        starts[has_visible] += self._loses_space[ids[first_visible[has_visible]]]
        # Split at control pieces so that byte pieces on either side never combine into one character.
        split_offsets = np.unique(
            np.concatenate(([0], starts, ends, offsets[:-1][types == _CONTROL]))
        )
        parts = [
            _decode_utf8(part) for part in binary_array(data, split_offsets).to_pylist()
        ]
        spans = zip(
            np.searchsorted(split_offsets, starts).tolist(),
            np.searchsorted(split_offsets, ends).tolist(),
        )
        return pa.array(
            ["".join(parts[start:end]) for start, end in spans], pa.string()
        )


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 128:
        value |= (message[offset] - 128) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
