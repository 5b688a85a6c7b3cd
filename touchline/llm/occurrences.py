"""Find the other documents that contain each of a document's keys.

A corpus has about as many shingles as words, and most occur once. Shuffling them as Spark rows would
move many times the size of the text. Instead, each chunk of documents sends one lookup request per
distinct key, batched into compressed messages, and receives responses only for shared keys. A hot key
in a third of all documents therefore costs one record per chunk. The texts are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from touchline.kernels.hashing import mix64
from touchline.llm.batches import (
    Columns,
    select_id_and_text,
    map_large_groups,
    map_partitions,
    slice_batches,
)
from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    argsort_hashes,
    segment_ids,
    run_bounds,
)
from touchline.llm.kernels.parcels import Cells, compress_records, decompress_records
from touchline.llm.rows import with_row_key

# ``home`` is the chunk's routing address, ``place`` the position of the key's first occurrence in the chunk,
# and ``row`` the row of that occurrence. ``holders`` and ``signature`` cover the chunk's other rows with that key.
_REQUEST_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("home", "u8"),
        ("first_id", "i8"),
        ("signature", "u8"),
        ("place", "u4"),
        ("row", "u2"),
        ("holders", "u2"),
    ]
)
_RESPONSE_DTYPE = np.dtype(
    [
        ("home", "u8"),
        ("first_id", "i8"),
        ("signature", "u8"),
        ("holders", "i8"),
        ("place", "u4"),
    ]
)
# Chunk state needed to apply the responses: row metadata and the positions of duplicate keys.
_ROW_DTYPE = np.dtype(
    [
        ("home", "u8"),
        ("doc_id", "i8"),
        ("row_key", "i8"),
        ("keys", "i8"),
        ("has_no_id", "?"),
    ]
)
_DUPLICATE_DTYPE = np.dtype([("place", "u4"), ("first_place", "u4")])
_MESSAGE_SCHEMA = "cell long, records binary, ledger array<binary>"
_MAX_CHUNK_ROWS = 2**16 - 1


class ChunkConfig(NamedTuple):
    """The bytes of text a task processes at once, and the maximum number of messages it splits their keys into."""

    text_bytes: int = 4 * 2**20
    fan_out: int = 1024


class TextKeys(NamedTuple):
    """The 64-bit keys of a batch of texts, with per-text offsets and optional 32-bit metadata per key."""

    keys: np.ndarray
    bounds: np.ndarray
    notes: np.ndarray = np.zeros(0, np.uint32)


class SharedKeys(NamedTuple):
    """A chunk's rows and corpus-wide statistics for the keys they share with other rows, sorted by ``places``.

    Two keys have equal ``signatures`` if and only if they occur in the same set of rows.
    """

    doc_ids: pa.Array
    row_keys: np.ndarray
    bounds: np.ndarray
    notes: np.ndarray
    places: np.ndarray
    holders: np.ndarray
    first_ids: np.ndarray
    signatures: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each shared key."""
        return segment_ids(np.searchsorted(self.places, self.bounds))


def map_with_shared_keys(
    docs: DataFrame,
    extract: Callable[[pa.Array], TextKeys],
    conclude: Callable[[SharedKeys], Columns],
    output_schema: str,
    chunk_config: ChunkConfig = ChunkConfig(),
    as_filter: bool = False,
) -> DataFrame:
    """Compute corpus-wide statistics for the keys from ``extract`` and apply ``conclude`` to each chunk.

    ``as_filter`` cuts the shuffle size by a quarter for callers that verify the texts afterwards:
    ``holders`` and ``signatures`` are 0, and keys are truncated, which causes occasional collisions.
    """
    keyed_df = with_row_key(select_id_and_text(docs))
    (total_bytes,) = keyed_df.agg(
        F.sum(octet_length("text") + _ROW_DTYPE.itemsize)
    ).first()
    min_cells = max(
        math.ceil((total_bytes or 0) / chunk_config.text_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    cells = Cells.at_least(min_cells, chunk_config.fan_out)
    key_bits = (
        min(max((total_bytes or 0).bit_length() + 8, 40), 64) if as_filter else None
    )

    def route_remaining_hops(
        parcels: DataFrame, dtype: np.dtype, address: str
    ) -> DataFrame:
        for hop in range(1, cells.hops):
            parcels = map_large_groups(
                parcels,
                "cell",
                partial(_route_messages, cells, dtype, address, hop),
                _MESSAGE_SCHEMA,
            )
        return parcels

    # Sort so that chunk boundaries are deterministic across task retries.
    sorted_df = keyed_df.sortWithinPartitions("doc_id", "row_key")
    requests = map_partitions(
        sorted_df,
        partial(_emit_key_requests, cells, extract, chunk_config.text_bytes, key_bits),
        _MESSAGE_SCHEMA,
    )
    resolve_requests = partial(_resolve_key_requests, cells, as_filter)
    responses = map_large_groups(
        route_remaining_hops(requests, _REQUEST_DTYPE, "key"),
        "cell",
        resolve_requests,
        _MESSAGE_SCHEMA,
    )
    return map_large_groups(
        route_remaining_hops(responses, _RESPONSE_DTYPE, "home"),
        "cell",
        partial(_apply_key_responses, conclude),
        output_schema,
    )


def _emit_key_requests(
    cells: Cells,
    extract: Callable[[pa.Array], TextKeys],
    text_bytes: int,
    key_bits: int | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[Columns]:
    capped_batches = (
        batch.slice(start, _MAX_CHUNK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _MAX_CHUNK_ROWS)
    )
    for chunk_index, chunk in enumerate(slice_batches(capped_batches, text_bytes)):
        chunk_address = mix64(
            np.array([TaskContext.get().partitionId() << 32 | chunk_index])
        ).item()
        text_keys = extract(chunk["text"])
        if key_bits:
            text_keys = text_keys._replace(
                keys=text_keys.keys & 2**64 - 2 ** (64 - key_bits)
            )
        rows = _build_records(
            _ROW_DTYPE,
            doc_id=chunk["doc_id"].fill_null(0).to_numpy(),
            has_no_id=chunk["doc_id"].is_null().to_numpy(zero_copy_only=False),
            row_key=chunk["row_key"].to_numpy(),
            keys=np.diff(text_keys.bounds),
            home=chunk_address,
        )
        requests, duplicates = _build_key_requests(
            text_keys, rows["doc_id"], chunk_address
        )
        if key_bits:
            requests["row"] = requests["signature"] = 0
        yield _build_message_rows(
            *cells.send(requests, "key", cells.cell_of(chunk_address), 0)
        )
        yield [cells.cell_of(chunk_address)], [None], [
            [
                compress_records(rows),
                compress_records(duplicates),
                compress_records(text_keys.notes),
            ]
        ]


def _build_key_requests(
    text_keys: TextKeys, doc_ids: np.ndarray, chunk_address: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one request per distinct key in a chunk, and the duplicate positions. ``doc_ids`` must be ascending."""
    row_indices = segment_ids(text_keys.bounds)
    order = argsort_hashes(text_keys.keys)
    key_bounds = run_bounds(text_keys.keys[order])
    duplicate_selector = np.ones(len(order), bool)
    duplicate_selector[key_bounds[:-1]] = False
    duplicate_selector = np.flatnonzero(duplicate_selector)
    duplicate_positions = order[duplicate_selector]
    first_positions = order[
        key_bounds[np.searchsorted(key_bounds, duplicate_selector) - 1]
    ]

    all_positions = np.arange(len(row_indices))
    requests = _build_records(
        _REQUEST_DTYPE,
        key=text_keys.keys,
        home=chunk_address,
        first_id=doc_ids[row_indices],
        place=all_positions,
        row=row_indices,
    )
    is_new_row = (
        row_indices[duplicate_positions] != row_indices[order[duplicate_selector - 1]]
    )
    np.add.at(requests["holders"], first_positions[is_new_row], 1)
    np.add.at(
        requests["signature"],
        first_positions[is_new_row],
        _hash_rows(
            np.uint64(chunk_address), row_indices[duplicate_positions[is_new_row]]
        ),
    )
    position_order = np.argsort(duplicate_positions)
    duplicates = _build_records(
        _DUPLICATE_DTYPE,
        place=duplicate_positions[position_order],
        first_place=first_positions[position_order],
    )
    return requests.take(np.delete(all_positions, duplicate_positions)), duplicates


def _route_messages(
    cells: Cells, dtype: np.dtype, address: str, hop: int, parcels: pa.Table
) -> Iterator[Columns]:
    yield _build_message_rows(
        *cells.send(_contents(parcels, dtype), address, parcels["cell"][0].as_py(), hop)
    )
    yield from _forward_chunk_state(parcels)


def _resolve_key_requests(
    cells: Cells, as_filter: bool, parcels: pa.Table
) -> Iterator[Columns]:
    requests = _contents(parcels, _REQUEST_DTYPE)
    keys = requests["key"].copy()
    order = argsort_hashes(keys)
    request_counts = np.diff(run_bounds(keys[order]))
    requests = requests.take(
        order[
            np.repeat(request_counts > 1, request_counts)
            | (requests["holders"] > 0)[order]
        ]
    )

    key_bounds = run_bounds(requests["key"])

    def aggregate_over_key(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(reducer.reduceat(values, key_bounds[:-1]), np.diff(key_bounds))

    first_ids = aggregate_over_key(np.minimum, requests["first_id"])
    responses = _build_records(
        _RESPONSE_DTYPE,
        home=requests["home"],
        place=requests["place"],
        first_id=first_ids,
    )
    if not as_filter:
        responses["holders"] = aggregate_over_key(
            np.add, requests["holders"].astype(np.int64) + 1
        )
        responses["signature"] = aggregate_over_key(
            np.add,
            requests["signature"] + _hash_rows(requests["home"], requests["row"]),
        )
    # Adjacent keys in a text usually occur in the same documents, so this sort order compresses well.
    responses = responses.take(np.argsort(responses["home"] << 32 | responses["place"]))
    yield _build_message_rows(
        *cells.send(responses, "home", parcels["cell"][0].as_py(), 0)
    )
    yield from _forward_chunk_state(parcels)


def _apply_key_responses(
    conclude: Callable[[SharedKeys], Columns], parcels: pa.Table
) -> Iterator[Columns]:
    responses = _contents(parcels, _RESPONSE_DTYPE)
    for chunk_state in parcels["ledger"].drop_null().to_pylist():
        rows, duplicates, key_metadata = (
            decompress_records([payload], dtype)
            for payload, dtype in zip(
                chunk_state, (_ROW_DTYPE, _DUPLICATE_DTYPE, np.uint32)
            )
        )
        bounds = lengths_to_bounds(rows["keys"])
        chunk_response_indices = np.flatnonzero(responses["home"] == rows["home"][0])
        response_lookup = np.full(bounds[-1], -1)
        response_lookup[responses["place"][chunk_response_indices]] = (
            chunk_response_indices
        )
        response_lookup[duplicates["place"]] = response_lookup[
            duplicates["first_place"]
        ]
        shared_positions = np.flatnonzero(response_lookup >= 0)
        key_stats = (
            responses[name][response_lookup[shared_positions]]
            for name in ("holders", "first_id", "signature")
        )
        doc_ids = pa.array(rows["doc_id"].copy(), mask=rows["has_no_id"].copy())
        yield conclude(
            SharedKeys(
                doc_ids,
                rows["row_key"].copy(),
                bounds,
                key_metadata,
                shared_positions,
                *key_stats
            )
        )


def _hash_rows(chunk_addresses: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Hash each row's location in the corpus; the sum of the hashes identifies a set of rows."""
    return mix64(chunk_addresses + row_indices.astype(np.uint64))


def _build_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def _contents(parcels: pa.Table, dtype: np.dtype) -> np.ndarray:
    return decompress_records(parcels["records"].drop_null().to_pylist(), dtype)


def _build_message_rows(cells: list[int], records: list[bytes]) -> Columns:
    return cells, records, [None] * len(cells)


def _forward_chunk_state(parcels: pa.Table) -> Iterator[Columns]:
    return (
        batch.columns
        for batch in parcels.filter(parcels["ledger"].is_valid()).to_batches()
    )
