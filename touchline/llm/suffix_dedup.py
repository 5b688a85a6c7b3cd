"""Cross-document exact substring deduplication using external-memory suffix arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    octet_length,
    sort_array,
    xxhash64,
)

from touchline.llm.batches import Columns, select_id_and_text, map_groups, map_slices
from touchline.llm.files import qualify_path
from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    run_bounds,
)
from touchline.llm.kernels.induced_sorting import MAX_PREFIX
from touchline.llm.kernels.repeats import (
    merge_spans,
    find_minimizer_runs,
    find_repeated_spans,
)
from touchline.llm.kernels.spill import SpillWorkspace
from touchline.llm.kernels.texts import (
    as_bytes,
    binary_array,
    flatten_lists,
    list_array,
)
from touchline.llm.occurrences import (
    ChunkConfig,
    TextKeys,
    SharedKeys,
    map_with_shared_keys,
)
from touchline.llm.rows import with_row_key
from touchline.operators.groups import join_group_summary
from touchline.session import materialize_step, new_scratch_path

# Also split passages before about 1 in N minimizers, so copies of a text get the same boundaries and deduplicate.
_PASSAGE_SPLIT_INTERVAL = 24
_MAX_PASSAGE_LENGTH = 1024
_SORT_BATCH_BYTES = 4 * 2**20
_PASSAGE_BOUNDS_SCHEMA = "doc_id long, row_key long, starts array<long>, sizes array<long>, shards array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class SuffixArrayDeduplicator:
    """Removes every byte covered by a ``window``-byte substring that also occurs in a document with a smaller id.

    A single suffix array over the whole corpus cannot be distributed across tasks, so the corpus
    is first partitioned into shards such that no match crosses a shard boundary:

    1. Identical substrings share a minimizer, so a substring whose minimizer is in no other row is unique.
       The rest are grouped into passages, sharded by the first document containing their minimizers.
    2. Identical passages are deduplicated before sorting. A shard larger than ``shard_bytes`` is
       exploded into individual substrings, which are resharded by their own hash.
    3. Each task sorts the suffixes of its shards by external induced sorting. Queues and arrays
       larger than ``memory_bytes`` spill to the shared directory.

    The result is exact. Substrings are matched against the original input, may overlap, and never
    cross documents; repeats within a single document are kept. Null text is treated as empty, and
    long texts are never truncated. Rows with the same id are not deduplicated against each other,
    and rows with a null id pass through without affecting other rows. All other columns are
    ignored, regardless of name. Empty input produces no rows.
    """

    window: int = 50
    shard_bytes: int = 64 * 2**20
    memory_bytes: int = 64 * 2**20
    chunking: ChunkConfig = ChunkConfig(text_bytes=6 * 2**20)

    def __post_init__(self) -> None:
        if not 0 < self.window <= MAX_PREFIX:
            raise ValueError(
                f"The window must be from 1 to {MAX_PREFIX} bytes, not {self.window}"
            )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` byte spans and ``kept`` bytes.

        ``kept`` is binary because a span may end inside a multibyte character.
        """
        spark = docs.sparkSession
        extract_keys = partial(_extract_minimizer_keys, window=self.window)
        compute_bounds = partial(_compute_passage_bounds, window=self.window)
        docs_with_id = docs.filter("doc_id IS NOT NULL")
        raw_bounds = map_with_shared_keys(
            docs_with_id,
            extract_keys,
            compute_bounds,
            _PASSAGE_BOUNDS_SCHEMA,
            self.chunking,
            as_filter=True,
        )
        passage_bounds = materialize_step(raw_bounds.distinct())
        # Both joins against the texts are in one plan and use the same join keys, so they share one shuffle.
        texts = with_row_key(select_id_and_text(docs))
        passages = map_slices(
            _join_on_row_key(texts, passage_bounds, "inner"),
            _extract_passages,
            "doc_id long, row_key long, start long, shard long, passage binary",
        )

        space = SpillWorkspace(
            qualify_path(spark, new_scratch_path(spark, "suffixes")), self.memory_bytes
        )
        sizes_by_shard = passage_bounds.selectExpr(
            "inline(arrays_zip(shards, sizes)) AS (shard, size)"
        ).groupBy("shard")
        oversized_shards = materialize_step(
            sizes_by_shard.agg(F.sum("size").alias("size")).filter(
                col("size") > self.shard_bytes
            )
        )
        spans = self._repeats(
            passages,
            space,
            None if oversized_shards.isEmpty() else oversized_shards.select("shard"),
        )
        agg_exprs = (collect_list(name).alias(f"{name}s") for name in ("start", "end"))
        spans_by_row = spans.groupBy("doc_id", "row_key").agg(*agg_exprs)
        return map_slices(
            _join_on_row_key(texts, spans_by_row, "left").drop("row_key"),
            _remove_spans,
            _RESULT_SCHEMA,
        )

    def _repeats(
        self,
        passages: DataFrame,
        space: SpillWorkspace,
        oversized_shards: DataFrame | None,
    ) -> DataFrame:
        """Return one row per duplicate span: its passage's identifying columns and the span's ``start`` and ``end``."""
        digest = xxhash64("shard", "passage").alias("digest")
        distinct_passages = passages.groupBy("shard", "passage").agg(
            F.min("doc_id").alias("doc_id"), digest
        )
        sortable_passages = (
            distinct_passages
            if oversized_shards is None
            else join_group_summary(
                distinct_passages, oversized_shards, ["shard"], "left_anti"
            )
        )
        find_spans = partial(_find_duplicate_spans, window=self.window, space=space)
        output_schema = "shard long, digest long, first_id long, offsets array<long>, limits array<long>"
        duplicate_spans = map_groups(
            sortable_passages, ["shard"], find_spans, output_schema, _SORT_BATCH_BYTES
        )
        if oversized_shards is not None:
            duplicate_spans = duplicate_spans.unionByName(
                self._by_string(
                    join_group_summary(
                        distinct_passages, oversized_shards, ["shard"], "left_semi"
                    ),
                    space,
                )
            )

        occurrences = passages.select(
            "*", digest, octet_length("passage").cast("long").alias("size")
        ).drop("passage")
        spans_expr = "if(doc_id > first_id, array(struct(0L AS offsets, size AS limits)), arrays_zip(offsets, limits))"
        passthrough_columns = [
            name
            for name in passages.columns
            if name not in ("start", "shard", "passage")
        ]
        joined = join_group_summary(occurrences, duplicate_spans, ["shard", "digest"])
        return joined.selectExpr(
            *passthrough_columns, "start", f"inline({spans_expr}) AS (offset, reach)"
        ).selectExpr(
            *passthrough_columns, "start + offset AS start", "start + reach AS end"
        )

    def _by_string(
        self, distinct_passages: DataFrame, space: SpillWorkspace
    ) -> DataFrame:
        """Compute the equivalent of ``_find_duplicate_spans`` by treating each substring as its own passage."""
        parent_passages = distinct_passages.selectExpr(
            "shard AS whole_shard", "digest AS whole_digest", "doc_id", "passage"
        )
        substrings = (
            parent_passages.withColumn(
                "start",
                expr(f"explode(sequence(0L, length(passage) - {self.window}L))"),
            )
            .withColumn(
                "passage", expr(f"substring(passage, int(start) + 1, {self.window})")
            )
            .withColumn("shard", xxhash64("passage"))
        )
        spans = self._repeats(substrings, space, None).unionByName(
            parent_passages.drop("passage"), allowMissingColumns=True
        )
        agg_exprs = (sort_array(collect_list(name)) for name in ("start", "end"))
        spans_by_passage = spans.groupBy("whole_shard", "whole_digest", "doc_id").agg(
            *agg_exprs
        )
        return spans_by_passage.toDF("shard", "digest", "first_id", "offsets", "limits")


def _join_on_row_key(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    renamed = other.withColumnsRenamed({"doc_id": "other_id", "row_key": "other_key"})
    return texts.join(
        renamed, expr("doc_id <=> other_id AND row_key = other_key"), how
    ).drop("other_id", "other_key")


def _extract_minimizer_keys(texts: pa.Array, window: int) -> TextKeys:
    """Return one key per minimizer run. Its note is twice the substring count, plus 1 if a passage must start there."""
    runs, hashes = find_minimizer_runs(as_bytes(texts), window)
    notes = 2 * (runs.ends - runs.starts) + (
        hashes.astype(np.uint16) % _PASSAGE_SPLIT_INTERVAL == 0
    )
    return TextKeys(
        hashes,
        np.searchsorted(runs.rows, np.arange(len(texts) + 1)),
        notes.astype(np.uint32),
    )


def _compute_passage_bounds(chunk: SharedKeys, window: int) -> Columns:
    """Return the start, size and shard of every passage, for each row with shared minimizers."""
    rows, key_indices = chunk.rows(), chunk.places
    substring_offsets = lengths_to_bounds(chunk.notes >> 1)
    runs = run_bounds(
        rows,
        key_indices - np.arange(len(key_indices)),
        chunk.first_ids,
        np.cumsum(chunk.notes[key_indices] & 1),
    )
    first_indices = runs[:-1]
    run_starts = substring_offsets[key_indices[first_indices]]
    run_ends = substring_offsets[key_indices[runs[1:] - 1] + 1]

    passage_counts = -(-(run_ends - run_starts) // _MAX_PASSAGE_LENGTH)
    starts, first_indices = concat_ranges(
        run_starts, passage_counts, _MAX_PASSAGE_LENGTH
    ), np.repeat(first_indices, passage_counts)
    sizes = (
        np.minimum(np.repeat(run_ends, passage_counts) - starts, _MAX_PASSAGE_LENGTH)
        + window
        - 1
    )
    starts -= substring_offsets[chunk.bounds[rows[first_indices]]]
    bounds = run_bounds(rows[first_indices])
    output_rows = rows[first_indices[bounds[:-1]]]
    list_columns = (
        list_array(values, bounds)
        for values in (starts, sizes, chunk.first_ids[first_indices])
    )
    return chunk.doc_ids.take(output_rows), chunk.row_keys[output_rows], *list_columns


def _extract_passages(
    ids: pa.Array,
    texts: pa.Array,
    keys: pa.Array,
    starts: pa.Array,
    sizes: pa.Array,
    shards: pa.Array,
) -> Columns:
    data, bounds = as_bytes(texts)
    (offsets, row_bounds), (lengths, _) = flatten_lists(starts), flatten_lists(sizes)
    rows = segment_ids(row_bounds)
    passages = binary_array(
        data[concat_ranges(bounds[rows] + offsets, lengths)], lengths_to_bounds(lengths)
    )
    return ids.take(rows), keys.take(rows), offsets, shards.flatten(), passages


def _find_duplicate_spans(
    batch: pa.RecordBatch, _: list[slice], window: int, space: SpillWorkspace
) -> Iterator[Columns]:
    """Find duplicate spans with one suffix sort over many shards, which is safe because shards share no substrings."""
    spans = find_repeated_spans(
        as_bytes(batch["passage"]), batch["doc_id"].to_numpy(), window, space
    )
    bounds = np.searchsorted(spans.rows, np.arange(len(batch) + 1))
    offsets = list_array(spans.starts, bounds)
    limits = list_array(spans.ends, bounds)
    yield batch["shard"], batch["digest"], batch["doc_id"], offsets, limits


def _remove_spans(
    ids: pa.Array, texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Columns:
    data, bounds = as_bytes(texts)
    (span_starts, row_bounds), (span_ends, _) = flatten_lists(starts), flatten_lists(
        ends
    )
    padded_bounds = bounds + np.arange(len(bounds))
    row_offsets = padded_bounds[segment_ids(row_bounds)]
    spans = merge_spans(
        span_starts + row_offsets, span_ends + row_offsets, padded_bounds
    )
    span_bounds = np.searchsorted(spans.rows, np.arange(len(bounds)))

    keep_mask = np.ones(len(data), bool)
    keep_mask[
        concat_ranges(bounds[spans.rows] + spans.starts, spans.ends - spans.starts)
    ] = False
    kept_bytes = binary_array(
        data[keep_mask],
        bounds - lengths_to_bounds(spans.ends - spans.starts)[span_bounds],
    )
    removed_spans = list_array(
        pa.StructArray.from_arrays([spans.starts, spans.ends], ["start", "end"]),
        span_bounds,
    )
    return ids, np.diff(bounds), removed_spans, kept_bytes
