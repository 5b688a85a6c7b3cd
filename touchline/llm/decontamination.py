"""Detect benchmark contamination in training documents, allowing for token substitutions."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, count_distinct, count_if

from touchline.llm.batches import Columns, map_slices, valid_utf8_text
from touchline.llm.kernels.spaced_seeds import (
    CONTEXT_OFFSETS,
    bloom_positions,
    passing,
    extract_seeds,
    verify_seed_hits,
)
from touchline.llm.kernels.texts import as_bytes, binary_array
from touchline.llm.rows import (
    to_internal_columns,
    restore_original_columns,
    with_row_key,
)
from touchline.operators.groups import join_group_summary
from touchline.session import materialize_step

MAX_FILTER_BYTES = 32 * 2**20
_ROW_KEY_COLUMNS = ["doc_id", "row_key"]


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find passages in ``docs`` that overlap items in ``benchmark`` (``item_id``, ``text``).

    Tokens are case-insensitive alphanumeric runs. A passage overlaps an item if 13 of 16
    consecutive tokens match by position, so any shared 13-gram counts. Shorter items must appear in
    full, with up to 2 substitutions if they have at least 14 tokens, or 1 if at least 12. Null or
    empty items and items under 8 tokens are too short to indicate contamination and never match.

    Both sides hash the tokens under each spaced-seed mask at every position. A Bloom filter of the
    benchmark hashes prefilters the document hashes, a join removes false positives, and each hit is
    verified against its surrounding tokens. The masks produce no false negatives. If several items
    have the same context around a hit, only the smallest id is reported.

    Returns ``doc_id``, ``row_key``, ``item_id`` and the token span (``start``, ``end``) of each
    maximal passage per item. Texts are searched in full, and duplicate rows are reported once.
    """
    benchmark_seeds = materialize_step(_build_benchmark_seeds(benchmark))
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds)
    )

    def extract_candidate_seeds(
        ids: pa.Array, keys: pa.Array, texts: pa.Array
    ) -> Columns:
        seeds = extract_seeds(texts, partial(passing, bloom_filter.value))
        return (
            ids.take(seeds.rows),
            keys.take(seeds.rows),
            seeds.hashes,
            seeds.places,
            _contexts_to_binary(seeds.contexts),
        )

    keyed_docs = _prepare_keyed_docs(docs).select(*_ROW_KEY_COLUMNS, valid_utf8_text())
    candidates = map_slices(
        keyed_docs,
        extract_candidate_seeds,
        "doc_id long, row_key long, seed long, place long, context binary",
    )
    hits = candidates.join(benchmark_seeds, "seed").select(
        *_ROW_KEY_COLUMNS, "item_id", "place", "context", "item_context", "item_tokens"
    )
    spans = map_slices(
        hits,
        _verify_hits,
        "doc_id long, row_key long, item_id long, start long, end long",
    )
    return _merge_spans(spans.distinct(), [*_ROW_KEY_COLUMNS, "item_id"])


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items``, ``n_overlaps`` and ``longest_overlap`` for each row.

    See ``find_overlaps`` for the matching rules. Rows with null or duplicate ids are evaluated
    independently. Null or empty text is never flagged, and an empty benchmark flags nothing. Items
    with a null id still count as contamination but are excluded from ``n_items``. Other columns are
    ignored regardless of name. Empty input produces no rows.
    """
    metrics = {
        "n_items": count_distinct("item_id"),
        "n_overlaps": count("*"),
        "longest_overlap": F.max(col("end") - col("start")),
    }
    overlap_stats = (
        find_overlaps(docs, benchmark)
        .groupBy(*_ROW_KEY_COLUMNS)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    doc_stats = join_group_summary(
        _prepare_keyed_docs(docs).select(*_ROW_KEY_COLUMNS),
        overlap_stats,
        _ROW_KEY_COLUMNS,
        "left",
    ).fillna(0, list(metrics))
    return doc_stats.select(
        "doc_id", (col("n_overlaps") > 0).alias("contaminated"), *metrics
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    contaminated_keys = materialize_step(
        find_overlaps(docs, benchmark).select(*_ROW_KEY_COLUMNS).distinct()
    )
    return restore_original_columns(
        join_group_summary(
            with_row_key(to_internal_columns(docs)),
            contaminated_keys,
            _ROW_KEY_COLUMNS,
            "left_anti",
        ),
        docs,
    )


def _prepare_keyed_docs(docs: DataFrame) -> DataFrame:
    return with_row_key(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))


def _build_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    def extract_item_seeds(ids: pa.Array, texts: pa.Array) -> Columns:
        seeds = extract_seeds(texts)
        return (
            ids.take(seeds.rows),
            seeds.hashes,
            _contexts_to_binary(seeds.contexts),
            seeds.text_tokens,
        )

    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text())
    item_seeds = map_slices(
        items,
        extract_item_seeds,
        "item_id long, seed long, item_context binary, item_tokens long",
        size=2**17,
    )
    return item_seeds.groupBy("seed", "item_context").agg(
        *(F.min(name).alias(name) for name in ("item_id", "item_tokens"))
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter capped at ``MAX_FILTER_BYTES``. Saturation only sends more false positives to the join."""
    n_words = min(16 * seeds.count() + 1, MAX_FILTER_BYTES // 8)

    def compute_bit_masks(hashes: pa.Array) -> Columns:
        word_indices, bit_masks = bloom_positions(
            hashes.to_numpy().view(np.uint64), n_words
        )
        return word_indices, bit_masks.view(np.int64)

    seed_bits = map_slices(
        seeds.select("seed"), compute_bit_masks, "word long, bits long"
    )
    nonzero_words = (
        seed_bits.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.uint64)
    bloom_filter[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _verify_hits(
    ids: pa.Array,
    keys: pa.Array,
    items: pa.Array,
    places: pa.Array,
    ours: pa.Array,
    theirs: pa.Array,
    sizes: pa.Array,
) -> Columns:
    verified, starts, ends = verify_seed_hits(
        _contexts_to_matrix(ours), _contexts_to_matrix(theirs), sizes.to_numpy()
    )
    positions = places.to_numpy()[verified]
    return (
        ids.take(verified),
        keys.take(verified),
        items.take(verified),
        positions + starts,
        positions + ends,
    )


def _merge_spans(spans: DataFrame, by: list[str]) -> DataFrame:
    """Merge overlapping or adjacent spans within each group."""
    window = Window.partitionBy(*by).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn("opens", col("start") > previous_max_end)
    runs = with_gap_flag.withColumn("run", count_if("opens").over(window)).groupBy(
        *by, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _contexts_to_binary(contexts: np.ndarray) -> pa.Array:
    return binary_array(
        contexts.ravel().view(np.uint8),
        np.arange(len(contexts) + 1) * 4 * len(CONTEXT_OFFSETS),
    )


def _contexts_to_matrix(contexts: pa.Array) -> np.ndarray:
    return as_bytes(contexts).data.view(np.uint32).reshape(-1, len(CONTEXT_OFFSETS))
