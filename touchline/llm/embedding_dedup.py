"""Near-duplicate embedding detection using cross-polytope LSH with exact verification."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from touchline.llm.batches import Columns, map_groups, map_slices
from touchline.llm.components import with_component_id
from touchline.llm.kernels.arrays import label_components
from touchline.llm.kernels.cross_polytope import (
    CrossPolytope,
    filter_first_collisions,
    normalize_vectors,
)
from touchline.llm.kernels.texts import flatten_lists, list_array
from touchline.operators.groups import aggregate, join_group_summary
from touchline.session import materialize_step

BLOCK_ROWS = 512
_IS_COMPARABLE = """
    label IS NOT NULL AND forall(embedding, part -> coalesce(abs(part) < double('inf'), false))
    AND exists(embedding, part -> part != 0)
"""
_VECTOR_KEY_COLUMNS = ["first_id", "vector_key"]
_TILE_KEY_COLUMNS = ["bucket", "scope", "table", "low_block", "high_block"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    lsh: CrossPolytope | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least ``threshold``.

    ``vectors`` has columns ``vec_id``, ``embedding`` and ``label``. For each row, returns ``vec_id``,
    ``n_links`` (the number of other rows it matches directly), ``component_id`` (the smallest id in
    its connected component) and ``kept`` (whether that is its own id). Every match is verified in
    double precision, and the threshold is inclusive. By default, ``lsh`` is tuned to the input for a
    false negative rate of at most about 1 in 100,000 pairs at the threshold.

    Identical vectors are deduplicated before the search. Vectors are only shuffled to buckets with
    a collision, and buckets larger than ``block_rows`` are split into blocks that are compared
    pairwise in separate tasks. Tasks return match counts and spanning trees, never the full pair list.

    A vector never matches if it is null, empty or all zeros, has a null or non-finite element, or
    has a null label or id. Vectors of different dimensions never match each other. Rows with a null
    id are kept, with a null ``component_id``. Duplicate rows count as copies of each other, and rows
    that share an id share a component. Other columns are ignored, and empty input produces no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be a cosine above 0, not {threshold}")
    flagged = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding"
    ).withColumn(
        "comparable", expr(f"coalesce(vec_id IS NOT NULL AND {_IS_COMPARABLE}, false)")
    )
    # Join on two independent hashes so that the full embedding is shuffled less often.
    fingerprint = {
        "vector_key": xxhash64("label", "embedding"),
        "vector_check": F.hash("label", "embedding"),
    }
    comparable = flagged.filter("comparable")
    lsh = lsh or _tune_lsh(comparable, threshold)
    distinct_vectors = aggregate(
        comparable,
        ["label", "embedding"],
        "min(vec_id) AS first_id",
        "count(*) AS copies",
    )
    hashed_vectors = materialize_step(
        _with_lsh_buckets(distinct_vectors.withColumns(fingerprint), lsh)
    )

    compare = partial(_compare_tiles, threshold=threshold, probes=lsh.probes)
    tiles = _assign_tiles(hashed_vectors, lsh.probes, block_rows)
    output_schema = "first_id long, vector_key long, linked long, root long"
    matches = materialize_step(
        map_groups(tiles, _TILE_KEY_COLUMNS, compare, output_schema)
    )

    match_counts = hashed_vectors.join(
        matches.groupBy(*_VECTOR_KEY_COLUMNS).agg(F.sum("linked").alias("linked")),
        _VECTOR_KEY_COLUMNS,
        "left",
    )
    nodes = materialize_step(
        join_group_summary(
            comparable.withColumns(fingerprint),
            match_counts.drop("embedding"),
            list(fingerprint),
        )
        .selectExpr("vec_id", "first_id", "coalesce(linked, 0) + copies - 1 AS n_links")
        .unionByName(
            flagged.filter("NOT comparable").selectExpr(
                "vec_id", "vec_id AS first_id", "0L AS n_links"
            )
        )
    )
    edges = matches.select("first_id", "root").union(nodes.select("vec_id", "first_id"))
    return with_component_id(nodes, "vec_id", edges).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _tune_lsh(vectors: DataFrame, threshold: float) -> CrossPolytope:
    """Tune the LSH parameters for the largest label group and the highest embedding dimension."""
    label_stats = aggregate(
        vectors, ["label"], "count(*) AS vectors", "max(size(embedding)) AS length"
    )
    max_count, max_dim = label_stats.selectExpr(
        "coalesce(max(vectors), 0)", "coalesce(max(length), 1)"
    ).first()
    return CrossPolytope.tuned(threshold, max_count, max_dim)


def _with_lsh_buckets(vectors: DataFrame, lsh: CrossPolytope) -> DataFrame:
    """Add ``buckets``, ordered by hash table and offset by ``scope``, a hash of the label and dimension."""

    def add_buckets(
        embeddings: pa.Array, scopes: pa.Array, *other_columns: pa.Array
    ) -> Columns:
        values, bounds = flatten_lists(embeddings)
        dims = np.diff(bounds)
        buckets = (
            np.zeros((len(dims), lsh.tables, lsh.probes), np.int64)
            + scopes.to_numpy()[:, None, None]
        )
        for dim in np.unique(dims):
            row_indices = np.flatnonzero(dims == dim)
            buckets[row_indices] += lsh.buckets(
                normalize_vectors(values[bounds[row_indices, None] + np.arange(dim)])
            )
        return (
            embeddings,
            scopes,
            *other_columns,
            list_array(buckets.ravel(), np.arange(len(bounds)) * buckets[0].size),
        )

    scoped = vectors.selectExpr(
        "embedding",
        "xxhash64(label, size(embedding)) scope",
        "* EXCEPT (label, embedding)",
    )
    return map_slices(
        scoped,
        add_buckets,
        scoped.withColumn("buckets", lit(None).cast("array<long>")).schema,
    )


def _assign_tiles(hashed_vectors: DataFrame, probes: int, block_rows: int) -> DataFrame:
    """Replicate each vector to every tile (a pair of blocks within a bucket) where it must be compared."""
    bucket_entries = hashed_vectors.selectExpr(
        *_VECTOR_KEY_COLUMNS, "posexplode(buckets) AS (place, bucket)"
    )
    candidate_buckets = (
        aggregate(
            bucket_entries,
            ["bucket"],
            "count(*) AS visitors",
            f"bool_or(place % {probes} = 0) AS inhabited",
        )
        .filter("inhabited AND visitors > 1")
        .selectExpr("bucket", f"ceil(visitors / {block_rows}) AS blocks")
    )
    return (
        join_group_summary(bucket_entries, candidate_buckets, ["bucket"])
        .join(hashed_vectors, _VECTOR_KEY_COLUMNS)
        .selectExpr(
            "*", f"place DIV {probes} AS table", f"place % {probes} = 0 AS at_home"
        )
        .selectExpr(
            "*",
            "pmod(vector_key, blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            *_TILE_KEY_COLUMNS[:3],
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "block <= partner AS in_low",
            "block >= partner AS in_high",
            *_VECTOR_KEY_COLUMNS,
            "copies",
            "at_home",
            "embedding",
            f"slice(buckets, 1, int(table + 1) * {probes}) AS buckets",
        )
    )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: list[slice], threshold: float, probes: int
) -> Iterator[Columns]:
    """Yield the matching row count and spanning tree root id for each vector with a match in its tile."""
    ids, copy_counts, bucket_ids, is_primary_bucket, in_low, in_high = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("first_id", "copies", "bucket", "at_home", "in_low", "in_high")
    )
    values, value_bounds = flatten_lists(batch["embedding"])
    buckets, bucket_bounds = flatten_lists(batch["buckets"])
    match_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for tile in tiles:
        n_rows = tile.stop - tile.start
        unit_vectors = normalize_vectors(
            values[value_bounds[tile.start] : value_bounds[tile.stop]].reshape(
                n_rows, -1
            )
        )
        low_rows = np.flatnonzero(in_low[tile])
        high_rows = np.flatnonzero(in_high[tile])
        left, right = np.nonzero(
            unit_vectors[low_rows] @ unit_vectors[high_rows].T >= threshold
        )
        left, right = low_rows[left], high_rows[right]
        pair_mask = (is_primary_bucket[tile][left] | is_primary_bucket[tile][right]) & (
            (left < right) | ~in_high[tile][left]
        )
        if pair_mask.any():
            probed_buckets = buckets[
                bucket_bounds[tile.start] : bucket_bounds[tile.stop]
            ].reshape(n_rows, -1, probes)
            left, right = filter_first_collisions(
                probed_buckets,
                bucket_ids[tile.start],
                left[pair_mask],
                right[pair_mask],
            )
            np.add.at(match_counts[tile], left, copy_counts[tile][right])
            np.add.at(match_counts[tile], right, copy_counts[tile][left])
            roots[tile] = ids[tile][label_components(n_rows, left, right)]
    matched_rows = np.flatnonzero(match_counts)
    yield ids[matched_rows], batch["vector_key"].take(matched_rows), match_counts[
        matched_rows
    ], roots[matched_rows]
