"""Exact Jaccard similarity join on word shingles using T-occurrence search."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    size,
    struct,
)

from touchline.kernels.hashing import mix64
from touchline.llm.batches import Columns, map_groups
from touchline.llm.components import with_component_id
from touchline.llm.kernels.arrays import (
    lengths_to_bounds,
    hash_ngrams,
    argsort_hashes,
    concat_ranges,
    run_bounds,
)
from touchline.llm.kernels.divide_skip import ShingleSets, link_sets
from touchline.llm.kernels.texts import as_lines, flatten_lists, list_array
from touchline.llm.occurrences import (
    ChunkConfig,
    TextKeys,
    SharedKeys,
    map_with_shared_keys,
)
from touchline.llm.rows import (
    to_internal_columns,
    restore_original_columns,
    with_row_key,
)
from touchline.operators.groups import join_group_summary, get_top_n_per_group
from touchline.session import materialize_step

_SET_COLUMNS = ["n_shingles", "n_shared", "lists", "weights", "anchors"]
_PROFILE_SCHEMA = "doc_id long, n_shingles long, n_shared long, lists array<long>, weights array<int>, anchors array<long>"
_POSTINGS_PER_ROW = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``words``
    words forms a single shingle. The only approximation is comparing shingles by 64-bit hash.

    1. Look up the posting lists for each document's shingles. Prune documents that share too few
       shingles with the corpus to have a match, and deduplicate identical sets.
    2. Apply prefix filtering: matching sets must share one of their rarest posting lists, so assign
       each set to the *anchors* of those lists. An anchor is the first document in a posting list.
    3. Index each anchor's sets and search them with DivideSkip in blocks of about ``block_rows``.
       The anchor's most representative set, the *leader*, is replicated to every block, which
       connects large near-duplicate clusters in linear time. Only sets still not connected to the
       leader are then searched against the other blocks.

    Null, empty or blank text has no shingles and never matches. Rows with a null id never match
    either. Texts are not truncated, and the threshold is inclusive. Rows that share an id share a
    component. Other columns are ignored regardless of name, and empty input produces no rows.
    """

    words: int = 5
    percent: int = 80
    block_rows: int = 512
    chunking: ChunkConfig = ChunkConfig()

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must be from 1 to 100 percent"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        extract_shingles = partial(shingle_sets, words=self.words)
        build_profiles = partial(_build_profiles, percent=self.percent)
        profiles = materialize_step(
            map_with_shared_keys(
                docs, extract_shingles, build_profiles, _PROFILE_SCHEMA, self.chunking
            )
        )
        candidates = profiles.filter("doc_id IS NOT NULL AND size(anchors) > 0")
        # A set can only have an exact duplicate if all its shingles are shared; its posting lists then identify it.
        fully_shared = candidates.filter("n_shared = n_shingles")
        distinct_sets = materialize_step(
            fully_shared.groupBy(*_SET_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
        )
        duplicate_edges = join_group_summary(
            fully_shared.select("doc_id", "lists"),
            distinct_sets.selectExpr("lists", "doc_id AS root"),
            ["lists"],
        )
        edges = self._search(
            distinct_sets.unionByName(candidates.filter("n_shared < n_shingles"))
        )
        return with_component_id(
            profiles.select("doc_id", "n_shingles"),
            "doc_id",
            edges.union(duplicate_edges.drop("lists")),
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unchanged row per component, keeping the smallest id. All rows with a null id are kept."""
        duplicate_ids = materialize_step(
            self.components(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", (col("doc_id") == col("component_id")).alias("stays"))
            .count()
            .filter("NOT stays OR count > 1")
        )
        internal_docs = to_internal_columns(docs)
        deduplicated = internal_docs.join(duplicate_ids, "doc_id", "left_anti")
        if not duplicate_ids.filter("stays").isEmpty():
            tied_docs = with_row_key(
                internal_docs.join(duplicate_ids.filter("stays"), "doc_id", "left_semi")
            )
            deduplicated = deduplicated.unionByName(
                get_top_n_per_group(tied_docs, ["doc_id"], "row_key", 1).drop(
                    "row_key", "place"
                )
            )
        return restore_original_columns(deduplicated, docs)

    def _search(self, profiles: DataFrame) -> DataFrame:
        """Return edges (``doc_id``, ``root``) that give the same connected components as all similar pairs would."""
        anchor_entries = profiles.withColumn("anchor", explode("anchors")).drop(
            "anchors"
        )
        block_fraction = (
            greatest(lit(1), size("lists") / _POSTINGS_PER_ROW) / self.block_rows
        )
        leader_score = struct(col("n_shared") / col("n_shingles"), "doc_id")
        anchors = materialize_step(
            anchor_entries.groupBy("anchor")
            .agg(
                count("*").alias("sets"),
                F.sum(block_fraction).alias("load"),
                max_by("doc_id", leader_score).alias("leader"),
            )
            .filter("sets > 1")
            .selectExpr("anchor", "leader", "sets", "least(ceil(load), sets) AS blocks")
        )
        members = join_group_summary(anchor_entries, anchors, ["anchor"])
        blocks_expr = "if(doc_id = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id, anchor), blocks)))"
        block_assignments = members.selectExpr(
            "*", f"explode({blocks_expr}) AS block", "doc_id AS known"
        )
        edges = self._search_tiles(
            block_assignments.withColumn("partner", col("block"))
        )
        if not anchors.filter("blocks > 1").isEmpty():
            edges = edges.union(
                self._search_tiles(_assign_cross_block_tiles(members, anchors, edges))
            )
        return edges.select("doc_id", "root")

    def _search_tiles(self, assignments: DataFrame) -> DataFrame:
        """Search each set's ``block`` against its ``partner`` block. ``known`` is an id already in its component."""
        tiles = assignments.selectExpr(
            "anchor",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "block <= partner AS indexed",
            "block >= partner AS asking",
            "known = leader AS leads",
            "doc_id",
            "known",
            *_SET_COLUMNS[:-1],
        )
        search = partial(_search_tiles, percent=self.percent)
        edges = map_groups(
            tiles,
            ["anchor", "low_block", "high_block"],
            search,
            "anchor long, doc_id long, root long",
        )
        return materialize_step(edges)


def shingle_sets(texts: pa.Array, words: int) -> TextKeys:
    """Return the distinct shingle hashes of each text."""
    tokens = as_lines(texts).ascii_lower().words()
    token_counts = np.diff(tokens.bounds)
    # Zero-pad each text so that shingles never cross into the next text and a short text still fills one shingle.
    starts = tokens.bounds[:-1] + np.arange(len(token_counts)) * words
    padded = np.zeros(len(tokens.hashes) + len(token_counts) * words, np.uint64)
    padded[concat_ranges(starts, token_counts)] = tokens.hashes
    shingle_counts = np.where(
        token_counts > 0, np.maximum(token_counts - words + 1, 1), 0
    )
    hashes = mix64(
        hash_ngrams(padded, range(words))[concat_ranges(starts, shingle_counts)]
    )
    bounds = lengths_to_bounds(shingle_counts)

    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    ties = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    earlier, later = order[ties], order[ties + 1]
    duplicate_indices = np.sort(
        later[
            np.searchsorted(bounds, earlier, "right")
            == np.searchsorted(bounds, later, "right")
        ]
    )
    return TextKeys(
        np.delete(hashes, duplicate_indices),
        bounds - np.searchsorted(duplicate_indices, bounds),
    )


def _build_profiles(chunk: SharedKeys, percent: int) -> Columns:
    """Return each row's shingle counts and, for candidates, its posting lists (rarest first), weights and anchors."""
    sizes, rows = np.diff(chunk.bounds), chunk.rows()
    shared_counts = np.bincount(rows, minlength=len(sizes))
    overlap_slack = shared_counts + -percent * sizes // 100
    candidates = np.flatnonzero(overlap_slack[rows] >= 0)
    order = candidates[
        np.lexsort(
            (chunk.signatures[candidates], chunk.holders[candidates], rows[candidates])
        )
    ]
    runs = run_bounds(rows[order], chunk.signatures[order])
    run_heads = order[runs[:-1]]
    row_indices = np.arange(len(sizes) + 1)
    list_bounds = np.searchsorted(rows[run_heads], row_indices)

    prefix_indices = run_heads[
        runs[:-1] - runs[list_bounds[rows[run_heads]]] <= overlap_slack[rows[run_heads]]
    ]
    anchor_rows, anchors = np.unique(
        np.stack((rows[prefix_indices], chunk.first_ids[prefix_indices])), axis=1
    )
    return (
        chunk.doc_ids,
        sizes,
        shared_counts,
        list_array(chunk.signatures[run_heads].view(np.int64), list_bounds),
        list_array(np.diff(runs), list_bounds),
        list_array(anchors, np.searchsorted(anchor_rows, row_indices)),
    )


def _assign_cross_block_tiles(
    members: DataFrame, anchors: DataFrame, edges: DataFrame
) -> DataFrame:
    """Assign tiles for multi-block anchors so each set not yet connected to the leader is compared with all others."""
    split_anchors = anchors.filter("blocks > 1")
    leader_matches = (
        join_group_summary(edges, split_anchors, ["anchor"])
        .filter("root = leader")
        .select("anchor", "doc_id")
    )
    resolved = materialize_step(
        leader_matches.union(split_anchors.select("anchor", "leader")).distinct()
    )
    unresolved_anchors = (
        split_anchors.join(resolved.groupBy("anchor").count(), "anchor")
        .filter("count < sets")
        .selectExpr(
            "anchor",
            "ceil(blocks * (sets - count) / sets) AS open",
            "ceil(blocks * count / sets) AS closed",
        )
    )
    flagged_members = join_group_summary(members, unresolved_anchors, ["anchor"]).join(
        resolved.withColumn("is_settled", lit(True)), ["anchor", "doc_id"], "left"
    )
    return flagged_members.selectExpr(
        "*",
        "if(is_settled, leader, doc_id) AS known",
        "if(is_settled, pmod(xxhash64(doc_id), closed), closed + pmod(xxhash64(doc_id), open)) AS block",
        "explode(sequence(if(is_settled, closed, 0L), closed + open - 1)) AS partner",
    )


def _search_tiles(
    batch: pa.RecordBatch, tiles: list[slice], percent: int
) -> Iterator[Columns]:
    """Yield an edge from each matched set to its component's root within the tile, preferring the leader as root."""
    known_roots, sizes, shared_counts, in_leader_component, is_indexed, is_query = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("known", "n_shingles", "n_shared", "leads", "indexed", "asking")
    )
    (list_ids, bounds), (weights, _) = flatten_lists(batch["lists"]), flatten_lists(
        batch["weights"]
    )
    roots = known_roots.copy()
    for tile in tiles:
        # Sort sets with many unshared shingles last: they can miss only a few lists, so their searches end early.
        rows = tile.start + np.lexsort(
            (
                -shared_counts[tile] / sizes[tile],
                ~in_leader_component[tile],
                ~is_indexed[tile],
            )
        )
        row_spans = [slice(bounds[row], bounds[row + 1]) for row in rows]
        sets = ShingleSets(
            sizes[rows],
            shared_counts[rows],
            [list_ids[span] for span in row_spans],
            [weights[span] for span in row_spans],
        )
        _, first_indices, inverse = np.unique(
            known_roots[rows], return_index=True, return_inverse=True
        )
        components = first_indices[inverse]
        link_sets(sets, is_indexed[rows], is_query[rows], components, percent)
        roots[rows] = known_roots[rows[components]]
    changed_rows = np.flatnonzero(roots != known_roots)
    yield batch["anchor"].take(changed_rows), batch["doc_id"].take(changed_rows), roots[
        changed_rows
    ]
