"""Brute-force reference implementations of the corpus operators."""

import re
from itertools import combinations, groupby

import numpy as np

from tests.llm.corpus import Docs


def min_component_ids(ids: list, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in ids}
    while pending_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for src, dst in pending_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def vector_components(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    def normalize_if_valid(vec_id, vector, label):
        if vec_id is None or label is None or not vector or None in vector:
            return None
        values = np.float32(vector).astype(float)
        return (
            values / np.linalg.norm(values)
            if np.isfinite(values).all() and values.any()
            else None
        )

    valid_vectors = [
        (i, unit_vector)
        for i, row in enumerate(rows)
        if (unit_vector := normalize_if_valid(*row)) is not None
    ]
    pairs = [
        (i, j)
        for (i, left), (j, right) in combinations(valid_vectors, 2)
        if rows[i][2] == rows[j][2]
        and len(left) == len(right)
        and left @ right >= threshold
    ]
    degrees = np.bincount(np.ravel(pairs).astype(int), minlength=len(rows)).tolist()
    roots = min_component_ids(
        [row[0] for row in rows], [(rows[i][0], rows[j][0]) for i, j in pairs]
    )
    return [
        (row[0], degree, roots[row[0]], roots[row[0]] == row[0])
        for row, degree in zip(rows, degrees)
    ]


def jaccard_components(
    rows: Docs, shingle_size: int = 5, percent: int = 80
) -> list[tuple]:
    def build_shingles(text):
        tokens = (text or "").encode().lower().split()
        return (
            {
                tuple(tokens[i : i + shingle_size])
                for i in range(max(len(tokens) - shingle_size + 1, 1))
            }
            if tokens
            else set()
        )

    shingled_docs = [(doc_id, build_shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingled_docs
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(valid_docs, 2)
        if 100 * (overlap := len(left & right))
        >= percent * (len(left) + len(right) - overlap)
    ]
    roots = min_component_ids([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), roots[doc_id]) for doc_id, shingles in shingled_docs
    ]


def remove_repeated_spans(rows: Docs, window: int = 50) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[offset : offset + window], doc_id)

    results = []
    for doc_id, data in encoded:
        is_duplicate = np.zeros(len(data), bool)
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + window]] < doc_id
            ):
                is_duplicate[offset : offset + window] = True
        spans = np.flatnonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~is_duplicate].tobytes()
        results.append(
            (doc_id, len(data), [tuple(span) for span in spans.tolist()], deduplicated)
        )
    return results


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    masked_offsets = {i for start, end in spans for i in range(start, end)}
    runs = groupby(range(len(text)), masked_offsets.__contains__)
    return "".join(
        mask if is_masked else "".join(text[i] for i in run) for is_masked, run in runs
    )


def overlaps_item(text: str, item: str) -> bool:
    doc_tokens, item_tokens = (
        re.findall(r"\w+", value.lower()) for value in (text, item)
    )
    width = min(len(item_tokens), 16)
    min_matches = width - {16: 3, 15: 2, 14: 2, 13: 1, 12: 1}.get(width, 0)
    for shift in range(-len(item_tokens), len(doc_tokens)):
        matches = [
            0 <= shift + i < len(doc_tokens) and doc_tokens[shift + i] == token
            for i, token in enumerate(item_tokens)
        ]
        if width >= 8 and any(
            sum(matches[i : i + 16]) >= min_matches for i in range(len(item_tokens))
        ):
            return True
    return False
