"""Brute-force reference implementations of the models, used to verify the Spark operators."""

from __future__ import annotations

import itertools

import numpy as np

from touchline.functions.text import fold_name

PCA_MODELS = {
    "general": (slice(0, 23), 2),
    "offense": (slice(0, 12), 1),
    "defense": (slice(13, 23), 1),
}


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(left - vector, axis=1) for vector in right]).T


def means(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array([vectors[labels == label].mean(0) for label in np.unique(labels)])


def inertia(vectors: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        vectors[labels == label].var(0).sum() * (labels == label).sum()
        for label in np.unique(labels)
    )


def assert_valid_clustering(vectors: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that labels are numbered by first appearance, have converged, and match for identical vectors."""
    assert list(dict.fromkeys(labels)) == list(range(k))
    centroid_distances = distances(vectors, means(vectors, labels))
    assert (centroid_distances.argmin(1) == labels).mean() >= 0.99
    assert len(
        {(vector.tobytes(), label) for vector, label in zip(vectors, labels)}
    ) == len(np.unique(vectors, axis=0))


def best_inertia(vectors: np.ndarray, k: int, n_init: int) -> float:
    """Return the lowest inertia over ``n_init`` k-means++ initializations."""
    rng = np.random.default_rng(7)
    inertias = []
    for _ in range(n_init):
        centres = [vectors[rng.integers(len(vectors))]]
        while len(centres) < k:
            weights = distances(vectors, np.array(centres)).min(1) ** 2
            centres.append(vectors[rng.choice(len(vectors), p=weights / weights.sum())])
        inertias.append(inertia(vectors, lloyd(vectors, np.array(centres))[0]))
    return min(inertias)


def lloyd(
    vectors: np.ndarray, centres: np.ndarray, max_iter: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    centres, labels = centres.copy(), None
    for _ in range(max_iter):
        prev_labels = labels
        labels = distances(vectors, centres).argmin(1)
        centres[np.unique(labels)] = means(vectors, labels)
        if np.array_equal(prev_labels, labels):
            break
    return labels, centres


def silhouettes(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    scores = []
    for label, row in zip(labels, distances(vectors, vectors)):
        n_peers = (labels == label).sum() - 1
        a = row[labels == label].sum() / max(n_peers, 1)
        b = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if n_peers and max(a, b) else 0.0)
    return np.array(scores)


def components(vectors: np.ndarray, n_components: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top principal components and their explained variance ratios, computed by SVD."""
    _, singular_values, axes = np.linalg.svd(vectors - vectors.mean(0))
    variances = singular_values**2 / len(vectors)
    for axis, variance in zip(axes[:n_components], variances):
        dominant_loading = next(
            loading for loading in axis if abs(loading) >= abs(axis).max() - 1e-9
        )
        axis *= np.sign(dominant_loading) * (variance > 1e-9)
    return axes[:n_components], variances[:n_components] / (
        variances.sum() if variances.sum() > 1e-9 else np.nan
    )


def ward(vectors: np.ndarray, levels: tuple[int, ...]) -> np.ndarray:
    """Return each vector's Ward cluster label at each level, comparing all cluster pairs before every merge."""
    clusters = [[i] for i in range(len(vectors))]
    cuts = {}
    while len(clusters) > 1:
        cuts[len(clusters)] = labels = np.zeros(len(vectors), dtype=int)
        for label, members in enumerate(clusters):
            labels[members] = label
        centres = means(vectors, labels)
        sizes = np.bincount(labels)
        costs = (
            distances(centres, centres) ** 2
            * np.outer(sizes, sizes)
            / np.add.outer(sizes, sizes)
        ).round(10)
        first, second = min(
            itertools.combinations(range(len(clusters)), 2), key=costs.__getitem__
        )
        clusters[first] += clusters.pop(second)
    return np.column_stack([cuts[level] for level in levels])


def tsne_affinities(vectors: np.ndarray, perplexity: float) -> np.ndarray:
    n_samples = len(vectors)
    conditional_probs = np.zeros((n_samples, n_samples))
    for i, row in enumerate(distances(vectors, vectors) ** 2):
        sq_distances = np.delete(row, i)
        low, high = 1e-9, 1e9
        for _ in range(80):
            precision = np.sqrt(low * high)
            probs = np.exp(-precision * (sq_distances - sq_distances.min())) + 1e-300
            probs /= probs.sum()
            low, high = (
                (precision, high)
                if np.exp(-probs @ np.log(probs)) > perplexity
                else (low, precision)
            )
        conditional_probs[i] = np.insert(probs, i, 0)
    return (conditional_probs + conditional_probs.T) / (2 * n_samples)


def tsne_divergence(
    vectors: np.ndarray, embedding: np.ndarray, perplexity: float
) -> float:
    off_diagonal = ~np.eye(len(vectors), dtype=bool)
    affinities = tsne_affinities(vectors, perplexity)[off_diagonal]
    kernel = 1 / (1 + distances(embedding, embedding)[off_diagonal] ** 2)
    return float(affinities @ np.log(affinities * kernel.sum() / kernel))


def tsne(vectors: np.ndarray, perplexity: float, seed: int) -> np.ndarray:
    """Run standard t-SNE: random init, learning rate 200, early exaggeration for 250 of 1,000 iterations."""
    affinities = tsne_affinities(vectors, perplexity)
    embedding = np.random.default_rng(seed).normal(scale=1e-4, size=(len(vectors), 2))
    update = np.zeros_like(embedding)
    gain = np.ones_like(embedding)
    for exaggeration, momentum in [(12, 0.5)] * 250 + [(1, 0.8)] * 750:
        diffs = embedding[:, None] - embedding
        kernel = 1 / (1 + diffs[..., 0] ** 2 + diffs[..., 1] ** 2) - np.eye(
            len(embedding)
        )
        gradient = 4 * np.einsum(
            "ij,ijk->ik",
            (exaggeration * affinities - kernel / kernel.sum()) * kernel,
            diffs,
        )
        gain = np.where(gradient * update < 0, gain + 0.2, gain * 0.8).clip(0.01)
        update = momentum * update - 200 * gain * gradient
        embedding = embedding + update
    return embedding


def nearest_neighbour_ranks(vectors: np.ndarray, embedding: np.ndarray) -> np.ndarray:
    """Return the 1-based rank, in the embedding, of each vector's nearest neighbour in the input space."""
    input_dist, embedded_dist = (
        distances(points, points) + np.diag(np.full(len(points), np.inf))
        for points in (vectors, embedding)
    )
    return 1 + (
        embedded_dist
        < embedded_dist[np.arange(len(vectors)), input_dist.argmin(1)][:, None]
    ).sum(1)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def similarity(left: str, right: str) -> float:
    return 1 - edit_distance(left, right) / max(len(left), len(right), 1)


def best_name_match(
    team: str, game_counts: dict[str, int]
) -> tuple[str | None, float | None]:
    candidates = [
        (-similarity(fold_name(team), fold_name(name)), -count, name)
        for name, count in game_counts.items()
    ]
    return (min(candidates)[2], -min(candidates)[0]) if candidates else (None, None)


def ratings(games: list[dict]) -> list[tuple]:
    teams = sorted(
        {game[side] for game in games for side in ("home_team", "away_team")}
    )
    design = np.array(
        [
            [
                (game["home_team"] == team) - (game["away_team"] == team)
                for team in teams
            ]
            for game in games
        ]
    )
    margins = np.array([game["home_xg"] - game["away_xg"] for game in games])
    team_ratings = np.linalg.solve(
        design.T @ design + np.eye(len(teams)), design.T @ margins
    )
    return [
        (games[0]["league"], games[0]["season"], *row)
        for row in zip(teams, abs(design).sum(0), team_ratings)
    ]
