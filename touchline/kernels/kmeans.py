"""k-means over multiple restarts and values of k, with one aggregation over all rows per step.

Greedy k-means++ seeding (Arthur and Vassilvitskii, 2007) is followed by Lloyd iterations. Sampling
uses hashes of the vectors, and ``snap_to_grid`` makes sums exact. Merging a group's partial
aggregates therefore gives the same steps and clusters regardless of how it is partitioned into blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from touchline.kernels.geometry import chunks, snap_to_grid
from touchline.kernels.hashing import hash_rows, mix64, to_unit_interval

MAX_ITERATIONS = 300
SEED_TRIALS = 4
# A fit converges when the sum of squared centre shifts is at most this fraction of the mean feature variance.
TOLERANCE = 1e-4

SEEDING, MOVING, MEASURING, DONE = range(4)


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    return _nearest(points, centres, 0)[0]


def _nearest(
    points: np.ndarray, centres: np.ndarray, handicaps: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Per centre set, return each point's nearest centre and squared distance minus the point's squared norm."""
    scores = ((-2 * centres).reshape(-1, points.shape[1]) @ points.T).reshape(
        *centres.shape[:-1], len(points)
    )
    scores += (np.einsum("...j,...j->...", centres, centres) + handicaps)[..., None]
    min_scores = scores.min(-2, keepdims=True)
    # Two reductions along the centre axis are several times faster than argmin over such a short axis.
    priority = np.arange(centres.shape[-2], 0, -1, dtype=np.int16)[:, None]
    return (
        len(priority) - ((scores == min_scores) * priority).max(-2).astype(np.int32),
        min_scores[..., 0, :],
    )


def cluster_sums(
    points: np.ndarray, labels: np.ndarray, k: int, weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's weighted sum of points and total weight. ``labels`` may have leading batch axes."""
    membership = (labels[..., None, :] == np.arange(k)[:, None]) * weights
    return membership @ points, membership.sum(-1)


class VectorBlock:
    """A block of a group's vectors, plus quantised copies with their squared norms and hashes."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.points = snap_to_grid(vectors)
        self.lengths, self.hashes = (self.points * self.points).sum(1), hash_rows(
            self.points
        )
        self._lots = to_unit_interval(self.hashes)

    def squared_distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each centre in a batch to each point."""
        return np.maximum(
            (centres * centres).sum(-1, keepdims=True)
            - 2 * centres @ self.points.T
            + self.lengths,
            0,
        )

    def leaders(self, scores: np.ndarray) -> np.ndarray:
        """Return the maximum score along the last axis, followed by its hash-based tie-breaker and point."""
        max_scores = scores.max(-1, keepdims=True)
        best_idx = ((scores == max_scores) * self._lots).argmax(-1)
        return np.concatenate(
            [max_scores, self._lots[best_idx, None], self.points[best_idx]], axis=-1
        )


class PartialAggregate(NamedTuple):
    """One step's statistics for a subset of rows: additive ``totals`` and top-scoring points (``leaders``)."""

    totals: np.ndarray
    leaders: np.ndarray

    def merged(self, other: PartialAggregate) -> PartialAggregate:
        """Merge two partial aggregates by summing their totals and keeping the higher-scoring points."""
        diff = other.leaders[..., :2] - self.leaders[..., :2]
        use_other = np.where(diff[..., :1] == 0, diff[..., 1:], diff[..., :1]) > 0
        return PartialAggregate(
            self.totals + other.totals, np.where(use_other, other.leaders, self.leaders)
        )


@dataclass
class KMeansSearch:
    """Search for the best of ``starts`` fits for each k with at least k + ``spare`` distinct vectors.

    Alternate ``survey`` and ``advance`` until ``phase`` is ``DONE``. Then ``ks`` holds the values
    that could be fitted, ``borders`` the centres used for cluster assignment at each k, and ``means``
    the resulting cluster means. Both arrays are padded to the largest k.
    """

    ks: Sequence[int]
    starts: int
    seed: int
    spare: int = 0
    phase: int = SEEDING
    step: int = 0
    borders: np.ndarray | None = None
    trials: np.ndarray | None = None
    moving: np.ndarray | None = None
    inertias: np.ndarray | None = None
    means: np.ndarray | None = None

    def survey(self, block: VectorBlock) -> PartialAggregate:
        """Compute a block's partial aggregate for the next step."""
        return (self._draw_seeds, self._tally, self._measure)[self.phase](block)

    def advance(self, aggregate: PartialAggregate) -> None:
        """Advance one step using the merged partial aggregates of all blocks."""
        (self._choose_seeds, self._move, self._finish)[self.phase](aggregate)

    def seed_from(self, block: VectorBlock) -> None:
        """Run all seeding steps for a single-block group, producing the same seeds as stepwise seeding.

        With nothing to merge, distances are reused between steps and only the best trial samples new candidates.
        """
        start_idx = np.arange(self.starts)
        n_seeds = max(self.ks) + self.spare
        steps = np.arange(1, n_seeds + 1)
        step_chunks = chunks(n_seeds, self.starts * SEED_TRIALS * len(block.points))
        candidates = block.leaders(1 / self._waits(block, 0, 1))
        sq_distances = np.inf
        seeds = []
        for variates in (
            draws
            for chunk in step_chunks
            for draws in self._waits(block, steps[chunk], SEED_TRIALS)
        ):
            trial_sq_distances = np.minimum(
                sq_distances, block.squared_distances(candidates[..., 2:])
            )
            best_idx = start_idx, trial_sq_distances.sum(-1).argmin(1)
            seeds.append(candidates[best_idx][:, 2:])
            sq_distances = trial_sq_distances[best_idx][:, None]
            candidates = block.leaders(sq_distances / variates)
            if not candidates[..., 0].all():
                break
        self.borders = np.stack(seeds, axis=1)
        self._start_moving()

    def labels(self, block: VectorBlock, centres: np.ndarray) -> np.ndarray:
        """For each k, assign each row to its nearest centre. ``centres`` is ``borders`` or ``means``."""
        return _nearest(
            block.points, snap_to_grid(centres), self._padding(np.asarray(self.ks))
        )[0]

    def _padding(self, ks: np.ndarray) -> np.ndarray:
        return np.where(np.arange(self.borders.shape[1]) < ks[:, None], 0, np.inf)

    def _draw_seeds(self, block: VectorBlock) -> PartialAggregate:
        """Score each restart's candidate seeds and, in the same pass, sample the next candidates for each."""
        sq_distances = np.ones((self.starts, 1, len(block.points)))
        if self.trials is not None:
            seed_sq_distances = block.squared_distances(self.borders).min(
                1, keepdims=True, initial=np.inf
            )
            sq_distances = np.minimum(
                seed_sq_distances, block.squared_distances(self.trials)
            )
        variates = self._waits(block, self.step, SEED_TRIALS if self.step else 1)
        return PartialAggregate(
            sq_distances.sum(-1),
            block.leaders(sq_distances[:, :, None] / variates[:, None]),
        )

    def _waits(
        self, block: VectorBlock, steps: np.ndarray | int, n_trials: int
    ) -> np.ndarray:
        """Return hash-based exponential variates for weighted sampling, per seeding step, restart, trial and row."""
        draw_ids = np.add.outer(
            steps << 32,
            np.arange(self.starts * n_trials).reshape(self.starts, n_trials, 1),
        )
        return -np.log(
            to_unit_interval(
                mix64(block.hashes + mix64(mix64(draw_ids) + self.seed % 2**64))
            )
        )

    def _choose_seeds(self, aggregate: PartialAggregate) -> None:
        best_idx = np.arange(self.starts), aggregate.totals.argmin(1)
        candidates = aggregate.leaders[best_idx]
        if self.trials is None:
            self.borders = candidates[:, :0, 2:]
        else:
            self.borders = np.concatenate(
                [self.borders, self.trials[best_idx][:, None]], axis=1
            )
        self.trials, self.step, n_seeds = candidates[..., 2:], self.step + 1, self.step
        is_exhausted = not candidates[..., 0].all()
        if is_exhausted or n_seeds == max(self.ks) + self.spare:
            self._start_moving()

    def _start_moving(self) -> None:
        self.ks = [int(k) for k in self.ks if k + self.spare <= self.borders.shape[1]]
        # Each smaller k reuses the first k seeds of a restart.
        self.borders = np.tile(
            self.borders[:, : max(self.ks, default=0)], (len(self.ks), 1, 1)
        )
        self.moving, self.inertias = np.arange(len(self.borders)), np.zeros(
            len(self.borders)
        )
        self.phase, self.step = MOVING if self.ks else DONE, 0

    def _tally(self, block: VectorBlock) -> PartialAggregate:
        """For each active fit, sum points, squared norms and row counts per cluster, and find the farthest point."""
        centres = self.borders[self.moving]
        ks = np.repeat(self.ks, self.starts)[self.moving]
        stats = np.column_stack(
            [block.points, block.lengths, np.ones(len(block.points))]
        )
        padding = self._padding(ks)
        totals = np.zeros((*centres.shape[:2], stats.shape[1]))
        farthest_points = []
        for chunk in chunks(len(centres), centres.shape[1] * len(stats)):
            # Batch the matrix products across fits, padding only to the largest k in the chunk.
            k = ks[chunk].max()
            labels, scores = _nearest(
                block.points, centres[chunk, :k], padding[chunk, :k]
            )
            membership = (
                labels[:, None] == np.arange(k, dtype=labels.dtype)[:, None]
            ).reshape(-1, len(stats))
            totals[chunk, :k] = (membership.astype(float) @ stats).reshape(
                len(labels), k, -1
            )
            farthest_points.append(block.leaders(scores + block.lengths))
        return PartialAggregate(totals, np.concatenate(farthest_points))

    def _move(self, aggregate: PartialAggregate) -> None:
        sums = aggregate.totals[..., :-2]
        sum_sq = aggregate.totals[0, :, -2].sum()
        sizes = aggregate.totals[..., -1]
        centres = self.borders[self.moving]
        n_rows = sizes[0].sum()
        means = np.divide(
            sums, sizes[..., None], out=centres.copy(), where=sizes[..., None] > 0
        )
        shifts = means - centres
        variance = (
            (sum_sq - np.square(sums[0].sum(0)).sum() / n_rows)
            / n_rows
            / sums.shape[-1]
        )
        is_empty = (sizes == 0) & (
            self._padding(np.repeat(self.ks, self.starts)[self.moving]) == 0
        )
        has_empty = is_empty.any(1)
        # Sort before summing so that restarts with the same clusters get exactly the same inertia.
        between_sum_sq = np.sort(np.einsum("fkj,fkj->fk", sums, means)).sum(1)
        self.inertias[self.moving] = np.where(
            has_empty, np.inf, sum_sq - between_sum_sq
        )

        # Reinitialise an empty cluster at the point farthest from its assigned centre.
        means[has_empty, is_empty[has_empty].argmax(1)] = aggregate.leaders[
            has_empty, 2:
        ]
        means, self.step = snap_to_grid(means), self.step + 1
        exceeds_tolerance = (
            np.einsum("fkj,fkj->f", shifts, shifts) > TOLERANCE * variance
        )
        is_active = (
            (exceeds_tolerance | has_empty)
            & (means != centres).any((1, 2))
            & (self.step < MAX_ITERATIONS)
        )
        self.moving = self.moving[is_active]
        self.borders[self.moving] = means[is_active]
        if not len(self.moving):
            best_idx = self.inertias.reshape(-1, self.starts).argmin(
                1
            ) + self.starts * np.arange(len(self.ks))
            self.borders, self.phase = self.borders[best_idx], MEASURING

    def _measure(self, block: VectorBlock) -> PartialAggregate:
        sums, sizes = cluster_sums(
            block.vectors, self.labels(block, self.borders), self.borders.shape[1]
        )
        return PartialAggregate(
            np.concatenate([sums, sizes[..., None]], axis=-1), np.zeros((0, 2))
        )

    def _finish(self, aggregate: PartialAggregate) -> None:
        self.means, self.phase = (
            aggregate.totals[..., :-1] / np.maximum(aggregate.totals[..., -1:], 1),
            DONE,
        )
