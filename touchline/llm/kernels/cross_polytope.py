"""Multiprobe cross-polytope LSH (Andoni et al., 2015), with exact verification of colliding pairs."""

import math
from dataclasses import dataclass, replace

import numpy as np

from touchline.kernels.hashing import mix64

_ROTATION_ROUNDS = 3
_MIN_WIDTH = 64
_BLOCK_CELLS = 2**18
# With this many buckets per vector in each table, most probes hit no unrelated vector, so it need not be shuffled.
_BUCKETS_PER_VECTOR = 32
_TUNING_PAIRS = 1000
_MIN_COLLISION_RATE = 0.02

MISS_PROBABILITY = 1e-5


@dataclass(frozen=True)
class CrossPolytope:
    """A locality-sensitive hash (LSH) family for cosine similarity.

    Each hash function randomly rotates a vector and returns the nearest signed axis. A bucket id combines
    ``hashes`` such values. In each table, a vector has one home bucket and probes the next most likely
    ones, for ``probes`` buckets in total. Use ``tuned`` to choose the parameters for a dataset.
    """

    tables: int = 8
    hashes: int = 3
    probes: int = 4
    seed: int = 42

    @classmethod
    def tuned(
        cls, threshold: float, count: int, dim: int, miss_prob: float = MISS_PROBABILITY
    ) -> "CrossPolytope":
        """Return a family tuned for an all-pairs search over ``count`` vectors of dimension ``dim``.

        The number of hashes grows with ``count`` to keep buckets sparse and avoid quadratic work.
        The number of tables is chosen so that a pair at ``threshold`` is missed with probability
        at most ``miss_prob``, regardless of the vector count and dimension.
        """
        min_hashes = math.ceil(
            math.log(max(count, 1) * _BUCKETS_PER_VECTOR, 2 * _padded_width(dim))
        )
        family = cls(hashes=max(cls.hashes, min_hashes))
        collision_rate = family.meeting_rate(threshold, dim)
        if collision_rate < _MIN_COLLISION_RATE:
            raise ValueError(
                f"A cosine of {threshold} is too low to find its pairs among {count} vectors by hashing"
            )
        return replace(
            family,
            tables=math.ceil(
                math.log(miss_prob, max(1 - collision_rate, 1 / _TUNING_PAIRS))
            ),
        )

    def meeting_rate(self, cosine: float, dim: int) -> float:
        """Estimate the per-table collision probability at the given cosine similarity from random pairs."""
        rng = np.random.default_rng(self.seed)
        vectors = normalize_vectors(
            rng.normal(size=(_TUNING_PAIRS, _padded_width(dim)))
        )
        noise = rng.normal(size=vectors.shape)
        orthogonal = normalize_vectors(
            noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
        )
        left = self.buckets(vectors)
        right = self.buckets(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)
        return float(
            ((left[..., :1] == right) | (right[..., :1] == left)).any(axis=2).mean()
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the home bucket followed by the probe buckets for each unit vector and table."""
        width = _padded_width(vectors.shape[1])
        rotations = self.tables * self.hashes
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROTATION_ROUNDS, width, 1, rotations)
        )
        batch_size = max(_BLOCK_CELLS // (width * rotations), 1)
        batches = []
        for start in range(0, len(vectors), batch_size):
            rotated = np.pad(
                vectors[start : start + batch_size].T,
                ((0, width - vectors.shape[1]), (0, 0)),
            )[..., None]
            for sign_flips in signs:
                rotated = hadamard_transform(
                    np.multiply(rotated, sign_flips, dtype=np.float32, order="C")
                )
            batches.append(
                self._probe(
                    np.moveaxis(rotated, 0, -1).reshape(
                        -1, self.tables, self.hashes, width
                    )
                )
            )
        return np.concatenate(batches).view(np.int64)

    def _probe(self, rotated: np.ndarray) -> np.ndarray:
        """Compute the probe sequence. Each extra probe swaps one hash for a next-best axis, smallest margin first."""
        width = rotated.shape[-1]
        magnitudes, axes = np.abs(rotated), []
        for _ in range(self.probes):
            axes.append(magnitudes.argmax(axis=-1, keepdims=True))
            np.put_along_axis(magnitudes, axes[-1], -1, axis=-1)
        axes = np.concatenate(axes, axis=-1)
        values = np.take_along_axis(rotated, axes, axis=-1)
        function_ids = np.arange(self.tables * self.hashes).reshape(
            self.tables, self.hashes, 1
        )
        hash_values = mix64((function_ids * width + axes) * 2 + (values < 0))
        home_bucket = hash_values[..., :1].sum(axis=2)
        deltas = (hash_values[..., 1:] - hash_values[..., :1]).reshape(
            len(rotated), self.tables, -1
        )
        margins = (np.abs(values[..., :1]) - np.abs(values[..., 1:])).reshape(
            deltas.shape
        )
        top_probes = np.argsort(margins, axis=-1, kind="stable")[..., : self.probes - 1]
        return np.concatenate(
            (
                home_bucket,
                home_bucket + np.take_along_axis(deltas, top_probes, axis=-1),
            ),
            axis=-1,
        )


def _padded_width(dim: int) -> int:
    """Return the power-of-two width that vectors of dimension ``dim`` are padded to."""
    return max(_MIN_WIDTH, 1 << (dim - 1).bit_length())


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform in place along the first axis."""
    for level in range(len(values).bit_length() - 1):
        halves = values.reshape(2**level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return values


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of any magnitude in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def filter_first_collisions(
    buckets: np.ndarray, bucket: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the pairs colliding in ``bucket`` that do not also collide in an earlier table or a smaller bucket.

    ``buckets`` holds each vector's buckets up to and including the current table. Two vectors collide
    when one's home bucket is a home or probe bucket of the other. Keeping only the first collision
    deduplicates the pairs without materializing them in a table.
    """
    current_table = buckets.shape[1] - 1
    for table in range(current_table + 1):
        left_buckets = buckets[left, table]
        right_buckets = buckets[right, table]
        seen = np.zeros(len(left), bool)
        for indexed, query in (
            (left_buckets, right_buckets),
            (right_buckets, left_buckets),
        ):
            seen |= (indexed[:, :1] == query).any(axis=1) & (
                (indexed[:, 0] < bucket) | (table < current_table)
            )
        left, right = left[~seen], right[~seen]
        if not len(left):
            break
    return left, right
