"""Multiprobe cross-polytope LSH for unit vectors (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash rotates a vector and returns the nearest signed axis. The rotation is approximated in O(d log d) by three
passes of random sign flips and a fast Hadamard transform. A table's bucket key combines several hashes. Besides its
primary bucket, a vector probes the buckets given by the second-nearest axis of the hashes with the smallest margins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from salesmart.llm.arrays import mix64

_MIN_PADDED_DIMENSION = 64
_ROTATION_PASSES = 3
_N_TRIALS = 2_000


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """An LSH family of `tables` tables with `hashes` hashes and `probes` probes each, including the primary bucket."""

    tables: int
    hashes: int
    probes: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, n_vectors: int, dimension: int, cosine: float, recall: float, probes: int
    ) -> CrossPolytopeLSH:
        """Choose enough hashes to separate unrelated vectors, and enough tables to reach `recall` at exactly `cosine`.

        The per-table collision probability depends only on the angle, so it is estimated from random pairs at that angle.
        """
        padded_dim = _padded_dimension(dimension)
        n_hashes = max(math.ceil(math.log(100 * n_vectors + 1, 2 * padded_dim)), 2)
        single_table = cls(1, n_hashes, min(probes, 2**n_hashes))
        left, noise = np.random.default_rng(0).normal(size=(2, _N_TRIALS, padded_dim))
        left = l2_normalize(left)
        orthogonal = l2_normalize(
            noise - left * (noise * left).sum(axis=1, keepdims=True)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        buckets = single_table.buckets(np.vstack([left, right]))
        pair_indices = np.arange(_N_TRIALS)
        n_collisions = find_first_collision(
            buckets, pair_indices, pair_indices + _N_TRIALS
        )[0].sum()
        collision_prob = max(n_collisions - math.sqrt(_N_TRIALS), 1) / _N_TRIALS
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            n_hashes,
            single_table.probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to 64-bit bucket ids, indexed by vector, table and probe. Probe 0 is the primary bucket."""
        padded = np.zeros(
            (_padded_dimension(vectors.shape[1]), len(vectors)), np.float32
        )
        padded[: vectors.shape[1]] = vectors.T
        # One mask per possible probe, marking the hashes that use their second-nearest axis.
        probe_masks = (np.arange(2**self.hashes)[:, None] >> np.arange(self.hashes)) & 1
        buckets = np.empty((len(vectors), self.tables, self.probes), np.uint64)
        for table in range(self.tables):
            axes, margins = zip(
                *(
                    _find_two_nearest_axes(self._rotated(padded, table, hash_index))
                    for hash_index in range(self.hashes)
                )
            )
            best_masks = probe_masks[
                np.argsort(np.square(margins).T @ probe_masks.T, axis=1, kind="stable")[
                    :, : self.probes
                ]
            ]
            keys = np.full(best_masks.shape[:2], table + 1, np.uint64)
            for hash_index, nearest_axes in enumerate(axes):
                keys = mix64(keys) + np.take_along_axis(
                    nearest_axes, best_masks[:, :, hash_index], axis=1
                )
            buckets[:, table] = mix64(keys)
        return buckets.view(np.int64)

    def _rotated(self, columns: np.ndarray, table: int, hash_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, hash_index])
        for signs in rng.choice(
            np.float32([-1, 1]), (_ROTATION_PASSES, len(columns), 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    dimension, n_columns = columns.shape
    columns = np.ascontiguousarray(columns / math.sqrt(dimension))
    for level in range(dimension.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_columns << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return columns


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Normalize non-zero rows to unit length, first scaling by a power of two so that squaring cannot overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_first_collision(
    buckets: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row pair, whether either probes the other's primary bucket in any table, and the first such bucket."""
    collided = np.zeros(len(left_rows), bool)
    first_buckets = np.zeros(len(left_rows), np.int64)
    pending = np.arange(len(left_rows))
    for table in range(buckets.shape[1]):
        for indexed_rows, query_rows in (
            (left_rows, right_rows),
            (right_rows, left_rows),
        ):
            if not len(pending):
                return collided, first_buckets
            primary_buckets = buckets[indexed_rows[pending], table, 0]
            is_hit = (
                buckets[query_rows[pending], table] == primary_buckets[:, None]
            ).any(axis=1)
            collided[pending[is_hit]], first_buckets[pending[is_hit]] = (
                True,
                primary_buckets[is_hit],
            )
            pending = pending[~is_hit]
    return collided, first_buckets


def _padded_dimension(dimension: int) -> int:
    return max(1 << (dimension - 1).bit_length(), _MIN_PADDED_DIMENSION)


def _find_two_nearest_axes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each column's two nearest signed axes, and the margin between them."""
    magnitudes = np.abs(columns)
    column_indices = np.arange(columns.shape[1])
    best = magnitudes.argmax(axis=0)
    best_magnitudes = magnitudes[best, column_indices]
    magnitudes[best, column_indices] = -1
    second = magnitudes.argmax(axis=0)
    axes = [2 * axis + (columns[axis, column_indices] < 0) for axis in (best, second)]
    return (
        np.stack(axes, axis=1).astype(np.uint64),
        best_magnitudes - magnitudes[second, column_indices],
    )
