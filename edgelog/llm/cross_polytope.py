"""Multiprobe cross-polytope locality-sensitive hashing (LSH) (Andoni et al., 2015).

A vector is randomly rotated and hashed to its nearest signed axis. The rotation is approximated by
three rounds of sign flips and fast Hadamard transforms. A bucket key combines several such axes.
Besides its own (*home*) bucket, a vector also probes the next closest buckets.
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from edgelog.llm.hashing import mix64

ROUNDS = 3
MIN_WIDTH = 64
BUCKETS_PER_VECTOR = 16
CALIBRATION_PAIRS = 2_000
VECTOR_BATCH_SIZE = 512
_NO_BUCKET = np.iinfo(np.int64).max


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns whose length is a power of two."""
    width, count = columns.shape
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(2**level, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, count) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytope:
    """LSH for vectors padded to ``width``: ``tables`` hash tables, each keyed by ``axes`` axes."""

    width: int
    axes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimensions: int,
        size: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytope":
        """Choose parameters that achieve ``recall`` for pairs with cosine similarity ``threshold``.

        Key length grows with the corpus ``size`` to keep buckets sparse, and tables are added to
        maintain recall. The recall of a single table is estimated from random pairs.
        """
        width = max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        axes = math.ceil(math.log(BUCKETS_PER_VECTOR * max(size, 1), 2 * width))
        single_table = cls(width, axes, 1, probes, seed)
        left, orthogonal = np.random.default_rng(seed).normal(
            size=(2, CALIBRATION_PAIRS, width)
        )
        left /= np.linalg.norm(left, axis=1, keepdims=True)
        orthogonal -= left * (left * orthogonal).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left_keys = single_table.buckets(left)[:, 0]
        right_keys = single_table.buckets(right)[:, 0]
        collisions = (
            probes_hit_home_bucket(left_keys, right_keys)
            | probes_hit_home_bucket(right_keys, left_keys)
        ).sum()
        miss_rate = 1 - (collisions + 1) / (CALIBRATION_PAIRS + 2)
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by (vector, table, probe). Probe 0 is the home bucket."""
        return np.stack(
            [self.probe(vectors, table) for table in range(self.tables)], axis=1
        )

    def probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Return one table's bucket keys by (vector, probe). Vectors are hashed independently."""
        count = len(vectors)
        keys, costs = mix64(np.full((count, 1), table + 1, np.uint64)), np.zeros(
            (count, 1)
        )
        for rotation in self._flips[table]:
            rotated = vectors.T
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            nearest = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            values = np.take_along_axis(rotated.T, nearest, axis=1)
            vertices = (2 * nearest + (values < 0)).astype(np.uint64)
            axis_costs = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            keys = mix64(keys[:, :, None] + vertices[:, None, :]).reshape(count, -1)
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(count, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys, costs = (
                np.take_along_axis(array, best, axis=1) for array in (keys, costs)
            )
        return keys.view(np.int64)

    @cached_property
    def _flips(self) -> np.ndarray:
        shape = (self.tables, self.axes, ROUNDS, self.width, 1)
        return np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)


class CollisionDeduplicator:
    """Selects one canonical bucket for each colliding pair, so that the pair is counted once.

    A vector's keys are larger than the vector itself, so they are recomputed instead of being
    shuffled with it. They are computed lazily, as most similar pairs collide in the first table.
    """

    def __init__(self, lsh: CrossPolytope, vectors: np.ndarray):
        self._hashing, self._vectors = lsh, vectors
        self._keys = np.zeros((lsh.tables, len(vectors), lsh.probes), np.int64)
        self._known = np.zeros((lsh.tables, len(vectors)), bool)

    def first(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's smallest colliding home bucket in the first table with a collision."""
        buckets = np.full(len(left), _NO_BUCKET)
        pending = np.arange(len(left))
        for table in range(self._hashing.tables):
            if not len(pending):
                break
            left_keys, right_keys = self._probes(
                table, np.stack([left[pending], right[pending]])
            )
            buckets[pending] = np.minimum(
                np.where(
                    probes_hit_home_bucket(left_keys, right_keys),
                    right_keys[:, 0],
                    _NO_BUCKET,
                ),
                np.where(
                    probes_hit_home_bucket(right_keys, left_keys),
                    left_keys[:, 0],
                    _NO_BUCKET,
                ),
            )
            pending = pending[buckets[pending] == _NO_BUCKET]
        return buckets

    def _probes(self, table: int, rows: np.ndarray) -> np.ndarray:
        uncached = np.unique(rows[~self._known[table, rows]])
        for start in range(0, len(uncached), VECTOR_BATCH_SIZE):
            batch = uncached[start : start + VECTOR_BATCH_SIZE]
            self._keys[table, batch] = self._hashing.probe(self._vectors[batch], table)
        self._known[table, uncached] = True
        return self._keys[table, rows]


def probes_hit_home_bucket(
    query_keys: np.ndarray, target_keys: np.ndarray
) -> np.ndarray:
    """Return, per row, whether the query's probes in one table include the target's home bucket."""
    return (query_keys == target_keys[:, :1]).any(axis=1)
