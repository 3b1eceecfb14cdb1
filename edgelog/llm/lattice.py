"""Vectorized composition of texts with a lexicon, and shortest-path search over the lattice."""

from collections.abc import Callable, Mapping
from functools import cache
from itertools import count
from math import inf
from typing import NamedTuple

import numpy as np

# Below this many arcs in one step, a plain loop is faster than array operations.
FEW = 48
_ARC_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class VectorizedCache:
    """Apply a function of two small integers to arrays, caching results in 2^bits slots."""

    def __init__(self, compute: Callable[[int, int], float], dtype: type, bits: int):
        self.compute = compute
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(2**bits, -1)
        self._values = np.zeros(2**bits, dtype)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        slots = (keys.view(np.uint64) * _HASH_MULTIPLIER >> self._shift).view(np.int64)
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = [self.compute(*divmod(key, 2**32)) for key in new_keys.tolist()]
            values[misses] = np.array(computed)[inverse]
            self._keys[slots[misses]], self._values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values


class Arcs(NamedTuple):
    """Lattice arcs as parallel arrays of start positions, end positions and output labels."""

    start: np.ndarray
    end: np.ndarray
    label: np.ndarray


class Lexicon:
    """A trie-based transducer from vocabulary strings to labels, with one state per prefix.

    A single out-of-vocabulary character emits ``unknown_label``.
    """

    def __init__(self, labels: Mapping[str, int], unknown_label: int):
        prefixes = sorted(
            {word[:end] for word in labels for end in range(len(word) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._writes = np.array([labels.get(p, -1) for p in prefixes])
        self._foreign = unknown_label
        self._next = VectorizedCache(
            lambda state, code: states.get(prefixes[state] + chr(code), -1),
            np.int64,
            19,
        )

    def compose(self, code_points: np.ndarray, bounds: np.ndarray) -> Arcs:
        """Build the lattice arcs for the concatenated words delimited by ``bounds``."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = True
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        arc_chunks = []
        for length in count(1):
            states = self._next(states, code_points[starts + length - 1])
            if length == 1:
                unknown_starts = starts[states < 0]
                arc_chunks.append(
                    (
                        unknown_starts,
                        unknown_starts + 1,
                        np.full(len(unknown_starts), self._foreign),
                    )
                )
            active = np.flatnonzero(states >= 0)
            starts, states = starts[active], states[active]
            accepting = np.flatnonzero(self._writes[states] >= 0)
            arc_chunks.append(
                (
                    starts[accepting],
                    starts[accepting] + length,
                    self._writes[states[accepting]],
                )
            )
            extendable = np.flatnonzero(~is_boundary[starts + length])
            if not len(extendable):
                return Arcs(*map(np.concatenate, zip(*arc_chunks)))
            starts = starts[extendable]
            states = states[extendable]


def shortest_paths(
    arcs: Arcs, bounds: np.ndarray, weight: VectorizedCache, initial: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and labels of the arcs on each word's shortest path, in text order.

    An arc costs ``weight(previous_label, label)``, with ``initial`` as the previous label at the
    start of a word. Arcs are relaxed for all words at once, ordered by their end offset within the
    word. Only the lowest-cost path to each position is kept, which is exact if weights ignore the
    previous label or allow only one path.
    """
    position_depths = np.r_[
        0, np.arange(1, bounds[-1] + 1) - bounds[:-1].repeat(np.diff(bounds))
    ]
    arc_depths = position_depths.astype(np.min_scalar_type(position_depths.max()))[
        arcs.end
    ]
    order = np.argsort(arc_depths, kind="stable")
    # Start every word at position 0 so that it does not extend the previous word's path.
    starts = np.where(arcs.end - arcs.start == arc_depths, 0, arcs.start)[order]
    ends, labels = arcs.end[order], arcs.label[order]
    distance = np.r_[0.0, np.full(bounds[-1], inf)]
    best_labels, backpointers, offset = (
        np.full(len(distance), initial),
        np.zeros(len(distance), np.int64),
        0,
    )

    for size in np.bincount(arc_depths)[1:]:
        if size < FEW:
            break
        start, end, label = (
            column[offset : offset + size] for column in (starts, ends, labels)
        )
        cost = distance[start] + weight(best_labels[start], label)
        np.minimum.at(distance, end, cost)
        best = np.flatnonzero(cost == distance[end])
        best_labels[end[best]], backpointers[end[best]], offset = (
            label[best],
            start[best],
            offset + size,
        )
    for batch_start in range(offset, len(order), _ARC_BATCH_SIZE):
        cached_weight, batch = cache(weight.compute), slice(
            batch_start, batch_start + _ARC_BATCH_SIZE
        )
        for start, end, label in zip(
            *(column[batch].tolist() for column in (starts, ends, labels))
        ):
            cost = distance.item(start) + cached_weight(best_labels.item(start), label)
            if cost <= distance.item(end):
                distance[end], best_labels[end], backpointers[end] = cost, label, start

    on_path = np.zeros(len(distance), bool)
    positions = bounds[1:]
    while len(positions := positions[positions > 0]):
        on_path[positions], positions = True, backpointers[positions]
    return np.flatnonzero(on_path), best_labels[on_path]
