"""Winnowing: assign each sliding window of a text an anchor that depends only on its bytes.

A window's anchor, or minimiser, is its lowest-hash substring of just over half the window length
(Schleimer et al., 2003). Identical windows have the same anchor at the same offset, and adjacent
windows usually share one, so a text has only about four anchors per window length.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from edgelog.llm.hashing import RollingHash
from edgelog.llm.suffix_arrays import Segment

# An anchor that occurs more often than this within a chunk indicates periodic text.
MAX_RECURRENCES = 8
_POSITION_BITS = np.uint64(2**24 - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    A run covers window start offsets in ``[first, stop)``. ``context`` hashes the bytes from just
    before the first window to the anchor. ``opens`` flags runs that begin the text, a chunk or a
    period. These have no context, and ``segments`` never extends a repeat across their start.
    """

    first: np.ndarray
    stop: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    context: np.ndarray
    opens: np.ndarray

    def segments(
        self, text: bytes, window: int, shared: set[int], diverse: set[int]
    ) -> dict[tuple[int, Segment], list[int]]:
        """Group the positions of ``diverse`` anchors by anchor and suffix segment.

        Suffixes are truncated where subsequent anchors are no longer in ``shared``, since no
        repeated substring can extend further.
        """
        positions_by_key, end = defaultdict(list), None
        for first, stop, position, anchor, _, is_start in zip(
            *(arr[::-1].tolist() for arr in self)
        ):
            end = (end or stop - 1 + window) if anchor in shared else None
            if anchor in diverse:
                prefix = text[first if is_start else first - 1 : position][::-1]
                segment = Segment(
                    text[position:end], prefix, position - stop + 1, position - first
                )
                positions_by_key[anchor, segment].append(position)
            if is_start:
                end = None
        return positions_by_key


class Winnower:
    """Computes a text's anchor runs in chunks (sheets) of ``sheet_bytes`` window start offsets."""

    def __init__(self, window: int, sheet_bytes: int):
        if window < 1 or sheet_bytes < 1 or window + sheet_bytes > _POSITION_BITS:
            raise ValueError(
                "window and sheet must be positive, and below 16 MiB together"
            )
        self.window = window
        self.sheet_bytes = sheet_bytes
        self._anchor_bytes = window // 2 + 1
        self._hash = RollingHash()

    def sheets(self, text: bytes) -> Iterator[Runs]:
        """Yield the runs of each chunk, with positions relative to the start of the text."""
        data = np.frombuffer(text, np.uint8)
        for start in range(0, len(text) - self.window + 1, self.sheet_bytes):
            yield self._runs(
                data[start : start + self.sheet_bytes + self.window - 1], start
            )

    def segments_by_sheet(
        self, text: bytes, shared: set[int], diverse: set[int]
    ) -> Iterator[tuple[int, Segment, list[int]]]:
        """Yield (anchor, segment, positions), truncating segments at chunk or period boundaries."""
        for runs in self.sheets(text):
            positions_by_key = runs.segments(text, self.window, shared, diverse)
            yield from (
                (*key, positions) for key, positions in positions_by_key.items()
            )

    def segments_up_to(
        self, max_bytes: int, text: bytes, shared: set[int], diverse: set[int]
    ) -> Iterator[tuple[int, Segment, list[int]]]:
        """Like ``segments_by_sheet``, but extend across chunks and periods, up to ``max_bytes``.

        The limit is measured from the anchor, so identical suffixes are truncated to the same
        length regardless of their position.
        """
        end = None
        for runs in reversed(list(self.sheets(text))):
            for first, stop, position, anchor in zip(
                *(arr[::-1].tolist() for arr in runs[:4])
            ):
                end = (end or stop - 1 + self.window) if anchor in shared else None
                if anchor in diverse:
                    suffix = text[position : min(end, position + max_bytes)]
                    prefix = text[max(first - 1, 0) : position][::-1]
                    segment = Segment(
                        suffix, prefix, position - stop + 1, position - first
                    )
                    yield anchor, segment, [position]

    def _runs(self, chunk: np.ndarray, start: int) -> Runs:
        hashes = self._hash.windows(chunk, self._anchor_bytes)
        ranks = hashes & ~_POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_minimum(ranks, self.window - self._anchor_bytes + 1)
        change_points = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        bounds = np.concatenate(([0], change_points, [len(minima)]))
        first = bounds[:-1]
        position = (minima[first] & _POSITION_BITS).view(np.int64)
        anchor = hashes[position].view(np.int64)
        is_start = first == 0
        if len(anchor) - len(set(anchor.tolist())) >= MAX_RECURRENCES:
            _, inverse, counts = np.unique(
                anchor, return_inverse=True, return_counts=True
            )
            is_start |= counts[inverse] > MAX_RECURRENCES
        context = hashes[first - 1].view(np.int64) ^ (position - first)
        context[is_start] = 0
        return Runs(
            first + start,
            bounds[1:] + start,
            position + start,
            anchor,
            context,
            is_start,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
