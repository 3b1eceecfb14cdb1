"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from edgelog.llm.hashing import RollingHash


class Tile(NamedTuple):
    """A match of ``length`` tokens between a test item and a document, at 0-based token offsets."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence with a ``free`` mask of the tokens not yet covered by a tile."""

    def __init__(self, tokens: np.ndarray, hasher: RollingHash):
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)
        self._hasher = hasher

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of ``length`` unmarked tokens."""
        free_cumsum = np.concatenate(([0], self.free.cumsum()))
        starts = np.flatnonzero(free_cumsum[length:] - free_cumsum[:-length] == length)
        return starts, self._hasher.windows(self.tokens, length)[starts]


def greedy_string_tiling(
    item_tokens: np.ndarray, doc_tokens: np.ndarray, min_match: int, hasher: RollingHash
) -> list[Tile]:
    """Repeatedly mark the longest match of unmarked tokens, down to ``min_match`` tokens.

    Tiles never overlap in either sequence and may appear in any order in the document. Ties are
    broken by earliest item offset, then document offset. Binary search on the match length avoids
    enumerating pairs of matches, so periodic text is no more expensive than prose.
    """
    item = _TokenSequence(item_tokens, hasher)
    doc = _TokenSequence(doc_tokens, hasher)

    def has_no_match(length: int) -> bool:
        return not _isin_small(
            doc.free_windows(length)[1], item.free_windows(length)[1]
        ).any()

    tiles = []
    lengths = range(min_match, min(len(item_tokens), len(doc_tokens)) + 1)
    while item.free.any() and (cutoff := bisect_left(lengths, True, key=has_no_match)):
        tiles += _mark_matches(item, doc, lengths[cutoff - 1])
        lengths = lengths[: cutoff - 1]
    return tiles


def _mark_matches(item: _TokenSequence, doc: _TokenSequence, length: int) -> list[Tile]:
    """Mark and return all tiles of one length, comparing tokens to rule out hash collisions."""
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_shared = _isin_small(doc_hashes, item_hashes)
    spans_by_hash = defaultdict(deque)
    tiles = []
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        spans_by_hash[window_hash].append(slice(start, start + length))
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        span = slice(start, start + length)
        while spans_by_hash[window_hash] and item.free[span].all():
            doc_span = spans_by_hash[window_hash].popleft()
            if doc.free[doc_span].all() and np.array_equal(
                item.tokens[span], doc.tokens[doc_span]
            ):
                item.free[span] = doc.free[doc_span] = False
                tiles.append(Tile(start, doc_span.start, length))
    return tiles


def _isin_small(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but sort only the small ``test_values`` array."""
    test_values = np.sort(test_values)
    return np.searchsorted(test_values, values, "left") < np.searchsorted(
        test_values, values, "right"
    )
