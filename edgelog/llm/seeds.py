"""Tokenization and *seeds*, the token n-grams used to match documents with benchmark items."""

from collections.abc import Iterator

import numpy as np

from edgelog.llm.hashing import RollingHash
from edgelog.llm.texts import iter_lowercase_code_points
from edgelog.llm.tiling import greedy_string_tiling

# A seed that occurs more often than this in a benchmark is treated as template text.
TEMPLATE_OCCURRENCE_THRESHOLD = 16
# Kana and Han ideographs are written without spaces, so each character is its own token.
_CJK_RANGE = (0x3040, 0xA000)
_FILTER_BITS = 24


def tokenize(texts: list[bytes], hasher: RollingHash) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes for all texts, and the offsets delimiting each text."""
    tokens = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for code_points, text_indices in iter_lowercase_code_points(texts, str.isalnum):
        in_token = code_points != 0
        in_non_cjk_token = in_token & (
            (code_points < _CJK_RANGE[0]) | (code_points >= _CJK_RANGE[1])
        )
        is_boundary = ~(in_non_cjk_token[1:] & in_non_cjk_token[:-1])
        starts, ends = (
            np.flatnonzero(mask & is_boundary) + 1
            for mask in (in_token[1:], in_token[:-1])
        )
        tokens.append(hasher.spans(code_points, starts, ends))
        counts += np.bincount(text_indices[starts], minlength=len(texts))
    return np.concatenate(tokens), np.r_[0, counts.cumsum()]


def extract_text_seeds(
    texts: list[bytes], ngram_size: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seeds of all texts in order, and the offsets delimiting each text's seeds."""
    tokens, offsets = tokenize(texts, hasher)
    positions, seeds = _hash_ngrams(tokens, offsets, ngram_size, hasher)
    return seeds, np.searchsorted(positions, offsets)


class SeedIndex:
    """An in-memory index of a small benchmark's seeds, sorted by hash for searching texts."""

    def __init__(
        self, ids: list, texts: list[bytes], min_match: int, min_coverage: float
    ):
        self.ids = ids
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.tokens, self.bounds = tokenize(texts, RollingHash())
        self.sizes = np.diff(self.bounds)
        self.hasher = RollingHash()
        positions, seeds = _hash_ngrams(
            self.tokens, self.bounds, min_match, RollingHash()
        )

        # Template seeds would match a document with every item that uses the template. If they
        # alone cannot reach min_coverage for an item, skip indexing them and assume they match.
        _, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        is_template = counts[inverse] > TEMPLATE_OCCURRENCE_THRESHOLD
        items, covered = self._covered(positions[is_template])
        self.granted = np.zeros(len(ids), np.int64)
        self.granted[items] = np.where(
            covered / self.sizes[items] < min_coverage, covered, 0
        )
        is_indexed = ~is_template | (
            self.granted[_find_text_indices(self.bounds, positions)] == 0
        )

        order = np.argsort(seeds[is_indexed])
        self.seeds = seeds[is_indexed][order]
        self.places = positions[is_indexed][order]
        self.occupied = np.zeros(2**_FILTER_BITS // 8, np.uint8)
        np.bitwise_or.at(self.occupied, *_filter_slots(self.seeds))

    def search(self, texts: list[bytes]) -> list[list[tuple]]:
        """For each text, return the id, token count, coverage and tiles of each item it contains."""
        tokens, offsets = tokenize(texts, self.hasher)
        positions, seeds = _hash_ngrams(tokens, offsets, self.min_match, self.hasher)
        byte_indices, bit_masks = _filter_slots(seeds)
        hits = np.flatnonzero(self.occupied[byte_indices] & bit_masks)
        starts, ends = (
            np.searchsorted(self.seeds, seeds[hits], side) for side in ("left", "right")
        )
        match_ranges = np.stack(
            [_find_text_indices(offsets, positions[hits]), starts, ends], axis=1
        )[starts < ends]
        postings: dict[int, list[np.ndarray]] = {}
        for row, start, end in np.unique(match_ranges, axis=0).tolist():
            postings.setdefault(row, []).append(self.places[start:end])
        results: list[list[tuple]] = [[] for _ in texts]
        for row, matched_positions in postings.items():
            doc_tokens = tokens[offsets[row] : offsets[row + 1]]
            results[row] = list(
                self._tile(doc_tokens, np.sort(np.concatenate(matched_positions)))
            )
        return results

    def _tile(
        self, doc_tokens: np.ndarray, matched_positions: np.ndarray
    ) -> Iterator[tuple]:
        items, covered = self._covered(matched_positions)
        coverage_upper_bound = (covered + self.granted[items]) / self.sizes[items]
        for item in items[coverage_upper_bound >= self.min_coverage]:
            item_tokens = self.tokens[self.bounds[item] : self.bounds[item + 1]]
            tiles = greedy_string_tiling(
                item_tokens, doc_tokens, self.min_match, self.hasher
            )
            coverage = sum(tile.length for tile in tiles) / len(item_tokens)
            if coverage >= self.min_coverage:
                yield self.ids[item], len(item_tokens), coverage, sorted(tiles)

    def _covered(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item indices and covered token counts for the given sorted seed positions."""
        items, inverse = np.unique(
            _find_text_indices(self.bounds, positions), return_inverse=True
        )
        new_token_counts = np.minimum(
            np.diff(positions, append=len(self.tokens)), self.min_match
        )
        return items, np.bincount(inverse, new_token_counts).astype(np.int64)


def _find_text_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int, hasher: RollingHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the token n-grams that do not cross a text boundary."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    positions = np.flatnonzero(np.arange(len(tokens)) + ngram_size <= text_ends)
    return positions, hasher.windows(tokens, ngram_size)[positions]


def _filter_slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's byte index and bit mask in the bitmap prefilter.

    The prefilter lets most seeds skip the binary search.
    """
    slots = (seeds >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
    return slots >> 3, (1 << (slots & 7)).astype(np.uint8)
