"""A SentencePiece model as weighted finite-state transducers over the tropical semiring.

A text's encoding is the shortest path through its composition with three transducers, in order:

* The normaliser deterministically rewrites characters and spaces.
* The lexicon maps characters to pieces. An out-of-vocabulary character takes a fallback arc,
  which emits its UTF-8 bytes or, without byte fallback, the unknown piece.
* The grammar weights each piece given the previous one. In a unigram model the weight is the
  negated score. BPE scores are merge ranks and are not additive, but a sequence is the BPE encoding
  if and only if no merge would span two adjacent pieces (Berglund and van der Merwe, 2023). Valid
  pairs have weight 1 and all others infinity, so the shortest path matches the model's encoding.

User-defined pieces in a BPE model bypass normalisation. Each leftmost-longest match is treated as
a separate word, whose single arc has a lower weight than any other path.

Transitions and weights are computed lazily, and words are deduplicated within a batch so that each
is searched only once.
"""

import re
from array import array
from collections.abc import Callable, Sequence
from math import inf

import numpy as np
import pyarrow as pa

from edgelog.llm.lattice import Lexicon, VectorizedCache, shortest_paths
from edgelog.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

WORDS_AT_ONCE = 2**13
ID_BATCH_SIZE = 2**16
UNKNOWN_PENALTY = 10.0
_WORD_START = re.compile(f"(?<!{SPACE}){SPACE}")
# Sentinel for characters that occur in no piece. Safe because no piece can contain a lone surrogate.
_UNKNOWN_CHAR = "\ud800"


class LazyDict(dict):
    """A dict that computes and caches missing values on first access."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key: object) -> object:
        value = self[key] = self.compute(key)
        return value


class Normaliser:
    """Applies the longest matching normalisation rule at each position and escapes spaces."""

    def __init__(self, model: PieceModel):
        self._model = model
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = array("I", model.character_map[4:trie_end])
        self._outputs = model.character_map[trie_end:]
        self._protected = re.compile(_regex_alternation(model.user_defined).encode())

    def __call__(self, text: bytes) -> str:
        if not text:
            return ""
        result = (self._rewrite(text) if self._units else text).decode(errors="replace")
        if self._model.remove_extra_spaces:
            result = re.sub("  +", " ", result).lstrip(" ")
        result = (" " * self._model.add_dummy_prefix + result).replace(" ", SPACE)
        return result.rstrip(SPACE) if self._model.remove_extra_spaces else result

    def _rewrite(self, text: bytes) -> bytearray:
        """Apply the model's normalisation rules, stored as a double-array trie over bytes."""
        units, result, start = self._units, bytearray(), 0

        def decode_offset(unit: int) -> int:
            return unit >> 10 << ((unit & 0x200) >> 6)

        while start < len(text):
            if self._protected.pattern and (
                match := self._protected.match(text, start)
            ):
                result += match[0]
                start = match.end()
                continue
            state = decode_offset(units[0])
            output = text[start : start + 1]
            end = start + 1
            for pos in range(start, len(text)):
                unit = units[state := state ^ text[pos]]
                if unit & 0x800000FF != text[pos]:
                    break
                state ^= decode_offset(unit)
                if unit & 0x100:
                    offset = units[state] & 0x7FFFFFFF
                    output = self._outputs[offset : self._outputs.index(0, offset)]
                    end = pos + 1
            result += output
            start = end
        return result


class MergeGrammar:
    """Determines which pieces can be adjacent in a BPE encoding."""

    def __init__(self, scores: dict[str, float]):
        self._ranks = {piece: -score for piece, score in scores.items()}
        self._histories = LazyDict(self._history)

    def weight(self, previous: str, piece: str) -> float:
        """Return 1 if the pieces can be adjacent, otherwise infinity.

        Replays both merge histories in rank order, checking for a merge across the boundary.
        """
        if not (self._histories[previous] and self._histories[piece]):
            return inf
        left = iter(self._histories[previous])
        right = iter(self._histories[piece])
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(left), next(
            right
        )
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return inf
            if left_rank > right_rank:
                right_rank, right_symbol, _ = next(right)
            elif left_rank < inf:
                left_rank, _, left_symbol = next(left)
            else:
                return 1.0

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return each merge's rank for a piece, with the first and last symbols before that merge.

        Returns an empty list if merging the piece's characters does not produce it.
        """
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            ranks = [self._ranks.get(a + b, inf) for a, b in zip(symbols, symbols[1:])]
            if (rank := min(ranks)) == inf:
                return []
            steps.append((rank, symbols[0], symbols[-1]))
            pos = ranks.index(rank)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return [*steps, (inf, piece, piece)]


class Encoder:
    """Encodes texts as piece ids.

    A piece's arc label is its id. Higher labels represent characters that need a fallback.
    """

    def __init__(self, model: PieceModel):
        self._normalise = Normaliser(model)
        self._pieces = len(model.pieces)
        ids_by_kind = LazyDict(
            lambda kind: [i for i, k in enumerate(model.kinds) if k == kind]
        )
        self._byte_ids = np.array(
            sorted(ids_by_kind[BYTE], key=model.pieces.__getitem__), np.int32
        )
        self._unknown = ids_by_kind[UNKNOWN][0]
        scores = {model.pieces[i]: model.scores[i] for i in ids_by_kind[NORMAL]}
        symbols = [
            *model.pieces,
            *sorted(set("".join(scores)) - scores.keys()),
            _UNKNOWN_CHAR,
        ]
        user_defined = set(ids_by_kind[USER_DEFINED])
        fallbacks = range(self._pieces, len(symbols))
        labels = {
            symbols[i]: i for i in (*ids_by_kind[NORMAL], *fallbacks, *user_defined)
        }
        self._whole = re.compile(_regex_alternation(model.user_defined))
        self._foreign = labels[_UNKNOWN_CHAR]
        self._lexicon = Lexicon(labels, self._foreign)
        # If no piece spans a word boundary, words can be encoded independently.
        self._by_word = not any(_WORD_START.search(piece, 1) for piece in scores)
        grammar = MergeGrammar(scores)
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY

        def compute_weight(prev_label: int, label: int) -> float:
            if label in user_defined:
                return -(len(symbols[label]) ** 2)
            if model.algorithm == BPE:
                previous = (
                    _UNKNOWN_CHAR if prev_label in user_defined else symbols[prev_label]
                )
                return grammar.weight(previous, symbols[label])
            return -scores.get(symbols[label], unknown_score)

        self._weight = VectorizedCache(compute_weight, np.float32, 20)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Encode a batch of complete UTF-8 texts, returning one array of ids per text."""
        normalised = [self._normalise(text) for text in texts]
        codepoints = np.frombuffer("".join(normalised).encode("utf-32-le"), np.int32)
        if not len(codepoints):
            return [codepoints] * len(texts)
        text_bounds = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_space = codepoints == ord(SPACE)
        is_boundary[1:-1] = self._by_word & is_space[1:] & ~is_space[:-1]
        is_boundary[text_bounds] = True
        if self._whole.pattern:
            for text, text_mask in zip(
                normalised, (is_boundary[start:] for start in text_bounds)
            ):
                for start, end in map(re.Match.span, self._whole.finditer(text)):
                    text_mask[start:end] = False
                    text_mask[start] = text_mask[end] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(bounds * codepoints.itemsize),
            pa.py_buffer(codepoints),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = words.dictionary_encode()
        batch_starts = range(0, len(words.dictionary), WORDS_AT_ONCE)
        paths = [
            self._encode_words(words.dictionary.slice(i, WORDS_AT_ONCE))
            for i in batch_starts
        ]
        ids = pa.concat_arrays(paths).take(words.indices)
        splits = ids.offsets.to_numpy()[np.searchsorted(bounds, text_bounds[1:-1])]
        return [
            self._fuse_unknowns(seq) for seq in np.split(ids.values.to_numpy(), splits)
        ]

    def _encode_words(self, words: pa.LargeBinaryArray) -> pa.ListArray:
        _, offsets, content = words.buffers()
        bounds = np.frombuffer(offsets, np.int64)[words.offset :][: len(words) + 1] // 4
        codepoints = np.frombuffer(content, np.int32, bounds[-1])[bounds[0] :]
        bounds -= bounds[0]
        arcs = self._lexicon.compose(codepoints, bounds)
        ends, labels = shortest_paths(arcs, bounds, self._weight, self._foreign)
        is_fallback = labels >= self._pieces
        sizes = np.ones(len(labels), np.int64)
        fallback_chars = codepoints[ends[is_fallback] - 1]
        fallback_ids = self._unknown
        if len(self._byte_ids):
            sizes[is_fallback] += np.searchsorted([0x7F, 0x7FF, 0xFFFF], fallback_chars)
            utf8_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
            fallback_ids = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        ids = labels.repeat(sizes).astype(np.int32)
        ids[is_fallback.repeat(sizes)] = fallback_ids
        word_starts = np.r_[0, sizes.cumsum()][np.searchsorted(ends, bounds, "right")]
        return pa.ListArray.from_arrays(word_starts, ids)

    def _fuse_unknowns(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one, unless byte fallback is enabled."""
        if len(self._byte_ids):
            return ids
        return ids[(ids != self._unknown) | (np.diff(ids, prepend=-1) != 0)]


class Decoder:
    """Decodes piece ids deterministically by inverting the lexicon and unescaping spaces."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._outputs = np.array(
            [*map(self._output, model.pieces, model.kinds)], object
        )

    def decode(self, ids: Sequence[int] | np.ndarray) -> str | None:
        """Decode ids to text, or return None if any id is out of vocabulary.

        Control pieces are dropped, and each invalid UTF-8 byte is replaced with U+FFFD.
        """
        model = self._model
        ids = np.asarray(ids)
        content = bytearray()
        pos = 0
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(model.pieces):
            return None
        at_start = model.add_dummy_prefix or model.remove_extra_spaces
        while at_start and pos < len(ids):
            has_prefix = model.pieces[ids[pos]].startswith(SPACE)
            content += self._outputs[ids[pos]][has_prefix:]
            at_start = not content and (model.remove_extra_spaces or not has_prefix)
            pos = pos + 1
        for start in range(pos, len(ids), ID_BATCH_SIZE):
            content += b"".join(
                self._outputs[ids[start : start + ID_BATCH_SIZE]].tolist()
            )
        try:
            return content.decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcff]", "\ufffd", content.decode(errors="surrogateescape")
            )

    def _output(self, piece: str, kind: int) -> bytes:
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        special_outputs = {CONTROL: "", UNKNOWN: self._model.unknown_text}
        return special_outputs.get(kind, piece.replace(SPACE, " ")).encode()


def _regex_alternation(literals: list[str]) -> str:
    return "|".join(map(re.escape, literals))
