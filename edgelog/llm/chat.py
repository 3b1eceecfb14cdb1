"""Parse plain-text chat transcripts into turns and render them in a standard format.

A hidden Markov model labels a transcript line by line. Each state encodes a line's role and
whether the line starts a turn; the observations are its speaker marker and a few layout features.
Viterbi decoding can therefore assign roles to speakers identified only by name, and distinguish a
quoted marker from one that starts a turn.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    lit,
    replace,
    struct,
    transform,
)

from edgelog.llm.texts import map_texts, utf8

ROLES = ("system", "user", "assistant")
# A turn's first line has state ``ROLES.index(role)``; its continuation lines have that plus 3.
NUM_STATES = 2 * len(ROLES)
# Speaker names that indicate a role.
ROLE_WORDS = {
    "system": "system|sys|instructions?|context|developer",
    "user": "user|human|customer|client|visitor|question|q|me|prompt|nutzer|utilisateur|usuario",
    "assistant": "assistant|ai|bot|agent|model|answer|a|response|support|assistent|asistente",
}
# Possible values of each categorical line feature.
FEATURES = {
    "marker": ("none", "name", *ROLES),
    "style": ("none", "usual", "unusual"),
    "speaker": (
        "none",
        "only once",
        "first regular",
        "second regular",
        "other regular",
    ),
    "above": ("start", "gap", "no gap, as usual", "no gap, though usual"),
    "fenced": ("no", "yes"),
    "passage": ("none", "under 128", "under 256", "under 512", "longer"),
    "ending": ("blank", "question", "other"),
}
# Pseudocount of lines per state. This prior makes the model usable without training.
PRIOR_LINES = 20
# Prior probabilities of each feature's values, used to distribute the pseudocounts.
_FIRST_LINE_PRIORS = {
    "style": (0.02, 0.97, 0.01),
    "above": (0.25, 0.37, 0.37, 0.01),
    "fenced": (1 - 1e-6, 1e-6),
}
_ROLE_PRIORS = {
    "system": {
        "speaker": (0.01, 0.94, 0.02, 0.02, 0.01),
        "passage": (0.01, 0.32, 0.32, 0.25, 0.1),
        "ending": (0.01, 0.04, 0.95),
    },
    "user": {
        "speaker": (0.01, 0.3, 0.6, 0.06, 0.03),
        "passage": (0.01, 0.4, 0.3, 0.2, 0.09),
        "ending": (0.01, 0.39, 0.6),
    },
    "assistant": {
        "speaker": (0.01, 0.3, 0.06, 0.6, 0.03),
        "passage": (0.01, 0.2, 0.2, 0.24, 0.35),
        "ending": (0.01, 0.09, 0.9),
    },
}
_CONTINUATION_LINE_PRIORS = {
    "marker": (0.8, 0.08, 0.04, 0.04, 0.04),
    "style": (0.8, 0.05, 0.15),
    "speaker": (0.8, 0.14, 0.02, 0.02, 0.02),
    "above": (0.01, 0.15, 0.42, 0.42),
    "fenced": (0.8, 0.2),
    "passage": (0.8, 0.08, 0.04, 0.04, 0.04),
    "ending": (0.2, 0.1, 0.7),
}

_NAME = r"[^\W\d_][\w.'-]{0,19}(?: [\w.'-]{1,20})?"
_TIME = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
_MARKER = re.compile(
    "|".join(
        f"{_TIME}{style}(?: |$)"
        for style in (
            rf"({_NAME}):",
            rf"#{{1,4}} ({_NAME})(?::|$)",
            rf"\*\*({_NAME})(?::\*\*|\*\*:)",
            rf"\[({_NAME})\]:?",
            rf"<\|?({_NAME})\|?>",
        )
    )
)
_ROLE_WORD = re.compile("|".join(f"({words})" for words in ROLE_WORDS.values()))
_FEATURE_OFFSETS = np.cumsum([0, *map(len, FEATURES.values())])
_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>, confidence double"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition and emission log probabilities. The last transition row is the start state."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray | float = 0.0) -> "TranscriptModel":
        """Build a model from observed counts plus pseudocounts. Defaults to the prior alone."""
        counts = counts + _prior_counts()
        transitions = counts[:, :NUM_STATES]
        emissions = counts[:NUM_STATES, NUM_STATES:]
        totals = np.add.reduceat(emissions, _FEATURE_OFFSETS[:-1], axis=1).repeat(
            np.diff(_FEATURE_OFFSETS), 1
        )
        with np.errstate(divide="ignore"):
            return cls(
                np.log(transitions / transitions.sum(axis=1, keepdims=True)),
                np.log(emissions / totals),
            )

    def viterbi(self, features: np.ndarray) -> tuple[list[int], float]:
        """Return the most likely state sequence and its posterior probability."""
        emissions = sum(self.emissions.T[column] for column in features.T)
        transitions = self.transitions[:NUM_STATES]
        best = forward = self.transitions[NUM_STATES] + emissions[0]
        backpointers = np.zeros((len(emissions), NUM_STATES), np.int8)
        for line in range(1, len(emissions)):
            scores = best[:, None] + transitions
            backpointers[line], best = (
                scores.argmax(axis=0),
                scores.max(axis=0) + emissions[line],
            )
            forward = (
                np.logaddexp.reduce(forward[:, None] + transitions) + emissions[line]
            )
        path = [int(best.argmax())]
        for previous_states in backpointers[:0:-1]:
            path.append(int(previous_states[path[-1]]))
        return path[::-1], min(
            float(np.exp(best.max() - np.logaddexp.reduce(forward))), 1.0
        )

    def parse(self, transcript: bytes) -> tuple[list[tuple[str, str]], float]:
        """Return (role, text) turns, stripped of markers and outer whitespace, and a confidence."""
        text = transcript.decode(errors="replace").strip()
        if not text:
            return [], 1.0
        lines, turns = _split_lines(text), []
        features, marker_ends = extract_line_features(lines)
        states, confidence = self.viterbi(features)
        for line, marker_end, state in zip(lines, marker_ends, states):
            if state < len(ROLES):
                turns.append((ROLES[state], [line[marker_end:]]))
            else:
                turns[-1][1].append(line)
        return [
            (role, "\n".join(turn_lines).strip()) for role, turn_lines in turns
        ], confidence


def fit_transcript_model(
    labelled: DataFrame,
    text_column: str = "transcript",
    turns_column: str = "turn_starts",
) -> TranscriptModel:
    """Fit the model by counting transitions and emissions over all labelled transcripts.

    ``turns_column`` lists the zero-based starting ``line`` and the ``role`` of each turn.
    Transcripts are skipped if they are null, have no turn at line 0, or use an unknown role.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(_prior_counts(), np.int64)
        for text, starts in (row for batch in batches for row in zip(*batch.columns)):
            roles = {
                turn["line"]: turn["role"]
                for turn in filter(None, starts.as_py() or [])
            }
            if text.as_py() and 0 in roles and set(roles.values()) <= set(ROLES):
                lines = _split_lines(text.as_py().decode(errors="replace"))
                states = [NUM_STATES]
                for i in range(len(lines)):
                    continuation_state = states[-1] % len(ROLES) + len(ROLES)
                    states.append(
                        ROLES.index(roles[i]) if i in roles else continuation_state
                    )
                np.add.at(counts, (states[:-1], states[1:]), 1)
                np.add.at(
                    counts,
                    (np.c_[states[1:]], NUM_STATES + extract_line_features(lines)[0]),
                    1,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "lines": counts.flat[cells]})

    examples = labelled.select(
        utf8(text_column).alias("text"), col(turns_column).alias("turns")
    )
    cell_counts = (
        examples.mapInArrow(count_partition, "cell bigint, lines bigint")
        .groupBy("cell")
        .sum("lines")
    )
    totals = np.zeros_like(_prior_counts())
    for cell, line_count in cell_counts.collect():
        totals.flat[cell] = line_count
    return TranscriptModel.from_counts(totals)


def parse_transcripts(
    transcripts: DataFrame,
    model: TranscriptModel | None = None,
    id_columns: Sequence[str] = ("conv_id",),
    text_column: str = "transcript",
) -> DataFrame:
    """Return each row's ``id_columns``, parsed ``turns``, ``confidence`` and ``rendered`` chat.

    A null or blank transcript has no turns and renders as an empty string. Text before the first
    marker also forms a turn. Ties are broken in ``ROLES`` order. Each input row produces one output
    row, even if its id is null or duplicated. Other columns are ignored.
    """
    model = model or TranscriptModel.from_counts()
    parsed = map_texts(
        text_column, lambda texts: [model.parse(text) for text in texts], _TURNS_SCHEMA
    )
    rows = transcripts.select(struct(*id_columns).alias("ids"), parsed.alias("parsed"))
    return rows.select(
        "ids.*", "parsed.*", render_chatml(col("parsed.turns")).alias("rendered")
    )


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML, escaping ``<|`` as ``< |`` so that text cannot inject a turn."""

    def render_turn(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|"), lit("< |"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def extract_line_features(lines: list[str]) -> tuple[np.ndarray, list[int]]:
    """Return each line's indices into the flattened ``FEATURES`` values and its marker end offset.

    *Usual* means most common among the transcript's markers outside code fences. *Regular*
    speakers are those with multiple turns, ranked by first appearance. A marker's *passage* is the
    number of characters up to the next marker.
    """
    markers = {
        i: match for i, line in enumerate(lines) if (match := _MARKER.match(line))
    }
    names = {i: match[match.lastindex].lower() for i, match in markers.items()}
    fences = [i for i, line in enumerate(lines) if line.startswith(("```", "~~~"))]
    features = {name: np.zeros(len(lines), np.intp) for name in FEATURES}
    for opening, closing in zip(fences[::2], fences[1::2]):
        features["fenced"][opening + 1 : closing + 1] = 1
    is_blank = np.array([not line.strip() for line in lines])
    features["ending"] = np.where(
        is_blank, 0, [2 - line.rstrip().endswith("?") for line in lines]
    )

    unfenced_markers = [i for i in markers if not features["fenced"][i]]
    gaps = [is_blank[i - 1] for i in unfenced_markers if i]
    features["above"][1:] = np.where(is_blank[:-1], 1, 2 + (2 * sum(gaps) > len(gaps)))
    style_counts = Counter(markers[i].lastindex for i in unfenced_markers)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    turn_counts = Counter(
        names[i] for i in unfenced_markers if markers[i].lastindex == dominant_style
    )
    speaker_ranks = {
        name: min(rank, 2)
        for rank, name in enumerate(n for n in turn_counts if turn_counts[n] > 1)
    }
    offsets = np.cumsum([0, *map(len, lines)])
    for i, passage_end in zip(markers, [*list(markers)[1:], len(lines)]):
        role_match = _ROLE_WORD.fullmatch(names[i])
        features["marker"][i] = 1 + (role_match.lastindex if role_match else 0)
        features["style"][i] = 1 if markers[i].lastindex == dominant_style else 2
        features["speaker"][i] = 2 + speaker_ranks.get(names[i], -1)
        passage_length = int(offsets[passage_end] - offsets[i])
        features["passage"][i] = 1 + min((passage_length // 128).bit_length(), 3)
    marker_ends = [markers[i].end() if i in markers else 0 for i in range(len(lines))]
    return (
        np.stack(list(features.values()), axis=1) + _FEATURE_OFFSETS[:-1],
        marker_ends,
    )


def _split_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _prior_counts() -> np.ndarray:
    """Return pseudocounts: rows are states plus start; columns are next states, then emissions."""
    # Role probabilities for the next turn given the current role, and for the first turn.
    next_speaker = np.array(
        [[0.01, 0.9, 0.09], [0.005, 0.045, 0.95], [0.005, 0.95, 0.045]]
    )
    first_speaker = [0.25, 0.7, 0.05]
    priors = np.zeros((NUM_STATES + 1, NUM_STATES + _FEATURE_OFFSETS[-1]))
    priors[:NUM_STATES, :NUM_STATES] = np.tile(
        np.c_[0.3 * next_speaker, 0.7 * np.eye(len(ROLES))], (2, 1)
    )
    priors[NUM_STATES, : len(ROLES)] = first_speaker
    for state, role in enumerate(ROLES):
        marker = [
            0.02,
            0.27,
            *(0.7 if marker_role == role else 0.005 for marker_role in ROLES),
        ]
        first_line_priors = _FIRST_LINE_PRIORS | _ROLE_PRIORS[role] | {"marker": marker}
        priors[state, NUM_STATES:] = np.concatenate(
            [first_line_priors[name] for name in FEATURES]
        )
    priors[len(ROLES) : NUM_STATES, NUM_STATES:] = np.concatenate(
        [_CONTINUATION_LINE_PRIORS[name] for name in FEATURES]
    )
    return priors * PRIOR_LINES
