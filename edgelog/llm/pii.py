"""PII detection and masking, using a span classifier trained with weak supervision.

Regex, gazetteer and context labelers vote on every candidate span in the corpus. Spark counts the
distinct vote patterns, expectation-maximisation estimates each labeler's reliability from them,
and the resulting probabilities train a logistic classifier for each kind of PII. Only the counts
are collected to the driver, and their number is bounded by the labelers, not by the corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline, isnotnull, when

from edgelog.llm.pii_labelers import (
    KINDS,
    LABELERS,
    NUM_SHAPE_FEATURES,
    find_candidates,
    featurize_candidate,
)
from edgelog.llm.texts import map_texts
from edgelog.llm.weak_supervision import (
    NO,
    YES,
    LabelModel,
    fit_label_model,
    fit_logistic,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>"


@dataclass(frozen=True)
class PiiModel:
    """A fitted label model, and one row of classifier weights for each kind of PII."""

    labelers: LabelModel
    weights: np.ndarray
    threshold: float = 0.5

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in a text, sorted by kind and then start.

        Offsets are in code points, with the end exclusive. Well-formed emails, IPv4 addresses,
        card numbers and international phone numbers are ``base`` spans and are always included.
        Any other candidate needs a positive labeler vote and a ``probability`` above the
        threshold. Spans may overlap. Null text has no spans.
        """
        return map_texts(
            text, lambda texts: [self._spans(_decode(t)) for t in texts], _SPANS_SCHEMA
        )

    def masked(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls are preserved.

        Overlapping spans are merged and take the kind of the one that starts first.
        """
        masked = map_texts(
            text, lambda texts: [self._mask(_decode(t)) for t in texts], "string"
        )
        return when(isnotnull(text), masked)

    def _spans(self, text: str) -> list[tuple]:
        spans = []
        for candidate in find_candidates(text):
            votes, shape_features = featurize_candidate(text, candidate)
            logit = self.weights[KINDS.index(candidate.kind)] @ _build_features(
                votes, shape_features
            )
            probability = float(0.5 + 0.5 * np.tanh(logit / 2))
            if candidate.base or (YES in votes and probability > self.threshold):
                spans.append((*candidate, probability))
        return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1:3]))

    def _mask(self, text: str) -> str:
        parts, offset = [], 0
        for kind, start, end, *_ in sorted(self._spans(text), key=lambda span: span[1]):
            if start >= offset:
                parts += [text[offset:start], f"<{kind.upper()}>"]
            offset = max(offset, end)
        return "".join([*parts, text[offset:]])


def fit_pii_model(docs_df: DataFrame, text_column: str = "text") -> PiiModel:
    """Train on the candidates from all rows, including duplicate rows. No labels are needed.

    For kinds with no candidates in the corpus, the model detects only base spans.
    """

    def extract_vote_patterns(text: str) -> list[tuple]:
        return [
            (KINDS.index(span.kind), *featurize_candidate(text, span))
            for span in find_candidates(text)
        ]

    schema = "array<struct<kind: int, votes: array<tinyint>, shapes: array<tinyint>>>"
    vote_patterns = map_texts(
        text_column,
        lambda texts: [extract_vote_patterns(_decode(t)) for t in texts],
        schema,
    )
    counts_df = (
        docs_df.select(inline(vote_patterns)).groupBy("kind", "votes", "shapes").count()
    )
    rows = sorted(counts_df.collect())
    kinds, counts = (
        np.array([row[name] for row in rows], int) for name in ("kind", "count")
    )
    votes = np.array([row["votes"] for row in rows], int).reshape(-1, len(LABELERS))
    label_model = fit_label_model(kinds, votes, counts, len(KINDS))
    targets = label_model.posterior(kinds, votes)
    features = np.array(
        [_build_features(row["votes"], row["shapes"]) for row in rows], float
    )
    features = features.reshape(-1, 1 + 2 * len(LABELERS) + NUM_SHAPE_FEATURES)
    weights = [
        fit_logistic(features[kind_mask], targets[kind_mask], counts[kind_mask])
        for kind_mask in (kinds == kind_index for kind_index in range(len(KINDS)))
    ]
    return PiiModel(label_model, np.stack(weights))


def detect_pii(
    docs_df: DataFrame,
    model: PiiModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and PII ``spans``, including rows with null or duplicate ids."""
    return docs_df.select(id_column, model.spans(text_column).alias("spans"))


def mask_pii(
    docs_df: DataFrame, model: PiiModel, text_column: str = "text"
) -> DataFrame:
    """Mask PII in the text column, leaving all other columns unchanged."""
    return docs_df.withColumn(text_column, model.masked(text_column))


def _build_features(votes: list[int], shape_features: list[int]) -> list[int]:
    return [
        1,
        *(vote == YES for vote in votes),
        *(vote == NO for vote in votes),
        *shape_features,
    ]


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")
