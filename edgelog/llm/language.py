"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed
character n-grams. A classifier within a family is trained on only its two languages, so its
weights focus on the features that distinguish closely related languages.
"""

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from edgelog.llm.texts import iter_lowercase_code_points, map_texts, batch_texts, utf8

UNDETERMINED = "und"
# ISO 639-1 codes of closely related languages. Any other label forms its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "semitic": "am ar he mt",
    "austronesian": "id jv ms su tl",
    "dravidian": "kn ml ta te",
}
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13
# Each full training text is augmented with excerpts of these lengths in bytes.
EXCERPT_BYTES = (12, 24, 48, 160)
PENALTY = 1.0
EPOCHS = 6
_NUM_FEATURES = 2**FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# The two classes of a binary classifier, each a tuple of languages.
ClassPair = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """The languages of each family, and one weight column per pairwise classifier."""

    families: list[tuple[str, ...]]
    duels: list[ClassPair]
    weights: np.ndarray

    def prediction(self, text: Column | str) -> Column:
        """Return a struct with ``lang_pred`` for the whole text and a ``score`` from 0 to 1.

        The score increases with the predicted class's minimum margin. Null texts and texts without
        letters get ``und`` with score 0, as does every text if the model has no languages.
        """
        return map_texts(text, self._predict, "lang_pred string, score double")

    def _predict(self, texts: list[bytes]) -> list[tuple[str, float]]:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            margins = dict(zip(self.duels, (ngram_features(texts) @ self.weights).T))
            has_letter = [
                any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
            ]
            family, family_margin = _vote_one_vs_one(self.families, margins, len(texts))
            for family_index, languages in enumerate(self.families):
                predicted, margin = _vote_one_vs_one(
                    [(name,) for name in languages], margins, len(texts)
                )
                mask = (family == family_index) & has_letter
                labels[mask] = np.array(languages, object)[predicted[mask]]
                scores[mask] = np.tanh(
                    2 * np.minimum(family_margin, margin)[mask].clip(0)
                )
        return list(zip(labels, scores.tolist()))


def fit_language_model(
    labelled: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_rows: int = 4_000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train on at most ``sample_rows`` distinct texts, split evenly across languages.

    Texts are sampled by hash, so duplicates count once and row order does not matter.
    Rows without a label or any letters, or labelled ``und``, are skipped. Each classifier is
    trained in its own task.
    """
    rows = labelled.select(
        col(label_column).alias("label"), col(text_column).alias("text")
    )
    rows = rows.filter((col("label") != UNDETERMINED) & col("text").rlike(r"\p{L}"))
    rows = rows.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    label_counts = dict(
        rows.groupBy("label").agg(approx_count_distinct("draw")).take(sample_rows + 1)
    )
    if len(label_counts) > sample_rows:
        raise ValueError("there are more languages than sample rows")
    related = [
        tuple(sorted(label_counts.keys() & codes.split()))
        for codes in families.values()
    ]
    singletons = [(label,) for label in label_counts.keys() - set().union(*related)]
    groups = sorted(filter(None, related + singletons))
    class_pairs = list(combinations(groups, 2))
    class_pairs += [
        ((left,), (right,))
        for group in groups
        for left, right in combinations(group, 2)
    ]
    weights = np.zeros((_NUM_FEATURES, len(class_pairs)), np.float32)
    if class_pairs:
        sample = _balanced_sample(rows, label_counts, sample_rows // len(label_counts))
        for pair_index, weight_bytes in _train_pairwise_classifiers(
            sample, class_pairs
        ).collect():
            weights[:, pair_index] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(groups, class_pairs, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``lang_pred`` and ``score``. Null and duplicate ids are preserved."""
    predicted = docs.select(
        id_column, model.prediction(text_column).alias("prediction")
    )
    return predicted.select(id_column, "prediction.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Keep only the rows whose language is identified with a score of at least ``min_score``.

    If the model has no languages, only null texts and texts without letters are dropped.
    """
    if not model.families:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    prediction = model.prediction(text_column)
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def ngram_features(texts: list[bytes]) -> np.ndarray:
    """Return a unit vector per text: square roots of its hashed within-word n-gram frequencies."""
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    for codes, text_indices in iter_lowercase_code_points(
        texts, lambda c: unicodedata.category(c)[0] in "LM"
    ):
        row_starts = text_indices << FEATURE_BITS
        hashes = (codes + 1) * _HASH_MULTIPLIER
        is_letter = codes != 0
        cells, within_word = [], np.ones(len(codes), bool)
        for offset in range(MAX_NGRAM_LENGTH):
            if offset:
                hashes = (hashes[:-1] ^ codes[offset:]) * _HASH_MULTIPLIER
                within_word = within_word[:-1] & (
                    is_letter[offset - 1 : -1] if offset > 1 else True
                )
            has_letter = (
                is_letter[: len(hashes)] | is_letter[1 : len(hashes) + 1]
                if offset
                else is_letter
            )
            flat_indices = row_starts[: len(hashes)] + (hashes >> 32 - FEATURE_BITS)
            cells.append(flat_indices[within_word & has_letter])
        counts += np.bincount(np.concatenate(cells), minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def train_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], signs: list[int]
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Examples are the indices and values of sparse unit vectors. Class weights are balanced, so both
    classes have the same total weight regardless of their sizes.
    """
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(signs)
    ridge_terms = {sign: signs.count(sign) / (PENALTY * len(signs)) for sign in (1, -1)}
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(len(signs)).tolist():
            (indices, values), sign, dual = examples[i], signs[i], duals[i]
            gradient = (
                sign * float(weights.take(indices) @ values)
                - 1
                + ridge_terms[sign] * dual
            )
            duals[i] = max(dual - gradient / (1 + ridge_terms[sign]), 0)
            if duals[i] != dual:
                weights[indices] += (duals[i] - dual) * sign * values
    return weights


def _balanced_sample(
    rows: DataFrame, label_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Take a stratified sample, downsampling during the scan so that few extra rows are ranked."""
    fractions = map_from_arrays(
        lit(list(label_counts)),
        lit([(1.25 * per_language + 20) / count for count in label_counts.values()]),
    )
    candidates = rows.filter(col("draw") <= fractions[col("label")]).distinct()
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample = candidates.withColumn("rank", rank).filter(col("rank") <= per_language)
    return sample.select("label", "rank", utf8("text").alias("text"))


def _train_pairwise_classifiers(
    sample: DataFrame, class_pairs: list[ClassPair]
) -> DataFrame:
    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("rank", "ascending")])
        labelled = [
            (
                sign,
                (
                    vector["indices"].values.to_numpy(),
                    vector["values"].values.to_numpy(),
                ),
            )
            for sign, vectors in zip(rows["sign"].to_pylist(), rows["views"])
            for vector in vectors
        ]
        weights = train_svm(
            [example for _, example in labelled], [sign for sign, _ in labelled]
        )
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    assignments = [
        {"duel": pair_index, "label": label, "sign": sign}
        for pair_index, class_pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), class_pair)
        for label in languages
    ]
    return_type = "array<struct<indices: array<smallint>, values: array<float>>>"
    features = map_texts(
        "text",
        lambda texts: [list(_iter_augmented_features(text)) for text in texts],
        return_type,
    )
    examples = sample.select("label", "rank", features.alias("views"))
    assignments = broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    by_class_pair = examples.join(assignments, "label").groupBy("duel")
    return by_class_pair.applyInArrow(train, "duel bigint, weights binary")


def _iter_augmented_features(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sparse features for a text and for evenly spaced, word-aligned excerpts of it."""
    excerpts = []
    for i, length in enumerate(EXCERPT_BYTES, 1):
        start = text.rfind(b" ", 0, len(text) * i // (len(EXCERPT_BYTES) + 1)) + 1
        end = text.find(b" ", start + length, start + 3 * length)
        excerpts.append(text[start : max(end, start + length)])
    for batch in batch_texts([text, *excerpts]):
        for features in ngram_features(batch):
            if len(indices := np.flatnonzero(features)):
                yield indices.astype(np.int16), features[indices]


def _vote_one_vs_one(
    classes: list[tuple[str, ...]], margins: dict[ClassPair, np.ndarray], num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's most-voted class and that class's minimum margin, which breaks ties."""
    votes = np.zeros((len(classes), num_texts))
    min_margins = np.full((len(classes), num_texts), np.inf)
    for left, right in combinations(range(len(classes)), 2):
        margin = margins[classes[left], classes[right]]
        for class_index, signed_margin in ((left, margin), (right, -margin)):
            votes[class_index] += signed_margin > 0
            min_margins[class_index] = np.minimum(
                min_margins[class_index], signed_margin
            )
    predicted = (votes + np.tanh(min_margins) / 2).argmax(axis=0)
    return predicted, min_margins[predicted, np.arange(num_texts)]
