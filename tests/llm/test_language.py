"""Tests for language identification, evaluated on held-out text."""

import zlib

import pytest

from edgelog.llm import language, plans
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tests.support import physical_plan, read_rows, collect_sorted

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "es": "la de ra co ta mi ción ez",
    "pt": "la de ra co ta mi ção nh",
    "it": "la de ra co ta mi zio gli",
    "de": "en er ge be st ver sch ung",
    "nl": "en er ge be st ver ij oo",
    "xx": "жи ка но ло пу",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    rows += [rows[0]] * 200 + [
        (1, None, "fr"),
        (2, "123", "fr"),
        (3, "unlabelled", None),
    ]
    return language.fit_language_model(
        create_documents_df(spark, rows), sample_rows=150
    )


def test_sample_documents(spark, sample):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    actual = collect_sorted(plans.document_languages(spark, sample))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels
    ]
    correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in actual
        if held_out
    ]
    assert sum(correct) >= 0.99 * len(correct)
    assert all(0 <= score <= 1 for *_, score in actual)


def test_distinguishes_languages_in_the_same_family(spark, model):
    assert model.families == [("de", "nl"), ("es", "it", "pt"), ("xx",)]
    assert len(model.duels) == 3 + 1 + 3
    langs = list(SYLLABLES) * 30
    rows = [
        (n, generate_text(f"new {n}", 15, SYLLABLES[lang]).upper())
        for n, lang in enumerate(langs)
    ]
    actual = collect_sorted(
        language.identify_languages(create_documents_df(spark, rows), model)
    )
    assert sum(row[1] == lang for row, lang in zip(actual, langs)) >= 0.98 * len(langs)


def test_prediction_uses_the_full_text(spark, model):
    text = f"{generate_text(1, 3_000, SYLLABLES['de'])} {generate_text(2, 90_000, SYLLABLES['pt'])}"
    predictions_df = language.identify_languages(
        create_documents_df(spark, [(1, text)]), model
    )
    assert collect_sorted(predictions_df, "lang_pred") == [("pt",)]


def test_edge_case_rows(spark, model):
    docs_df = create_documents_df(
        spark, [*edge_case_rows(), (1, "12 + 3 ́"), (2, "ñ" * 700_000)]
    )
    actual = collect_sorted(language.identify_languages(docs_df, model))
    assert len(actual) == docs_df.count() and all(
        0 <= score <= 1 for *_, score in actual
    )
    undetermined = [
        (doc_id, score) for doc_id, predicted, score in actual if predicted == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1, 9000, 9001, 9002)]


def test_drops_unidentified_rows_and_evaluates_udf_once(spark, model):
    valid_row = (1, generate_text("good", 30, SYLLABLES["it"]))
    docs_df = create_documents_df(
        spark, [valid_row, valid_row, (2, None), (3, "?!"), (4, "天地玄黃宇宙洪荒" * 9)]
    )
    identified_df = language.drop_unidentified(docs_df, model)
    assert physical_plan(identified_df).count("ArrowEvalPython") == 1
    assert (identified_df.columns, collect_sorted(identified_df, "doc_id", "text")) == (
        docs_df.columns,
        [valid_row, valid_row],
    )


@pytest.mark.parametrize(
    "training, expected", [([], "und"), ([(1, "uno", "es")], "es")]
)
def test_fewer_than_two_training_languages(spark, training, expected):
    model = language.fit_language_model(create_documents_df(spark, training))
    docs_df = create_documents_df(spark, [(1, "word"), (2, None)])
    actual = collect_sorted(
        language.identify_languages(docs_df, model), "doc_id", "lang_pred"
    )
    assert actual == [(1, expected), (2, "und")]
    assert collect_sorted(language.drop_unidentified(docs_df, model), "doc_id") == [
        (1,)
    ]
