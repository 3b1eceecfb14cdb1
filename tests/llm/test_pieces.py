"""Test that the transducers produce the same token IDs and decoded text as SentencePiece."""

import os
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from edgelog.llm import lattice, pieces, plans, transducer
from edgelog.llm.piece_model import USER_DEFINED, PieceModel
from edgelog.llm.transducer import Decoder, Encoder
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import physical_plan, read_rows, collect_sorted

FRAGMENTS = [*"ae \n\t▁.=é語😀ﬁ①́ ", "the", "ing", "    ", "<s>", "<0x41>", "\r\n"]
# Synthetic special tokens that overlap, span words, and contain characters that get normalized.
MARKERS = ("<|user|>", "<|end|>", "<|end|><|user|>", "|><", "ﬁ①", "▁<sep>▁the", "\n")
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def variant(name: str = "as it is", user_defined: tuple[str, ...] = ()) -> tuple:
    """Return the reference processor, encoder and decoder. Appended proto fields override the model's."""
    model_proto = Path(os.environ["TOKENIZER_DIR"], plans.PIECE_MODEL_FILE).read_bytes()
    if name == "normalising":
        normalizer = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        )
        model_proto += normalizer.serialized_model_proto()
    if name == "unigram":
        model_proto += b"\x12\x02\x18\x01"
    for piece in map(str.encode, user_defined):
        model_proto += bytes(
            [0x0A, len(piece) + 4, 0x0A, len(piece), *piece, 0x18, USER_DEFINED]
        )
    model = PieceModel.parse(model_proto)
    return (
        sentencepiece.SentencePieceProcessor(model_proto=model_proto),
        Encoder(model),
        Decoder(model),
    )


def encode(encoder: Encoder, text: str) -> list[int]:
    return encoder.encode([text.encode()])[0].tolist()


def test_sample_documents(spark, sample):
    docs = read_rows(sample, "documents")
    reference_encodings = [
        (row["doc_id"], variant()[0].encode(row["text"])) for row in docs
    ]
    result_df = plans.document_tokens(spark, sample)
    assert physical_plan(result_df).count("ArrowEvalPython") == 1
    assert collect_sorted(result_df) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in reference_encodings
    ]


@pytest.mark.parametrize("name", ["as it is", "normalising"])
@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_encode_and_decode_match_sentencepiece(name, text):
    reference, encoder, decoder = variant(name)
    ids = encode(encoder, text)
    assert ids == reference.encode(text)
    assert decoder.decode(ids) == reference.decode(ids)


@pytest.mark.parametrize("name", ["as it is", "normalising"])
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *MARKERS, "<sep>", "<|"])).map("".join)
    )
)
@settings(deadline=None, max_examples=200)
def test_user_defined_pieces_are_not_split(name, texts):
    reference, encoder, decoder = variant(name, MARKERS)
    actual = [ids.tolist() for ids in encoder.encode([text.encode() for text in texts])]
    assert actual == [reference.encode(text) for text in texts]
    assert [decoder.decode(ids) for ids in actual] == [
        reference.decode(ids) for ids in actual
    ]


@pytest.mark.parametrize(
    "name, markers", [("unigram", MARKERS), ("as it is", ("<a b>",))]
)
def test_rejects_user_defined_pieces_that_would_encode_differently(name, markers):
    with pytest.raises(ValueError, match="user-defined"):
        variant(name, markers)


def test_unigram_model_selects_highest_scoring_segmentation():
    reference, encoder, _ = variant("unigram")
    scores = {
        reference.id_to_piece(token_id): reference.get_score(token_id)
        for token_id in range(32_000)
    }

    @cache
    def best_score(text: str) -> float:
        prefixes = [
            text[:end] for end in range(1, len(text) + 1) if text[:end] in scores
        ]
        return max(
            (scores[prefix] + best_score(text[len(prefix) :]) for prefix in prefixes),
            default=0,
        )

    for word in generate_text(1, 300, "ba ko mi tu re sol ing the").split():
        assert sum(map(reference.get_score, encode(encoder, word))) == best_score(
            f"▁{word}"
        )


@given(st.lists(st.integers(3, 400) | st.integers(3, 31_999), max_size=12))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    reference, _, decoder = variant()
    assert decoder.decode([1, *ids, 0, 2]) == reference.decode([1, *ids, 0, 2])


@pytest.mark.parametrize("few", [1, 10**9])
@given(st.lists(TEXTS, max_size=12))
@settings(deadline=None)
def test_vectorized_and_scalar_batch_encoding_match_sentencepiece(few, texts):
    reference, encoder, _ = variant()
    with patch.object(lattice, "FEW", few), patch.object(
        transducer, "WORDS_AT_ONCE", 5
    ):
        actual = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text) for text in texts
    ]


def test_edge_case_rows_round_trip(spark):
    model = plans.load_piece_model()
    encoded_df = pieces.encode(create_documents_df(spark, edge_case_rows()), model)
    reference_encodings = [
        (doc_id, variant()[0].encode(text or "")) for doc_id, text in edge_case_rows()
    ]
    expected = [
        (doc_id, len(ids), ids, doc_id != 9003) for doc_id, ids in reference_encodings
    ]
    assert sort_rows(collect_sorted(encoded_df)) == sort_rows(expected)
    expected_texts = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in edge_case_rows()
    ]
    assert sort_rows(collect_sorted(pieces.decode(encoded_df, model))) == sort_rows(
        expected_texts
    )


def test_invalid_token_ids_and_empty_input(spark):
    model = plans.load_piece_model()
    id_lists = [None, [None], [-1], [32_000], []]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id int, token_ids array<int>"
    )
    assert [text for _, text in collect_sorted(pieces.decode(encoded_df, model))] == [
        None
    ] * 4 + [""]
    assert collect_sorted(pieces.encode(create_documents_df(spark, []), model)) == []
