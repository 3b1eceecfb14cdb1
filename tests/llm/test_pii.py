"""Test PII detection against reference regexes and span labels that are not used in training.

All names, addresses and numbers are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgelog.llm import pii, plans
from edgelog.llm.pii_labelers import find_candidates
from edgelog.llm.weak_supervision import fit_label_model
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import read_rows, collect_sorted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SENTENCES = {
    "write to ann@example.org or ann [at] gmail [dot] com": "write to <EMAIL> or <EMAIL>",
    "Dear Maria Garcia, hello": "Dear <NAME>, hello",
    "we met Dr. Quenby Zarnow and James Smith there": "we met Dr. <NAME> and <NAME> there",
    "call (202) 555-0143 today": "call <PHONE> today",
    "SSN 219-09-9999": "SSN <SSN>",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN <IBAN>.",
    "born on 1984-02-29": "born on <BIRTH_DATE>",
    "who lives at 12 Alder Street now": "who lives at <ADDRESS> now",
    "host 2001:db8::8a2e:370:7334 é😀 192.0.2.7": "host <IP> é😀 <IP>",
    "192.0.2.7 4111111111111111": "<IP> <CARD>",
    "order number 4111111111111112": None,
    "published on 2020-01-05 at 12:30:45": None,
    "near Victoria Station and the Grand Canal": None,
    "the form shows 000-000-0000": None,
    "value 300.1.1.1": None,
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        is_card = 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        is_phone = 9 <= len(digits) <= 15
        return {"email": True, "card": is_card, "phone": is_phone}[kind]

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_sample_documents(spark, sample):
    docs = read_rows(sample, "documents")
    actual = collect_sorted(plans.document_pii(spark, sample))
    for row, (doc_id, *counts, digest, spans) in zip(docs, actual, strict=True):
        base_spans = reference_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert doc_id == row["doc_id"]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in PATTERNS
        ]
        assert set(serialized_spans) <= set(spans.split(",")) and bool(spans) == bool(
            base_spans
        )


FRAGMENTS = [
    *"a@._+- (\né1",
    "@b.c",
    "255",
    "256",
    "1.2.3",
    "+1 202 555",
    "4111 1111 1111 1111",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=500)
def test_base_spans_match_reference_regexes(text):
    assert [
        candidate[:3] for candidate in find_candidates(text) if candidate.base
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "+1", "a.", "a@", "Aa ", "f:", "a[at]"]
)
def test_long_runs_take_linear_time(unit):
    assert len(list(find_candidates(unit * 50_000 + " @ 1 [at] and X"))) <= 50_000


def test_classifier_detects_additional_spans_without_false_positives(spark):
    rng = random.Random(0)
    corpus = [
        (n, f"{generate_text(n, 9)} {rng.choice(list(SENTENCES))}") for n in range(300)
    ]
    model = pii.fit_pii_model(create_documents_df(spark, corpus + edge_case_rows()))
    docs_df = create_documents_df(spark, [*enumerate(SENTENCES), *edge_case_rows()])
    masked_df = pii.mask_pii(docs_df, model)
    expected = [
        (n, masked or original)
        for n, (original, masked) in enumerate(SENTENCES.items())
    ]
    assert sort_rows(collect_sorted(masked_df, "doc_id", "text")) == sort_rows(
        expected + edge_case_rows()
    )
    assert masked_df.columns == docs_df.columns


def test_label_model_recovers_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55])
    labels = np.where(rng.random((20_000, 1)) < 0.3, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(counts), int), patterns, counts, 1)
    assert model.reliabilities()[0] == pytest.approx(accuracies, abs=0.02)
    y_pred = model.posterior(np.zeros(len(votes), int), votes) > 0.5
    y_true = labels[:, 0] > 0
    assert (y_pred == y_true).mean() > ((votes.sum(axis=1) > 0) == y_true).mean() + 0.03


def test_model_fit_on_empty_corpus_detects_base_spans(spark):
    model = pii.fit_pii_model(create_documents_df(spark, []))
    assert collect_sorted(pii.detect_pii(create_documents_df(spark, []), model)) == []
    docs_df = create_documents_df(spark, [(1, "Dear Maria Garcia, +1 192.0.2.255 55")])
    assert collect_sorted(pii.mask_pii(docs_df, model), "text") == [
        ("Dear Maria Garcia, <PHONE>",)
    ]
