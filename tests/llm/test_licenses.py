"""Test license detection against hand-written notices and a reference scan with no prefilter."""

import re

import pyarrow.parquet as pq
import pytest

from edgelog.llm import plans
from edgelog.llm.licenses import Rule, load_bundled_rules, scan_licenses
from tests.llm.support import (
    document_table,
    create_documents_df,
    sort_rows,
    edge_case_rows,
)
from tests.support import physical_plan, read_rows, rows, collect_sorted

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache-2",
    "Distributed under an Apache licence": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "the GNU Lesser General Public License v2.1": "lgpl-2.1",
    "GNU General Public License as published by the Free Software Foundation; either version 2 "
    "of the License, or (at your option) any later version.": "gpl-2-or-later",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3-or-later",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Photo: CC BY-NC-SA 4.0": "cc-by-nc,cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": "cc-by-nc-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "BSD 3-Clause License or MPL 2.0. All rights reserved.": "bsd-3,mpl-2,proprietary",
    "TOUS DROITS RÉSERVÉS": "proprietary",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
    " * of this software and": "mit",
    "Er kam mit dem Apache-Helikopter; cc: by the way": "",
    "thunder the mit licensee, écc by nc, apache license version 20": "apache",
}


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_base_columns(doc_id: int | None, text: str | None) -> tuple:
    words = tokenize(text)
    labels_by_position = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos, word in enumerate(words)
        if phrase.startswith(word)
        and words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    }
    position_bounds = (
        min(labels_by_position, default=None),
        max(labels_by_position, default=None),
    )
    return (
        doc_id,
        len(words),
        len(labels_by_position),
        *position_bounds,
        ",".join(sorted(set(labels_by_position.values()))),
    )


def test_sample_documents_are_scanned_in_the_jvm_without_a_shuffle(spark, sample):
    expected = [
        expected_base_columns(row["doc_id"], row["text"])
        for row in read_rows(sample, "documents")
    ]
    result_df = plans.document_licenses(spark, sample)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    actual = collect_sorted(result_df)
    assert [row[:6] for row in actual] == expected
    assert {"mit", "apache-2", "gpl-3"} <= {row[6] for row in actual}
    assert all(
        (0 < score <= 1) if labels else score == 0 for *_, labels, score in actual
    )


def test_notices_and_edge_case_rows(spark, tmp_path):
    docs = [
        *enumerate(NOTICES),
        (100, "CC_BY_NC, " * 3_000),
        (101, "under the mİt license"),
    ]
    pq.write_table(
        document_table(docs + edge_case_rows()), tmp_path / "documents.parquet"
    )
    actual = collect_sorted(plans.document_licenses(spark, str(tmp_path)))
    expected = sort_rows(expected_base_columns(*doc) for doc in docs + edge_case_rows())
    assert sort_rows(row[:6] for row in actual) == expected
    labels = {row[0]: row[6] for row in actual}
    assert {text: labels[doc_id] for doc_id, text in enumerate(NOTICES)} == NOTICES


def test_prefilter_and_suppression_match_brute_force_scan(spark):
    text = " and ".join(NOTICES)
    rules = load_bundled_rules()
    normalized_text = " ".join(tokenize(text)).lower()
    matches = []
    for rank, rule in enumerate(rules):
        pattern = rule.pattern.replace("<", "(?:").replace(">", ")")
        for match in re.finditer(f"(?<![^ ]){pattern}(?![^ ])", normalized_text):
            start, end = (
                normalized_text.count(" ", 0, offset) for offset in match.span()
            )
            matches.append(
                (rule.label, start, end + 1, (rule.priority, end - start, -rank))
            )
    expected = [
        (
            label,
            start,
            end,
            any(s <= start and e >= end and p > precedence for _, s, e, p in matches),
        )
        for label, start, end, precedence in matches
    ]
    (row,) = rows(scan_licenses(create_documents_df(spark, [(1, text)])))
    detections = [
        (d["label"], d["start"], d["end"], d["suppressed"]) for d in row["detections"]
    ]
    assert sorted(detections) == sorted(expected)
    assert len({rule.pattern for rule in rules}) > 200


def test_custom_rules_with_ties_and_partial_overlaps(spark):
    rules = [Rule("a", "x <y>", 5), Rule("b", "<x> y", 5), Rule("c", "y <z>", 1)]
    detections_df = scan_licenses(
        create_documents_df(spark, [(1, "X y z")]), rules
    ).selectExpr("inline(detections)")
    assert collect_sorted(detections_df, "label", "suppressed") == [
        ("a", False),
        ("b", True),
        ("c", False),
    ]
    with pytest.raises(ValueError, match="keyword"):
        scan_licenses(create_documents_df(spark, []), [Rule("a", "unmarked", 1)])


def test_empty_input(spark):
    assert collect_sorted(scan_licenses(create_documents_df(spark, []))) == []
