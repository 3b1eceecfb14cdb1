"""Test repeated passage detection against brute-force window and substring counts."""

import hashlib
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgelog.llm import plans, repeats
from edgelog.llm.suffix_arrays import (
    DIVERSE,
    left_diverse_intervals,
    scan_bucket,
    split_at_pivot,
    split_by_offset,
)
from edgelog.llm.winnowing import Winnower
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import read_rows, collect_sorted

SMALL_TEXTS = st.lists(
    st.text("ab", max_size=40).map(str.encode), min_size=1, max_size=6
)
PASSAGE = generate_text("ten times", 700, "a b c d e f")[:2_000]
REPEATED_PASSAGE = "".join(f"{i}{PASSAGE}" for i in range(10))


def repeated_byte_masks(texts: list[bytes], min_length: int) -> list[bytes]:
    """Return a mask per text, set to 1 for each byte in a window that occurs more than once."""
    window_hashes = [
        [hash(t[pos : pos + min_length]) for pos in range(len(t) - min_length + 1)]
        for t in texts
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    masks = []
    for text, hashes in zip(texts, window_hashes):
        mask = bytearray(len(text))
        for pos in (
            pos for pos, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ):
            mask[pos : pos + min_length] = b"\1" * min_length
        masks.append(bytes(mask))
    return masks


def expected_rows(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    result = []
    for (doc_id, _), text, mask in zip(
        rows, texts, repeated_byte_masks(texts, min_length)
    ):
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        deduped_text = np.frombuffer(text, np.uint8)[
            ~np.frombuffer(mask, bool)
        ].tobytes()
        result.append((doc_id, len(text), spans, deduped_text))
    return result


def brute_force_maximal_repeats(texts: list[bytes], min_length: int) -> set[tuple]:
    occurrences_by_passage = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences_by_passage[text[start:end]].add((doc_id, start))

    def is_diverse(occurrences: set, offset: int) -> bool:
        adjacent_bytes = {
            texts[n][pos + offset : pos + offset + 1] or (n, pos)
            for n, pos in occurrences
        }
        return len(adjacent_bytes) > 1

    return {
        (len(passage), frozenset(occurrences))
        for passage, occurrences in occurrences_by_passage.items()
        if is_diverse(occurrences, -1) and is_diverse(occurrences, len(passage))
    }


def collect_repeats(spark, rows: list[tuple], **options) -> list[tuple]:
    """Return the length and sorted occurrences of each detected maximal repeat."""
    groups = defaultdict(list)
    repeats_df = repeats.find_maximal_repeats(
        create_documents_df(spark, rows), **options
    )
    for repeat_id, length, count, doc_id, start in collect_sorted(repeats_df):
        groups[repeat_id, length, count].append((doc_id, start))
    assert all(count == len(occurrences) for (*_, count), occurrences in groups.items())
    return sorted(
        (length, sorted(occurrences)) for (_, length, _), occurrences in groups.items()
    )


def test_sample_documents(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in expected_rows(rows, 400)
    ]
    assert collect_sorted(plans.remove_repeated_passages(spark, sample)) == expected


def test_edge_case_rows_length_boundaries_and_periodic_text(spark):
    passage = generate_text("passage", 200, "a b c d e f")[:400]
    long_text = dict(edge_case_rows())[9004]
    rows = edge_case_rows() + [
        (1, f"<{passage}>"),
        (2, passage),
        (3, f"({passage[:399]})"),
        (4, f"{generate_text(4, 80)}|{generate_text(5, 30)}|{generate_text(4, 80)}"),
        (5, "é" * 200),
        (6, "y" * 400),
        (7, "z" * 401),
        (8, "start " + "over and " * 3_000 + "out"),
        (9, long_text[20_000:90_000]),
    ]
    actual = collect_sorted(
        repeats.remove_repeats(create_documents_df(spark, rows)).selectExpr(
            "to_json(spans)", "*"
        )
    )
    assert sort_rows(row[1:] for row in actual) == sort_rows(expected_rows(rows, 400))


@pytest.mark.parametrize(
    "text", ["x" * 1_000, REPEATED_PASSAGE], ids=["one byte", "passage"]
)
def test_removes_repeats_within_a_single_document(spark, text):
    rows = [(1, text)]
    assert collect_sorted(
        repeats.remove_repeats(create_documents_df(spark, rows))
    ) == expected_rows(rows, 400)


def test_groups_include_all_occurrences_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_SEGMENTS", 8)
    shared_text = generate_text("shared", 8)
    texts = [
        f"{generate_text(n % 9, 2)} {shared_text[n % 3 :]} {generate_text(-n, 2)}"
        for n in range(1, 25)
    ]
    texts += [texts[0], f"{shared_text}+{shared_text}"]
    groups = defaultdict(set)
    repeats_df = repeats.find_maximal_repeats(
        create_documents_df(spark, enumerate(texts)), min_length=20
    )
    for repeat_id, length, count, doc_id, start in collect_sorted(repeats_df):
        groups[repeat_id, length, count].add((doc_id, start))
    assert all(count == len(occurrences) for (*_, count), occurrences in groups.items())
    expected = brute_force_maximal_repeats([text.encode() for text in texts], 20)
    assert {
        (length, frozenset(occurrences))
        for (_, length, _), occurrences in groups.items()
    } == expected


def test_repeats_are_not_split_at_chunk_boundaries(spark):
    start = repeats.SHEET_BYTES - 1_000
    duplicate_row = (4, generate_text("twice", 5_000))
    prefix = generate_text("lead", 9_000, "g h i j k l")[:start]
    rows = [
        (1, f"{prefix}{PASSAGE}!"),
        (2, f"<{PASSAGE}>"),
        (3, PASSAGE),
        duplicate_row,
        duplicate_row,
    ]
    assert len(duplicate_row[1].encode()) > repeats.SHEET_BYTES
    assert collect_repeats(spark, rows) == [
        (2_000, [(1, start), (2, 1), (3, 0)]),
        (len(duplicate_row[1].encode()), [(4, 0), (4, 0)]),
    ]


def test_nested_and_periodic_repeats_longer_than_a_chunk_are_not_split(spark):
    shared_text = generate_text("shared", 8)
    texts = [
        f"{generate_text(n, n % 4)}{shared_text[n % 3 : len(shared_text) - 5 * n]}"
        for n in range(8)
    ]
    texts += [shared_text, "x" * 50, "ab" * 25, f"({'ab' * 12}){'x' * 20}"]
    expected = brute_force_maximal_repeats([text.encode() for text in texts], 6)
    actual = collect_repeats(
        spark, list(enumerate(texts)), min_length=6, sheet_bytes=20
    )
    assert actual == sorted(
        (length, sorted(occurrences)) for length, occurrences in expected
    )


def test_empty_input(spark):
    assert collect_sorted(repeats.remove_repeats(create_documents_df(spark, []))) == []


@given(SMALL_TEXTS)
@settings(deadline=None)
def test_left_diverse_intervals_match_brute_force_maximal_repeats(texts):
    suffix_array = sorted(
        (t[pos:], n, pos) for n, t in enumerate(texts) for pos in range(len(t))
    )
    lcp = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffix_array, suffix_array[1:])
    ]
    preceding_bytes = [
        texts[n][pos - 1] if pos else DIVERSE for _, n, pos in suffix_array
    ]
    actual = {
        (length, frozenset(suffix[1:] for suffix in suffix_array[start:stop]))
        for length, start, stop in left_diverse_intervals(lcp, preceding_bytes, 3)
    }
    assert actual == brute_force_maximal_repeats(texts, 3)


@given(SMALL_TEXTS, st.integers(1, 9), st.integers(1, 50), st.integers(0, 3))
@settings(deadline=None, max_examples=300)
def test_chunking_and_bucket_splits_preserve_repeat_coverage(
    texts, min_length, chunk_bytes, num_splits
):
    winnower = Winnower(min_length, chunk_bytes)
    chunks = [
        (n, runs) for n, text in enumerate(texts) for runs in winnower.sheets(text)
    ]
    contexts_by_anchor = defaultdict(list)
    for _, runs in chunks:
        for anchor, context, is_start in zip(
            runs.anchor.tolist(), runs.context, runs.opens
        ):
            contexts_by_anchor[anchor].append(object() if is_start else context)
    shared_anchors = {
        anchor for anchor, contexts in contexts_by_anchor.items() if len(contexts) > 1
    }
    diverse_anchors = {
        anchor
        for anchor, contexts in contexts_by_anchor.items()
        if len(set(contexts)) > 1
    }
    chunk_segments = [
        (n, runs.segments(texts[n], min_length, shared_anchors, diverse_anchors))
        for n, runs in chunks
    ]
    bucketed_segments = [
        (anchor, segment, doc_id, position)
        for doc_id, positions_by_segment in chunk_segments
        for (anchor, segment), positions in positions_by_segment.items()
        for position in positions
    ]
    for _ in range(num_splits):
        pivots = {
            bucket: (segment.before, segment.after)
            for bucket, segment, *_ in bucketed_segments
        }
        bucketed_segments = [
            ((bucket, label, sub_bucket), subsegment, *location)
            for bucket, segment, *location in bucketed_segments
            for label, part in split_at_pivot(segment, *pivots[bucket], min_length)
            for sub_bucket, subsegment in (
                [(None, part)] if label else split_by_offset(part)
            )
        ]
    buckets = defaultdict(lambda: defaultdict(list))
    for bucket, segment, *location in bucketed_segments:
        buckets[bucket][segment].append(location)
    masks = [bytearray(len(text)) for text in texts]
    for locations_by_segment in buckets.values():
        segments = [
            segment._replace(copies=len(locations))
            for segment, locations in locations_by_segment.items()
        ]
        for offset, suffixes, intervals in scan_bucket(segments, min_length):
            for size, start, stop in intervals:
                for suffix in suffixes[start:stop]:
                    for doc_id, position in locations_by_segment[
                        suffix._replace(copies=1)
                    ]:
                        masks[doc_id][position - offset : position - offset + size] = (
                            b"\1" * size
                        )
    assert masks == repeated_byte_masks(texts, min_length)
