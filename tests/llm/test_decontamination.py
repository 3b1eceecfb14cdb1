"""Test greedy string tiling against a reference, and detection of leaked benchmark items."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgelog.llm import plans, seed_join
from edgelog.llm.decontamination import Benchmark, drop_contaminated, find_contamination
from edgelog.llm.hashing import RollingHash
from edgelog.llm.seeds import SeedIndex
from edgelog.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)
from tests.support import physical_plan, read_rows, collect_sorted

TOKENS = st.lists(st.integers(1, 3), max_size=30)


def reference_tiles(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(i: int, j: int) -> int:
        return next(
            n for n, (a, b) in enumerate(zip([*item[i:], 0], [*doc[j:], -1])) if a != b
        )

    while item and doc:
        neg_length, i, j = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(doc))
        )
        if -neg_length < min_match:
            break
        tiles.append((i, j, -neg_length))
        item[i : i - neg_length], doc[j : j - neg_length] = [0] * -neg_length, [
            -1
        ] * -neg_length
    return tiles


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id bigint, text string")


@given(TOKENS, TOKENS, st.integers(1, 5))
@settings(deadline=None, max_examples=300)
def test_running_karp_rabin_tiling_matches_reference(item, doc, min_match):
    arrays = (np.array(tokens, np.uint64) for tokens in (item, doc))
    assert greedy_string_tiling(*arrays, min_match, RollingHash()) == reference_tiles(
        item, doc, min_match
    )


def test_finds_overlap_in_sample_documents_without_shuffle(spark, sample):
    def read_normalized_texts(table_name: str, id_column: str) -> list[tuple]:
        rows = read_rows(sample, table_name)
        return [
            (row[id_column], " ".join(re.findall(r"\w+", row["text"].lower())))
            for row in rows
        ]

    item_rows = read_normalized_texts("benchmark", "item_id")
    doc_rows = read_normalized_texts("documents", "doc_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in doc_rows
        for item_id, passage in item_rows
        if passage in text
    ]
    overlap_df = plans.benchmark_overlap(spark, sample)
    assert expected and collect_sorted(overlap_df, "doc_id", "item_id") == expected
    assert "Exchange" not in physical_plan(overlap_df)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 200])
def test_detects_reordered_and_reformatted_items(spark, broadcast_bytes):
    words = generate_text("item", 30).split()
    first, second, third = (
        " ".join(words[start : start + 10]) for start in (0, 10, 20)
    )
    item_rows = [(1, " ".join(words))] * 2 + [
        (2, None),
        (3, "too short"),
        (None, "天地玄黃宇宙洪荒"),
    ]
    contaminated_rows = [
        (
            1,
            f"{third}. {generate_text(1, 20)} {first.upper()}!\n{second.replace(' ', ' — ')}",
        ),
        (2, f"{generate_text(2, 60_000)} {second} and {first}"),
        (3, "序：天地玄黃，宇宙洪荒。"),
    ]
    clean_rows = [
        (4, f"{first} " * 5),
        (5, " ".join(words[::-1])),
        (6, "too short"),
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows)
    benchmark = Benchmark(items(spark, item_rows), broadcast_bytes=broadcast_bytes)
    matches = collect_sorted(
        find_contamination(docs_df, benchmark), "doc_id", "item_id", "coverage"
    )
    assert matches == [(1, 1, 1.0), (2, 1, 2 / 3), (3, None, 1.0)]
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.columns == docs_df.columns
    assert sort_rows(collect_sorted(clean_df, "doc_id", "text")) == sort_rows(
        clean_rows
    )


def test_template_text_is_not_indexed_but_counts_toward_coverage():
    template = "which one of the following statements is true"
    texts = [
        f"{template} {generate_text(item_id, 8)}".encode() for item_id in range(50)
    ]
    index = SeedIndex(list(range(50)), texts, 4, 0.6)
    partial_item = b" ".join(texts[7].split()[:12])
    assert len(index.seeds) == 50 * 8
    matches = index.search([template.encode(), partial_item])
    assert matches == [[], [(7, 16, 0.75, [(0, 0, 12)])]]


def test_shuffle_join_matches_all_pairs_tiling(spark, as_if_huge):
    template = "which one of the following statements is true"
    item_rows = [
        (item_id, f"{template} {generate_text(item_id, 8)}") for item_id in range(20)
    ]
    item_rows += [
        (20, f"{template} now"),
        (21, "la " * 30 + "end"),
        (21, item_rows[3][1]),
    ]
    doc_rows = [
        (0, template),
        (1, " ".join(item_rows[7][1].split()[:12])),
        (2, "la " * 40),
    ]
    doc_rows += [(3, "la " * 10), (4, generate_text("clean", 30))]
    doc_rows += [
        (doc_id, f"{generate_text(3, 8)} and {template}") for doc_id in range(5, 12)
    ]
    expected = []
    for (doc_id, text), (item_id, item) in product(doc_rows, item_rows):
        tiles = sorted(reference_tiles(item.split(), text.split(), 4))
        if (coverage := sum(length for *_, length in tiles) / len(item.split())) >= 0.6:
            expected.append((doc_id, item_id, len(item.split()), coverage, tiles))
    benchmark = Benchmark(items(spark, item_rows), broadcast_bytes=0)
    matches = find_contamination(create_documents_df(spark, doc_rows), benchmark)
    assert "Broadcast" not in physical_plan(matches)
    matches = [
        (*row[:4], [tuple(tile) for tile in row["tiles"]]) for row in matches.collect()
    ]
    assert sort_rows(matches) == sort_rows(expected)


@pytest.mark.parametrize("address_bits, strangers", [(22, 0.01), (4, 1)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, strangers
):
    monkeypatch.setattr(seed_join, "MAX_FILTER_ADDRESS_BITS", address_bits)
    inserted_seeds, absent_seeds = np.random.default_rng(0).integers(
        2**64, size=(2, 5_000), dtype=np.uint64
    )
    seeds_df = spark.createDataFrame(pa.table({"seed": inserted_seeds.view(np.int64)}))
    bloom_filter = seed_join.SeedBloomFilter(seeds_df, len(inserted_seeds))
    assert (
        bloom_filter.passes(inserted_seeds).all()
        and bloom_filter.passes(absent_seeds).mean() <= strangers
    )


def test_finds_periodic_item_in_long_periodic_text():
    (matches,) = SeedIndex([1], [b"la " * 300 + b"end"], 4, 0.6).search(
        [b"la " * 200_000]
    )
    assert matches == [(1, 301, 300 / 301, [(0, 0, 300)])]


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_empty_tables(spark, broadcast_bytes):
    empty_benchmark = Benchmark(items(spark, []), broadcast_bytes=broadcast_bytes)
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, "a")]), empty_benchmark
        ).count()
        == 1
    )
    benchmark = Benchmark(
        items(spark, [(1, "a b c d")]), broadcast_bytes=broadcast_bytes
    )
    assert (
        collect_sorted(find_contamination(create_documents_df(spark, []), benchmark))
        == []
    )
