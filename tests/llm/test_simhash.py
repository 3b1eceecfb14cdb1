"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from edgelog.llm import plans, simhash
from edgelog.storage.scratch import Scratch
from tests.llm.support import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    min_component_ids,
)
from tests.support import physical_plan, read_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_near_duplicate_pairs(fingerprints: list[int]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j) for (i, left), (j, right) in pairs if (left ^ right).bit_count() <= 3
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def near_duplicate_rows() -> list[tuple]:
    base_text = generate_text("base", 400)
    rows = [
        (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 7)}")
        for doc_id in range(40)
    ]
    return rows + [
        (50, "Two WORDS"),
        (51, "two\nwords "),
        (52, "É"),
        (53, "é"),
        (None, base_text),
    ]


def test_sample_documents(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert collect_sorted(plans.simhash_duplicates(spark, sample)) == expected


def test_edge_case_rows_and_near_duplicates(spark):
    rows = edge_case_rows() + near_duplicate_rows()
    actual = collect_sorted(
        simhash.find_near_duplicate_groups(create_documents_df(spark, rows))
    )
    unsigned_rows = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ]
    assert sort_rows(unsigned_rows) == sort_rows(expected_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (4, text_a),
        (3, text_b),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = create_documents_df(spark, [*rows, (8, None), (7, " ")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(3, text_a), (3, text_b), (None, "x"), (7, " ")]
    assert sort_rows(collect_sorted(deduped_df, "doc_id", "text")) == sort_rows(
        expected
    )


def test_texts_are_shuffled_once_after_map_side_deduplication(spark, sample):
    plan = physical_plan(
        simhash.drop_near_duplicates(plans.read_corpus_table(spark, sample))
    )
    _, map_side_plan = plan.split("Exchange hashpartitioning")
    assert "partial_first(row" in map_side_plan


def test_sharding_skewed_buckets_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 20)
    fingerprints = random.Random(0).sample(range(2**19), 400)
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "node bigint"
    )
    with Scratch(spark) as scratch:
        edges = collect_sorted(
            simhash.find_near_duplicate_edges(nodes_df, 10**9, 3, scratch)
        )
    component_ids = min_component_ids(
        fingerprints, (map(fingerprints.index, edge) for edge in edges)
    )
    assert component_ids == min_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 1 < len(set(component_ids)) < len(fingerprints)


@pytest.mark.parametrize("size", [0, 10**5, 10**8, 10**11])
def test_any_three_bit_flips_preserve_at_least_one_blocking_key(size):
    masks = simhash.block_masks(size, 3)
    for flipped_bits in combinations([1 << bit for bit in range(64)], 3):
        assert any(not mask & sum(flipped_bits) for mask in masks)
    assert 2 ** min((mask % 2**64).bit_count() for mask in masks) > size


def test_empty_input(spark):
    assert (
        collect_sorted(
            simhash.find_near_duplicate_groups(create_documents_df(spark, []))
        )
        == []
    )
