"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from edgelog.llm import embeddings, plans
from edgelog.llm.cross_polytope import (
    CrossPolytope,
    CollisionDeduplicator,
    hadamard_transform,
    probes_hit_home_bucket,
)
from tests.llm.support import sort_rows, min_component_ids, with_conflicting_columns
from tests.support import read_rows, collect_sorted


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(spark, pa.Table.from_pylist(records, schema))


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - np.square(cosine)) * orthogonal


def brute_force_groups(vectors: np.ndarray) -> list[tuple]:
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    group_ids = min_component_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (row, adjacency[row].sum(), group_id, row == group_id)
        for row, group_id in enumerate(group_ids)
    ]


def test_sample_duplicates_match_brute_force(spark, sample):
    vectors = np.array([row["embedding"] for row in read_rows(sample, "embeddings")])
    assert collect_sorted(
        plans.embedding_duplicates(spark, sample)
    ) == brute_force_groups(vectors)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(800, 48)))
    cosines = np.repeat([[0.9001], [0.8999]], 400, axis=0)
    vectors = np.vstack([originals, 7 * rotate_vectors(originals, cosines, rng)])
    actual = collect_sorted(
        embeddings.find_near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist()))
        )
    )
    neighbor_counts, exact_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_groups(vectors))
    )
    assert (neighbor_counts <= exact_counts).all()
    assert neighbor_counts.sum() >= 0.97 * exact_counts.sum() == 0.97 * 800


def test_large_near_duplicate_cluster_is_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_ROWS", 24)
    rng = np.random.default_rng(2)
    centre = normalize_vectors(rng.normal(size=(1, 64))).repeat(200, axis=0)
    cluster = rotate_vectors(centre, 1 - rng.exponential(0.02, (200, 1)), rng)
    vectors = np.vstack(
        [cluster, cluster[:30], normalize_vectors(rng.normal(size=(300, 64)))]
    )
    vectors_df = table(spark, enumerate(vectors.tolist()))
    assert collect_sorted(
        embeddings.find_near_duplicate_vectors(vectors_df, recall=1 - 1e-7)
    ) == brute_force_groups(vectors)


def test_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 2.0],
    ]
    singletons += [[1.0, 2.0, 0.0], [-1.0, -2.0]]
    duplicates = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (None, [1e-300, 2e-300]),
    ]
    rows = [*enumerate(singletons), *duplicates, (None, [2.0, -1.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(len(singletons)), None)]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in duplicates]
    actual = collect_sorted(embeddings.find_near_duplicate_vectors(table(spark, rows)))
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input(spark):
    assert (
        collect_sorted(embeddings.find_near_duplicate_vectors(table(spark, []))) == []
    )


@pytest.mark.parametrize("size", [100, 10**6, 10**9])
def test_recall_does_not_degrade_with_corpus_size(size):
    rng = np.random.default_rng(3)
    lsh = CrossPolytope.tuned(64, size, 0.9, 0.99, 8, 0)
    vectors = normalize_vectors(rng.normal(size=(400, 64)))
    sides = (vectors, rotate_vectors(vectors, 0.9, rng))
    left_buckets, right_buckets = (lsh.buckets(side).swapaxes(0, 1) for side in sides)
    assert (
        np.any(
            [
                probes_hit_home_bucket(a, b) | probes_hit_home_bucket(b, a)
                for a, b in zip(left_buckets, right_buckets)
            ],
            axis=0,
        ).mean()
        >= 0.97
    )


def test_first_collision_bucket_is_independent_of_other_vectors_in_task():
    rng = np.random.default_rng(4)
    lsh = CrossPolytope.tuned(64, 10**6, 0.9, 0.9999, 8, 0)
    originals = normalize_vectors(rng.normal(size=(600, 64)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.92, rng)])
    rows = np.arange(600)
    first_buckets = CollisionDeduplicator(lsh, vectors).first(rows, rows + 600)
    bucket_keys = lsh.buckets(vectors)
    for row in rows[::20]:
        pair = [row + 600, row]
        assert (
            CollisionDeduplicator(lsh, vectors[pair]).first(rows[:1], rows[1:2])
            == first_buckets[row]
        )
        assert first_buckets[row] in bucket_keys[pair, :, 0] and all(
            first_buckets[row] in probes for probes in bucket_keys[pair]
        )


def test_fast_hadamard_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard_transform(np.eye(16)) == pytest.approx(np.array(signs) / 4)
