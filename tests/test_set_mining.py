"""Test set similarity and frequent itemset mining against brute-force enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from edgelog.operators.itemsets import (
    extend,
    find_frequent_itemsets,
    merge_and_repartition,
)
from edgelog.operators.similarity import find_similar_owners, find_similar_sets
from tests.support import collect_sorted


def create_membership_df(spark, sets: list[set[int]]):
    pairs = [(owner, item) for owner, items in enumerate(sets) for item in items]
    return spark.createDataFrame(pairs, "owner bigint, item bigint")


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(2)
    sets = [set(rng.sample(range(12), rng.randint(3, 11))) for _ in range(120)]
    # A third of the owners have identical sets, and two have very large sets.
    sets += [set(range(8))] * 60 + [set(range(2000)), set(range(400, 2000))]
    expected = [
        (owner_a, owner_b, len(a & b) / len(a | b))
        for (owner_a, a), (owner_b, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    assert (
        collect_sorted(
            find_similar_owners(
                create_membership_df(spark, sets), threshold, min_size=5
            )
        )
        == expected
    )


def test_frequent_itemsets_respect_max_size_for_large_shared_basket(spark):
    sets = [set(range(40))] * 3 + [{0, 1, 50}, {0, 1, 50}, {0, 50}, {60}]
    counts = Counter(
        subset
        for items in sets
        for size in (2, 3)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (list(subset), n, n / len(sets)) for subset, n in counts.items() if n >= 3
    ]
    actual = find_frequent_itemsets(
        create_membership_df(spark, sets), Fraction(3, 7), min_owners=1, max_size=3
    )
    assert collect_sorted(actual) == sorted(expected)


def test_botnet_with_identical_targets_yields_one_row_per_client(spark):
    botnet = spark.range(100_000).selectExpr(
        "id AS owner", "explode(sequence(1L, 9L)) AS item"
    )
    variant = spark.range(1, 11).selectExpr("-1L AS owner", "id AS item")
    owners, similar_pairs = find_similar_sets(
        botnet.union(variant), Fraction(4, 5), min_size=5
    )
    assert collect_sorted(owners.groupBy("set_id").count()) == [(-1, 1), (0, 100_000)]
    assert collect_sorted(similar_pairs) == [(0, -1, 0.9)]


def test_large_basket_is_distributed_across_tasks(spark):
    basket = spark.sql(
        "SELECT array(0) AS numbers, sequence(1, 200) AS rest, 1L AS owners"
    )
    pairs = extend(merge_and_repartition(extend(basket)))
    rows_per_task = [
        count
        for _, count in collect_sorted(pairs.groupBy(spark_partition_id()).count())
    ]
    assert sum(rows_per_task) == 200 * 199 // 2
    assert (
        max(rows_per_task)
        < 2 * sum(rows_per_task) / spark.sparkContext.defaultParallelism
    )
