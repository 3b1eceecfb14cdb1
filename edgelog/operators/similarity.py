"""Exact Jaccard self-join by prefix filtering (Xiao et al., "Efficient Similarity Joins", 2008).

With each set's items sorted by ascending frequency, two similar sets must share an item in their
prefixes. Only those pairs are compared, so frequent items generate very few candidates. Sets are
stored as (set, item) rows throughout and are never collected into arrays.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.partitioning import repartition_by_size
from edgelog.operators.ranking import number_rows
from edgelog.storage.scratch import materialize


def find_similar_sets(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from ``owner`` to ``set_id``, and the pairs of distinct similar sets.

    ``memberships`` holds distinct pairs of ``owner`` and ``item``; owners with fewer than
    ``min_size`` items are excluded. Identical sets are deduplicated, with the minimum owner as
    their ID, so both results stay linear in the number of duplicates. Each pair has ``set_a``,
    ``set_b`` and a ``similarity`` of at least ``threshold``.
    """
    memberships = materialize(memberships)
    owners = materialize(_group_equal_sets(memberships, min_size))
    distinct_sets = owners.filter("owner = set_id")
    items = join_lookups(
        memberships, Lookup(distinct_sets, "owner", "inner"), spread_by=["item"]
    )
    frequencies = Lookup(memberships.groupBy("item").count(), "item", "inner")
    items = join_lookups(items, frequencies, spread_by=["owner"]).drop("owner")
    items = materialize(number_rows(items, order=["count", "item"], keys=["set_id"]))
    return owners, _verify_candidate_pairs(
        _generate_candidate_pairs(items, threshold), items, threshold
    )


def find_similar_owners(
    memberships: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Expand the result of ``find_similar_sets`` into all pairs with ``owner_a < owner_b``.

    The output is quadratic in the owners per set, so prefer ``find_similar_sets`` for large tables.
    """
    owners, similar_pairs = find_similar_sets(memberships, threshold, min_size)
    distinct_sets = owners.filter("owner = set_id")
    self_pairs = distinct_sets.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "1D AS similarity"
    )
    return _expand_to_owner_pairs(materialize(similar_pairs.union(self_pairs)), owners)


def _group_equal_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's ``size`` and ``set_id``, the minimum owner sharing its 128-bit digest."""
    digest = expr(
        "struct(bit_xor(xxhash64(1, item)), bit_xor(xxhash64(2, item))) AS digest"
    )
    owners = memberships.groupBy("owner").agg(count("*").alias("size"), digest)
    owners = owners.filter(col("size") >= min_size)
    set_ids = owners.groupBy("digest").agg(F.min("owner").alias("set_id"))
    return join_lookups(
        owners, Lookup(set_ids, "digest", "inner"), spread_by=["owner"]
    ).drop("digest")


def _build_min_ratio_predicate(
    numerator: str, denominator: str, min_ratio: Fraction
) -> str:
    return f"({numerator}) * {min_ratio.denominator} >= ({denominator}) * {min_ratio.numerator}"


def _generate_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the set pairs that pass the prefix and positional filters, smaller set first."""

    def select_prefix(side: str, min_overlap_ratio: Fraction) -> DataFrame:
        suffix_length = "size - rank + 1"
        return items.filter(
            _build_min_ratio_predicate(suffix_length, "size", min_overlap_ratio)
        ).selectExpr(
            "item",
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"{suffix_length} AS rest_{side}",
        )

    prefix_lookup = Lookup(
        select_prefix("a", 2 * threshold / (1 + threshold)), "item", "inner"
    )
    max_overlap = "least(rest_a, rest_b)"
    return materialize(
        join_lookups(
            repartition_by_size(select_prefix("b", threshold), "set_b"),
            prefix_lookup,
            spread_by=["set_b"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND set_a < set_b)")
        .filter(
            _build_min_ratio_predicate(
                max_overlap, f"size_a + size_b - {max_overlap}", threshold
            )
        )
        .selectExpr("set_a", "set_b", "size_a + size_b AS sizes")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute each candidate pair's Jaccard similarity and keep those that meet ``threshold``."""
    items_a = items.selectExpr("set_id AS set_a", "item")
    items_b = items.selectExpr("set_id AS set_b", "item")
    return (
        join_lookups(items_a, Lookup(candidates, "set_a", "inner"), spread_by=["item"])
        .join(items_b, ["set_b", "item"], "semi")
        .groupBy("set_a", "set_b", "sizes")
        .count()
        .filter(_build_min_ratio_predicate("count", "sizes - count", threshold))
        .selectExpr("set_a", "set_b", "count / (sizes - count) AS similarity")
    )


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set pairs into owner pairs, distributing sets with many owners across tasks."""
    for side in ("a", "b"):
        join_key = f"set_{side}"
        owner_column = f"owner_{side}"
        set_owners = repartition_by_size(
            owners.selectExpr(f"set_id AS {join_key}", f"owner AS {owner_column}"),
            owner_column,
        )
        matches = join_lookups(
            set_owners, Lookup(matches, join_key, "inner"), spread_by=[owner_column]
        )
    return matches.filter("set_a != set_b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "similarity",
    )
