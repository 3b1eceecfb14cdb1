"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no size limit, so owners that share forty items would make it enumerate
2^40 itemsets. Here only itemsets already known to be frequent are extended, one item at a time.

Each row holds an itemset and the remaining basket suffix (``rest``), encoded as item IDs. Each
level is checkpointed and repartitioned, so a row expands to at most one row per item and the work
for a large basket is distributed across all tasks.
"""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    try_divide,
    xxhash64,
)

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.partitioning import repartition_by_size
from edgelog.storage.scratch import Scratch, materialize


def find_frequent_itemsets(
    memberships: DataFrame, min_support: Fraction, min_owners: int, max_size: int
) -> DataFrame:
    """Return itemsets of two to ``max_size`` items that meet ``min_support`` and ``min_owners``.

    ``memberships`` holds distinct pairs of ``owner`` and ``item``. The result has the sorted
    ``itemset``, its number of ``owners``, and their fraction of all owners as ``support``.
    """
    with Scratch(memberships.sparkSession) as scratch:
        memberships = scratch.save(memberships)
        num_owners = memberships.select("owner").distinct().count()
        is_frequent = col("owners") >= max(min_owners, ceil(min_support * num_owners))
        items = (
            memberships.groupBy("item")
            .agg(count("*").alias("owners"))
            .filter(is_frequent)
        )
        items = materialize(
            items.select("item", monotonically_increasing_id().alias("number"))
        )

        # Baskets contain only frequent items, so their size is bounded by the mean number of items
        # per owner divided by the minimum support.
        candidates = (
            join_lookups(
                memberships, Lookup(items, "item", "inner"), spread_by=["owner"]
            )
            .groupBy("owner")
            .agg(sort_array(collect_list("number")).alias("rest"))
            .groupBy(array().cast("array<bigint>").alias("numbers"), "rest")
            .agg(count("*").alias("owners"))
        )
        candidates, levels = extend(candidates), []
        for _ in range(2, max_size + 1):
            if levels:
                frequent_lookup = Lookup(
                    levels[-1].select("numbers"), "numbers", "semi"
                )
                candidates = join_lookups(
                    candidates, frequent_lookup, spread_by=["rest"]
                )
            candidates = extend(scratch.save(merge_and_repartition(candidates)))
            counts = candidates.groupBy("numbers").agg(F.sum("owners").alias("owners"))
            levels.append(materialize(counts.filter(is_frequent)))
    exploded = reduce(DataFrame.union, levels).withColumn("number", explode("numbers"))
    return (
        join_lookups(exploded, Lookup(items, "number", "inner"), spread_by=["numbers"])
        .groupBy("numbers", "owners")
        .agg(sort_array(collect_list("item")).alias("itemset"))
        .select(
            "itemset", "owners", try_divide("owners", lit(num_owners)).alias("support")
        )
    )


def extend(candidates: DataFrame) -> DataFrame:
    """Extend each itemset by each item of its suffix, keeping later items as the new suffix."""
    return candidates.select("*", posexplode("rest").alias("at", "next")).selectExpr(
        "array_append(numbers, next) AS numbers",
        "slice(rest, at + 2, size(rest)) AS rest",
        "owners",
    )


def merge_and_repartition(candidates: DataFrame) -> DataFrame:
    """Merge extendable candidates with the same itemset and suffix, then repartition them."""
    grouped = candidates.filter("size(rest) > 0").groupBy("numbers", "rest")
    merged = grouped.agg(F.sum("owners").alias("owners"))
    # Partition by a derived hash: Spark may optimise away a second shuffle on the grouping keys
    # and then coalesce the rows into one partition.
    return repartition_by_size(
        merged.withColumn("lot", xxhash64("numbers", "rest")), "lot"
    ).drop("lot")
