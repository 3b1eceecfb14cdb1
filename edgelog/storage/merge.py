"""Upsert into partitioned tables, rewriting only the affected partitions."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import TableSet

Combiner = Callable[[DataFrame], DataFrame]


def merge_into(
    tables: TableSet, name: str, changes: DataFrame, combine: Combiner
) -> list[str]:
    """Upsert ``changes`` into a table and return the affected partition values.

    ``combine`` receives the union of the changes and the existing rows in those partitions, and
    reduces it to one row per key. Other partitions are neither read nor written.
    """
    # Cast to string so collected dates match the directory names exactly, regardless of calendar.
    partition_col = col(tables.tables[name].partition_by).cast("string")
    with Scratch(tables.spark) as scratch:
        changes, metrics = scratch.save_and_measure(
            changes, touched=collect_set(partition_col)
        )
        affected_partitions = list(metrics["touched"])
        merged = combine(tables.read(name, affected_partitions).unionByName(changes))
        rewrite_partitions(tables, name, merged, affected_partitions)
    return affected_partitions


def rewrite_partitions(
    tables: TableSet, name: str, df: DataFrame, partitions: Collection
) -> None:
    """Overwrite the given partitions, rebalancing to keep file sizes even despite skew."""
    if partitions:
        tables.replace(
            name, df.hint("rebalance", tables.tables[name].partition_by), partitions
        )


def make_sum_combiner(keys: Sequence[str], *columns: str) -> Combiner:
    """Return a combiner that sums the given columns per key."""
    return lambda df: df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in columns))


def make_max_by_combiner(keys: Sequence[str], column: str) -> Combiner:
    """Return a combiner that keeps the latest row per key, by the increasing counter ``column``."""
    latest_expr = f"max_by(struct(*), {column}) AS row"
    return lambda df: df.groupBy(*keys).agg(expr(latest_expr)).select("row.*")
