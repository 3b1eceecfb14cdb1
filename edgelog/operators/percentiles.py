"""Exact percentiles of groups that are too large to sort or hold in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import materialize

# Bins per factor of e: each is about 1.6% wide, and fewer than 6,000 cover all 64-bit integers.
BINS_PER_LOG_UNIT = 64


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Return each group's ``count`` and the named ``percentiles`` of ``value_column``.

    Uses the nearest-rank method: the p-th percentile of n non-null integers has rank
    ceil(p * n / 100). The first pass builds a logarithmic histogram per group and finds the bins
    containing those ranks. The second pass sorts the distinct values of only those bins.
    """
    bin_index = expr(
        f"int(signum({value_column}) * log1p(abs(double({value_column}))) * {BINS_PER_LOG_UNIT})"
    )
    binned = df.withColumn("bin", bin_index)
    # Wrapping the keys in a struct makes the join null-safe.
    join_key = struct(*keys, "bin").alias("cell")
    target_ranks = {
        name: f"({percent} * size + 99) DIV 100"
        for name, percent in percentiles.items()
    }

    group_window = Window.partitionBy(*keys)
    bin_predicates = [
        f"{rank} BETWEEN before + 1 AND before + count"
        for rank in target_ranks.values()
    ]
    target_bins = materialize(
        binned.groupBy(*keys, "bin")
        .count()
        .withColumn(
            "before", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .withColumn("size", F.sum("count").over(group_window))
        .filter(" OR ".join(bin_predicates))
        .select(join_key, "before", "size")
    )

    candidates = join_lookups(
        binned.select(join_key, value_column, *spread_by),
        Lookup(target_bins, "cell", "inner"),
        spread_by=spread_by,
    )
    cumulative_count = col("before") + F.sum("count").over(
        Window.partitionBy("cell").orderBy(value_column)
    )
    percentile_exprs = [
        f"min(IF(reached >= {rank}, {value_column}, NULL)) AS {name}"
        for name, rank in target_ranks.items()
    ]
    return (
        candidates.groupBy("cell", "before", "size", value_column)
        .count()
        .select("cell.*", "size", value_column, cumulative_count.alias("reached"))
        .groupBy(*keys)
        .agg(F.max("size").alias("count"), *map(expr, percentile_exprs))
    )
