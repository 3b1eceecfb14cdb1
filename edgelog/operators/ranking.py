"""Top-k and row numbering without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from edgelog.storage.scratch import materialize

Order = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order: Order) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Each task emits only its own top ``k``."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, order: Order
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, so hot groups cause no skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def number_rows(df: DataFrame, order: Order, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``rank``, per group or globally. ``order`` must not have ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only one count per
    partition and group is then shuffled to compute the partition offsets.
    """
    id_columns = {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
    partitioned = materialize(df.orderBy(*keys, *order).withColumns(id_columns))
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        count("*").alias("size"), F.max("_row").alias("last_row")
    )
    last_rank = F.sum("size").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_rank - col("last_row")).alias("_shift")
    )
    ranked = partitioned.join(offsets, [*keys, "_slice"])
    return ranked.select(*df.columns, expr("_row + _shift AS rank"))
