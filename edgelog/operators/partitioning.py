"""Partition sizing for DataFrames with a high processing cost per row."""

from pyspark.sql import DataFrame

BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 100_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, which is based on its compressed source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_by_size(
    df: DataFrame, *keys: str, size: int | None = None
) -> DataFrame:
    """Repartition by key into at least one partition per core, scaling with compressed ``size``.

    Spark would otherwise coalesce small but expensive rows into a few partitions. If ``size`` is
    omitted it is estimated, and the count derived from it is capped at the session's shuffle
    partitions because the estimate is unreliable.
    """
    spark = df.sparkSession
    if size is None:
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = min(
            estimate_size_bytes(df) // BYTES_PER_TASK, shuffle_partitions
        )
    else:
        num_partitions = min(size // BYTES_PER_TASK, MAX_TASKS)
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, num_partitions), *keys
    )
