"""Skew-aware joins between a large table and smaller lookup tables.

The empty referer, the home page and a shared gateway each account for a large share of all
requests. Small lookups are broadcast, which makes skew harmless. Larger ones use a shuffle join
with the hot keys salted across many tasks. Adaptive query execution alone is not enough: it does
not optimise a skewed join when the other side is the output of an aggregation.

The session's broadcast threshold ignores the shuffle that a broadcast avoids.
``join_lookups_partial_broadcast`` also broadcasts lookups above it, provided they fit in memory
and are smaller than the large table. For the remaining lookups it broadcasts the most frequently
used keys and shuffles only the rows that reference other keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from edgelog.operators.partitioning import estimate_size_bytes
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import materialize

SALTS = 256
# Hot keys are detected on a sample. Which keys get salted affects load balance, never results.
SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 5_000
# Keys outside the top thousand hold too small a share of the rows to cause skew.
MAX_HOT_KEYS = 1_000
# Separating common keys from rare ones needs a larger sample. This never affects results either.
USAGE_FRACTION = 0.1
# Size of a row with a single numeric column.
KEY_BYTES = 16
# Per-row overhead of a broadcast hash table, excluding the row itself.
SLOT_BYTES = 48
# A hash table takes up to three times its size while it is built; this leaves half the heap free.
HEAP_FRACTION = 1 / 6
# Executor memory reserved up front, since each task that writes Parquet buffers a whole row group.
TASK_RESERVE_BYTES = 2**30
# Broadcasts are built on a single thread, so larger ones are too slow regardless of memory.
MAX_BROADCAST_BYTES = 2**30
SPARK_DEFAULT_BROADCAST_THRESHOLD = 10 * 2**20
# Distinct eight-byte keys take at least one byte each in a compressed file.
NUMERIC_COMPRESSION_RATIO = 8
# Tables up to this file size are measured in a single task to avoid a shuffle.
SINGLE_TASK_BYTES = 2**20
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table, its join key and its join type: ``left``, ``inner``, ``semi`` or ``anti``."""

    table: DataFrame
    key: str
    how: str = "left"


def join_lookups(
    rows: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Join each lookup to ``rows`` in order.

    ``spread_by`` names columns that distinguish rows with the same join key. Their hash is the
    salt, so partitioning is deterministic across task retries.
    """
    return _join_sequentially(
        rows, lookups, _find_oversized_lookups(lookups), spread_by
    )


def join_lookups_partial_broadcast(
    rows: DataFrame, *lookups: Lookup, spread_by: Sequence[str]
) -> DataFrame:
    """Join like ``join_lookups``, but shuffle a row only from its first non-broadcast key onward.

    ``rows`` must contain every join key. It is rescanned for each lookup that is too large to
    broadcast, so it should be read directly from files and must be deterministic.
    """
    oversized = _find_oversized_lookups(lookups)
    if not oversized or not 0 < get_broadcast_threshold(rows) < estimate_size_bytes(
        rows
    ):
        return _join_sequentially(rows, lookups, oversized, spread_by)
    spark = rows.sparkSession
    oversized, budget_per_lookup = _allocate_broadcast_memory(
        min(broadcast_memory(rows), estimate_size_bytes(rows)), oversized
    )
    if not oversized:
        return reduce(_broadcast_join, lookups, rows)
    broadcastable = [lookup for lookup in lookups if lookup not in oversized]
    common_rows = reduce(
        _broadcast_join,
        (lookup for lookup in broadcastable if lookup.how != "left"),
        rows,
    )
    plans = run_concurrently(
        spark,
        *(
            partial(_plan_partial_broadcast, common_rows, lookup, budget_per_lookup)
            for lookup in oversized
        ),
    )
    rare_rows = None
    # Join the lookup with the most broadcast misses last, so those rows are shuffled only once.
    for plan in sorted(plans, key=lambda plan: plan.misses):
        lookup, common_keys = plan.side, broadcast(plan.common_keys)
        flagged = common_rows.join(
            common_keys.withColumn("_common", lit(True)), lookup.key, "left"
        )
        is_rare = isnull("_common") & isnotnull(lookup.key)
        missed_rows = flagged.filter(is_rare).drop("_common")
        rare_rows = (
            missed_rows if rare_rows is None else rare_rows.unionByName(missed_rows)
        )
        sort_merge_lookup = replace(lookup, table=lookup.table.hint("merge"))
        rare_rows = salted_join(rare_rows, sort_merge_lookup, plan.hot, spread_by)
        common_lookup = replace(
            lookup, table=lookup.table.join(common_keys, lookup.key, "semi")
        )
        common_rows = _broadcast_join(
            flagged.filter(~is_rare).drop("_common"), common_lookup
        )
    joined = common_rows.unionByName(rare_rows)
    joined = reduce(
        _broadcast_join,
        (lookup for lookup in broadcastable if lookup.how == "left"),
        joined,
    )
    return joined.select(reduce(_broadcast_join, lookups, rows).columns)


def _allocate_broadcast_memory(
    memory_budget: int, lookups: Sequence[Lookup]
) -> tuple[list[Lookup], int]:
    """Allocate memory smallest-first; return the remaining lookups and the budget left for each."""
    if not memory_budget:
        return list(lookups), 0
    estimators = (
        partial(_estimate_hash_table_bytes, lookup.table) for lookup in lookups
    )
    sizes = dict(
        zip(lookups, run_concurrently(lookups[0].table.sparkSession, *estimators))
    )
    remaining = sorted(lookups, key=sizes.get)
    while remaining and sizes[remaining[0]] * len(remaining) <= memory_budget:
        memory_budget -= sizes[remaining.pop(0)]
    return remaining, memory_budget // max(len(remaining), 1)


def _estimate_hash_table_bytes(table: DataFrame) -> int:
    return table.agg(F.sum(_estimate_row_bytes(table) + SLOT_BYTES)).first()[0] or 0


@dataclass(frozen=True)
class _PartialBroadcastPlan:
    """A lookup's keys to broadcast, the number of sampled rows not covered, and hot key hashes."""

    side: Lookup
    common_keys: DataFrame
    misses: int
    hot: list[int]


def _plan_partial_broadcast(
    rows: DataFrame, lookup: Lookup, memory_budget: int
) -> _PartialBroadcastPlan:
    """Select the keys to broadcast, preferring those that cover the most rows per byte.

    Keys are added while they fit in either ``memory_budget`` or the session's broadcast threshold.
    """
    sampled_keys = rows.sample(USAGE_FRACTION, seed=0).selectExpr(
        lookup.key, "1L AS uses", "0L AS bytes"
    )
    row_sizes = lookup.table.select(
        lookup.key, lit(0), _estimate_row_bytes(lookup.table)
    )
    # Group keys into a few hundred buckets by uses per byte. The hash breaks ties.
    bucket_expr = f"floor(16 * log2((uses + pmod(hash({lookup.key}), 16) / 16) / (bytes + {KEY_BYTES})))"
    key_stats = materialize(
        sampled_keys.union(row_sizes)
        .groupBy(lookup.key)
        .agg(F.sum("uses").alias("uses"), F.sum("bytes").alias("bytes"))
        .filter("uses > 0")
        .withColumn("grade", expr(bucket_expr))
    )
    bucket_stats = key_stats.groupBy("grade").agg(
        count("*"), F.sum("bytes"), F.sum("uses")
    )
    threshold_budget = get_broadcast_threshold(rows)
    is_common = lit(False)
    misses = 0
    for bucket, num_keys, size_bytes, num_uses in sorted(
        bucket_stats.collect(), reverse=True
    ):
        threshold_budget -= size_bytes + num_keys * KEY_BYTES
        # A common key is stored in three hash tables: once with its row and twice on its own.
        memory_budget -= size_bytes + num_keys * (2 * KEY_BYTES + 3 * SLOT_BYTES)
        if max(threshold_budget, memory_budget) >= 0:
            is_common = col("grade") >= bucket
        else:
            misses += num_uses
    hot_keys = key_stats.filter(col("uses") >= HOT_KEY_ROWS * USAGE_FRACTION).orderBy(
        desc("uses")
    )
    hot_key_hashes = [
        key_hash
        for (key_hash,) in hot_keys.select(xxhash64(lookup.key)).take(MAX_HOT_KEYS)
    ]
    return _PartialBroadcastPlan(
        lookup, key_stats.filter(is_common).select(lookup.key), misses, hot_key_hashes
    )


def _find_oversized_lookups(lookups: Sequence[Lookup]) -> list[Lookup]:
    if not lookups:
        return []
    checks = (partial(fits_broadcast, lookup.table) for lookup in lookups)
    results = run_concurrently(lookups[0].table.sparkSession, *checks)
    return [lookup for lookup, fits in zip(lookups, results) if not fits]


def _join_sequentially(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    oversized: Sequence[Lookup],
    spread_by: Sequence[str],
) -> DataFrame:
    hot_key_hashes = find_hot_keys(rows, [lookup.key for lookup in oversized])
    for lookup in lookups:
        if lookup in oversized:
            # Without the hint, Spark would broadcast any table whose files are small.
            sort_merge_lookup = replace(lookup, table=lookup.table.hint("merge"))
            rows = salted_join(
                rows, sort_merge_lookup, hot_key_hashes[lookup.key], spread_by
            )
        else:
            rows = _broadcast_join(rows, lookup)
    return rows


def _broadcast_join(rows: DataFrame, lookup: Lookup) -> DataFrame:
    return rows.join(broadcast(lookup.table), lookup.key, lookup.how)


def prepare_for_auto_broadcast(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table fits, or a sort-merge hint if not, for an unsalted join."""
    return table.hint("broadcast" if fits_broadcast(table) else "merge")


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table, once unpacked, is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate goes by compressed files and ignores filters. It is trusted, with a margin,
    only for tables of numbers; text can unpack to any size, so its length is added up.
    """
    threshold = get_broadcast_threshold(table)
    if threshold <= 0:
        return False
    is_fixed_width = all(
        isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in table.schema
    )
    estimated_bytes = estimate_size_bytes(table)
    if is_fixed_width and estimated_bytes * NUMERIC_COMPRESSION_RATIO <= threshold:
        return True
    if estimated_bytes <= SINGLE_TASK_BYTES:
        table = table.coalesce(1)
    return (table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0) <= threshold


def _estimate_row_bytes(table: DataFrame) -> Column:
    return sum(
        (
            _estimate_value_bytes(table[field.name], field.dataType)
            for field in table.schema
        ),
        lit(8),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    slot_bytes = lit(8).cast("bigint")
    if isinstance(kind, _FIXED_WIDTH_TYPES):
        return slot_bytes
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            slot_bytes,
        )
    if isinstance(kind, ArrayType):
        total_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _estimate_value_bytes(item, kind.elementType),
        )
        return coalesce(total_bytes, slot_bytes)
    return coalesce(octet_length(value.cast("string")) + slot_bytes, slot_bytes)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[str, list[int]]:
    """Return the hashes of the most frequent values, including null, for each key column."""
    hot_key_hashes: dict[str, list[int]] = {key: [] for key in keys}
    if not keys or estimate_size_bytes(rows) <= get_broadcast_threshold(rows):
        return hot_key_hashes
    hashes = posexplode(array(*(xxhash64(key) for key in keys))).alias("column", "hash")
    counts = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .select(hashes)
        .groupBy("column", "hash")
        .count()
    )
    frequent = counts.filter(col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    for row in frequent.orderBy(desc("count")).take(MAX_HOT_KEYS):
        hot_key_hashes[keys[row["column"]]].append(row["hash"])
    return hot_key_hashes


def salted_join(
    rows: DataFrame,
    lookup: Lookup,
    hot_key_hashes: Sequence[int],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join with hot keys salted in ``rows`` and their lookup rows replicated for every salt."""
    if not hot_key_hashes:
        return rows.join(lookup.table, lookup.key, lookup.how)
    num_salts_expr = f"IF(xxhash64({lookup.key}) IN ({', '.join(map(str, hot_key_hashes))}), {SALTS}, 1)"
    salted = rows.withColumn("_salt", pmod(F.hash(*spread_by), expr(num_salts_expr)))
    replicated = lookup.table.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts_expr} - 1))")
    )
    return salted.join(replicated, [lookup.key, "_salt"], lookup.how).drop("_salt")


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the auto-broadcast join threshold, in bytes, for the session of ``rows``."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def broadcast_memory(rows: DataFrame) -> int:
    """Return the per-machine byte budget for one join's lookups above the broadcast threshold.

    The budget is zero if the session has lowered the threshold below Spark's default.
    """
    if get_broadcast_threshold(rows) < SPARK_DEFAULT_BROADCAST_THRESHOLD:
        return 0
    sc = rows.sparkSession.sparkContext
    conf = sc._jsc.getConf()
    driver_heap = sc._jvm.Runtime.getRuntime().maxMemory()
    configured_executor_heap = conf.getSizeAsMb("spark.executor.memory", "1g") * 2**20
    executor_heap = driver_heap if sc._jsc.isLocal() else configured_executor_heap
    usable_heap = max(min(driver_heap, executor_heap - TASK_RESERVE_BYTES), 0)
    max_result_size = (
        conf.getSizeAsBytes("spark.driver.maxResultSize", "1g") or MAX_BROADCAST_BYTES
    )
    return min(int(usable_heap * HEAP_FRACTION), max_result_size, MAX_BROADCAST_BYTES)
