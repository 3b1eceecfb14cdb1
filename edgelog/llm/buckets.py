"""Skew-resistant self-join of the members of hash buckets.

A large bucket is split into shards, and each pair of shards is a *tile* processed by one task.
Every pair of members belongs to exactly one tile. Pairs exist only as index arrays inside a task,
which emits one row per member: enough to preserve connectivity with all of its matches.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import Scratch

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]
_TILE_KEY = ("bucket", "low_shard", "high_shard")


def assign_tiles(entries: DataFrame, scratch: Scratch, shard_rows: int) -> DataFrame:
    """Replicate each entry to the tiles in which it has candidate pairs.

    An entry assigns a ``node`` to a ``bucket``. Buckets without a ``home`` entry are dropped.
    Nodes with the same non-null ``clique`` are known to match, so if a bucket contains a single
    clique, that clique's shards are compared only with the remaining nodes, not with each other.
    """
    clique_size = "IF(min(clique) = max(clique), count(clique), 0)"
    buckets = (
        entries.groupBy("bucket")
        .agg(
            expr("count(*) > 1 AND bool_or(home) AS shared"),
            expr(f"ceil((count(*) - {clique_size}) / {shard_rows}) AS loose_shards"),
            expr(f"ceil({clique_size} / {shard_rows}) AS clique_shards"),
        )
        .filter("shared AND loose_shards > 0")
        .drop("shared")
    )
    in_clique = "clique IS NOT NULL AND clique_shards > 0"
    shard = f"""IF({in_clique}, loose_shards + pmod(xxhash64(node), clique_shards),
                              pmod(xxhash64(node), loose_shards))"""
    partner_shards = (
        f"sequence(0, loose_shards + IF({in_clique}, 0, clique_shards) - 1)"
    )
    return (
        join_lookups(
            entries,
            Lookup(scratch.save(buckets), "bucket", "inner"),
            spread_by=["node"],
        )
        .selectExpr(
            *entries.columns,
            f"{shard} AS shard",
            f"explode({partner_shards}) AS partner",
        )
        .withColumn("low_shard", least("shard", "partner"))
        .withColumn("high_shard", greatest("shard", "partner"))
        .drop("partner")
    )


def compare_tiles(
    tiles: DataFrame, verify: Callable[[pa.RecordBatch, Pairs], dict], schema: str
) -> DataFrame:
    """Apply ``verify`` to batches of complete tiles and their pairs to get the output columns."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            rows = batch if pending is None else pa.concat_batches([pending, batch])
            last_start = _tile_starts(rows)[-1]
            complete = rows[:last_start]
            pending = rows[last_start:]
            if len(complete):
                yield pa.record_batch(verify(complete, _iter_tile_pairs(complete)))
        if pending is not None:
            yield pa.record_batch(verify(pending, _iter_tile_pairs(pending)))

    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(verify_batches, schema)
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of paired rows in place. ``roots`` maps each row to its set's lowest index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows[name].to_numpy() for name in _TILE_KEY])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _iter_tile_pairs(rows: pa.RecordBatch) -> Pairs:
    """Yield the row indices of candidate pairs within each tile, at offsets 1, 2 and so on."""
    bounds = np.r_[_tile_starts(rows), len(rows)]
    sizes = np.diff(bounds)
    tile_ends = np.repeat(bounds[1:], sizes)
    shard = rows["shard"].to_numpy()
    is_diagonal = rows["low_shard"].to_numpy() == rows["high_shard"].to_numpy()
    active = np.arange(len(rows))
    for offset in range(1, sizes.max()):
        active = active[active + offset < tile_ends[active]]
        left = active[is_diagonal[active] | (shard[active] != shard[active + offset])]
        yield left, left + offset
