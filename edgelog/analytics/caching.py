"""Simulate the cache hit ratio and origin load under different TTLs."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, unix_micros

from edgelog.functions.clock import DAY, HOUR, MINUTE
from edgelog.warehouse.star import Star

_MICROS_PER_SECOND = 10**6


def simulate_cache_lifetimes(
    star: Star, ttls: Sequence[int] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Return requests, cache hits and origin bytes per TTL (in seconds) and UTC date.

    Requests with status 200 are replayed in time and id order against one unbounded cache per
    country. A miss caches the path for the TTL, and hits do not refresh it.

    Whether a request hits depends on all earlier ones, so each (country, path) is processed
    sequentially in one task. Requests with the same timestamp are pre-aggregated, which limits
    each key to one row per second, even for hot paths.
    """
    if not ttls or min(ttls) < 1:
        raise ValueError("lifetimes must be positive")
    cache_key_window = Window.partitionBy("country_code", "path_id").orderBy("time")
    gap = unix_micros("time") - unix_micros(lag("time").over(cache_key_window))
    requests_by_time = (
        star.facts.filter("status = 200 AND time IS NOT NULL")
        .groupBy("country_code", "path_id", "time", "date")
        .agg(
            count("*").alias("requests"),
            expr("coalesce(min_by(response_bytes, id), 0) AS first_bytes"),
        )
        .select("date", "requests", "first_bytes", gap.alias("gap"))
    )

    def replay_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        age_by_ttl = dict.fromkeys(ttls, 0)
        for batch in batches:
            for ttl in age_by_ttl:
                # A key's first request has a null gap, which becomes a full TTL and so a miss.
                ttl_us = ttl * _MICROS_PER_SECOND
                gaps = pc.min_element_wise(batch["gap"], ttl_us).to_numpy()
                miss_flags, age_by_ttl[ttl] = _flag_cache_misses(
                    gaps, ttl_us, age_by_ttl[ttl]
                )
                measures = {
                    "requests": batch["requests"],
                    "misses": miss_flags,
                    "bytes": miss_flags * batch["first_bytes"].to_numpy(),
                }
                keys = {
                    "lifetime": np.full(len(batch), ttl, np.int32),
                    "date": batch["date"],
                }
                by_date = pa.table(keys | measures).group_by(
                    list(keys), use_threads=False
                )
                yield from by_date.aggregate(
                    [(name, "sum") for name in measures]
                ).to_batches()

    schema = "lifetime int, date date, requests_sum bigint, misses_sum bigint, bytes_sum bigint"
    hits = expr("sum(requests_sum - misses_sum)")
    return (
        requests_by_time.mapInArrow(replay_requests, schema)
        .groupBy(col("lifetime").alias("lifetime_seconds"), "date")
        .agg(
            F.sum("requests_sum").alias("requests"),
            hits.alias("hits"),
            (hits / F.sum("requests_sum")).alias("hit_ratio"),
            F.sum("bytes_sum").alias("origin_bytes"),
        )
    )


def _flag_cache_misses(gaps: np.ndarray, ttl: int, age: int) -> tuple[np.ndarray, int]:
    """Return a 0/1 miss flag per request and the cache entry's age after the last request."""
    elapsed = age + gaps.cumsum()
    next_miss = np.searchsorted(elapsed, elapsed + ttl).tolist()
    miss_indices = []
    index = int(np.searchsorted(elapsed, ttl))
    while index < len(elapsed):
        miss_indices.append(index)
        index = next_miss[index]
    miss_flags = np.zeros(len(elapsed), np.int64)
    miss_flags[miss_indices] = 1
    return miss_flags, int(
        elapsed[-1] - (elapsed[miss_indices[-1]] if miss_indices else 0)
    )
