"""Reliability analytics: cache efficiency, latency, outages and missing logs."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lag

from edgelog.functions.clock import HOUR, add_seconds, floor_time, seconds_between
from edgelog.functions.http import is_cache_hit, is_server_error, total
from edgelog.operators.joins import Lookup
from edgelog.operators.percentiles import compute_exact_percentiles
from edgelog.operators.sequences import merge_spans
from edgelog.storage.merge import make_sum_combiner
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star


def cache_efficiency(star: Star) -> DataFrame:
    """Return the cache hit ratio, miss bytes and mean miss latency per path."""
    miss_duration_us = expr("IF(hit, NULL, double(response_duration_us))")
    by_path_id = (
        star.facts.filter("cache_state IS NOT NULL")
        .withColumn("hit", is_cache_hit())
        .groupBy("path_id")
        .agg(
            count("*").alias("requests"),
            count_if("hit").alias("hits"),
            total(expr("IF(hit, 0, response_bytes)")).alias("miss_bytes"),
            F.sum(miss_duration_us).alias("miss_us"),
            count(miss_duration_us).alias("timed_misses"),
        )
    )
    sum_by_path = make_sum_combiner(["url_path"], *by_path_id.columns[1:])
    return sum_by_path(by_path_id.join(star.paths, "path_id", "left")).selectExpr(
        "url_path",
        "requests",
        "hits",
        "hits / requests AS hit_ratio",
        "miss_bytes",
        "try_divide(miss_us, timed_misses) AS mean_miss_us",
    )


def latency_percentiles(star: Star) -> DataFrame:
    """Compute exact latency percentiles per date and cache state."""
    facts = star.facts.filter("response_duration_us IS NOT NULL AND time IS NOT NULL")
    percentiles = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}
    latency_stats = compute_exact_percentiles(
        facts,
        ["date", "cache_state"],
        "response_duration_us",
        percentiles,
        spread_by=["id"],
    )
    return latency_stats.withColumnRenamed("count", "requests")


def error_incidents(
    star: Star, min_errors: int = 2, min_error_rate: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Merge consecutive hours of elevated server errors into incidents; count affected clients."""
    facts = star.facts.filter("time IS NOT NULL").withColumn(
        "hour", floor_time("time", HOUR)
    )
    error_hours = (
        facts.groupBy(col("hour").alias("started_at"))
        .agg(count("*").alias("requests"), count_if(is_server_error()).alias("errors"))
        .filter(f"errors >= {min_errors}")
        .filter(
            f"errors * {min_error_rate.denominator} >= requests * {min_error_rate.numerator}"
        )
        .withColumn("ended_at", add_seconds("started_at", HOUR))
    )
    incidents = materialize(
        merge_spans(error_hours, [], 0, {"requests": F.sum, "errors": F.sum})
    )

    hour_starts = (
        f"sequence(unix_seconds(started_at), unix_seconds(ended_at) - 1, {HOUR})"
    )
    incident_hours = incidents.selectExpr(
        "started_at",
        f"explode(transform({hour_starts}, s -> timestamp_seconds(s))) AS hour",
    )
    affected_clients = (
        star.join(
            facts.filter(is_server_error()), Lookup(incident_hours, "hour", "inner")
        )
        .groupBy("started_at")
        .agg(count_distinct("client_ip").alias("clients_hit"))
    )
    return incidents.join(affected_clients, "started_at")


def monitoring_gaps(star: Star, max_gap: int = 1800) -> DataFrame:
    """Find heartbeat gaps longer than ``max_gap`` seconds and count the other requests in each.

    A gap with no other requests indicates missing logs; otherwise the uptime monitor was down. A
    gap cannot fit inside one time bucket of ``max_gap`` seconds, so each bucket is aggregated to
    one row, and only those few rows per day need a global sort.
    """
    monitors = star.agents.filter(star.site.is_heartbeat()).selectExpr(
        "agent_id", "true AS beat"
    )
    heartbeat_time = expr("IF(beat, time, NULL)")
    bucket_window = Window.partitionBy("slice")
    buckets = (
        star.join(star.facts.filter("time IS NOT NULL"), Lookup(monitors, "agent_id"))
        .groupBy("time")
        .agg(count("*").alias("requests"), F.max("beat").alias("beat"))
        .withColumn("slice", floor_time("time", max_gap))
        .withColumn("first_beat", F.min(heartbeat_time).over(bucket_window))
        .withColumn("last_beat", F.max(heartbeat_time).over(bucket_window))
        .groupBy("slice", "first_beat", "last_beat")
        .agg(
            F.sum("requests").alias("requests"),
            expr("sum(IF(time >= first_beat, requests, 0)) AS from_first_beat"),
            expr("sum(IF(time > last_beat, requests, 0)) AS after_last_beat"),
        )
    )
    global_window = Window.orderBy("slice")
    requests_before_gap = lag(expr("so_far - after_last_beat")).over(global_window)
    return (
        buckets.withColumn("so_far", F.sum("requests").over(global_window))
        .filter("first_beat IS NOT NULL")
        .select(
            lag("last_beat").over(global_window).alias("gap_start"),
            col("first_beat").alias("gap_end"),
            (expr("so_far - from_first_beat") - requests_before_gap).alias(
                "other_requests"
            ),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > max_gap)
        .select("gap_start", "gap_end", "gap_seconds", "other_requests")
    )
