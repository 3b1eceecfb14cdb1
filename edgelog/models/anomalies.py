"""Detect hourly traffic anomalies per network, per path and site-wide.

Spark aggregates traffic by series and hour. Each series then has at most one value per hour,
regardless of traffic volume, and is fitted and scored independently within a task.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, timestamp_seconds

from edgelog.functions.clock import HOUR, as_utc
from edgelog.operators.partitioning import repartition_by_size
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.star import Star

WEEK_HOURS = 168
# Pseudo-count, in requests, that shrinks a series' trend and seasonality towards a flat baseline.
PRIOR_REQUESTS = 10
FIT_ITERATIONS = 3
# Episode thresholds: the minimum deviation factor for every hour, and the minimum mean score.
EPISODE_FACTOR = 1.5
EPISODE_MEAN_SCORE = 2.0


def detect_traffic_anomalies(star: Star, until: datetime | None = None) -> DataFrame:
    """Detect anomalous hours in the request logs. See ``detect_hourly_anomalies``."""
    traffic = star.facts.selectExpr("time", "asn", "path_id", "1L AS requests")
    return _join_series_names(detect_hourly_anomalies(traffic, until), star)


def detect_counter_anomalies(
    counters: DataFrame, star: Star, until: datetime | None = None
) -> DataFrame:
    """Detect anomalous hours for edge servers that report hourly counts instead of logs."""
    columns = (
        "hour_start AS time",
        "asn",
        "url_path AS path_id",
        "request_count AS requests",
    )
    return _join_series_names(
        detect_hourly_anomalies(counters.selectExpr(*columns), until), star
    )


def detect_hourly_anomalies(
    traffic: DataFrame,
    until: datetime | None = None,
    min_score: float = 5.0,
    min_change: int = 20,
) -> DataFrame:
    """Return one row per series and hour where ``requests`` is far above or below ``expected``.

    Each network, each path and the whole site is a separate series. Level, trend, and daily and
    weekly seasonality are fitted to the series' own non-anomalous hours, so one series cannot
    trigger an alert for another. Every hour from the start of a series is scored, including hours
    without traffic, up to ``until`` if given. Traffic from an unknown network still counts towards
    its path and the site.

    ``score`` is the Poisson deviance residual, scaled for the series' overdispersion. An hour is
    flagged if its absolute score reaches ``min_score`` and it deviates by at least ``min_change``
    requests. If an episode (a run of consecutive deviating hours) meets both thresholds in
    aggregate, all of its hours are flagged, regardless of its length.
    """
    series_expr = (
        "stack(3, 'network', asn, 'path', path_id, 'site', NULL) AS (kind, id)"
    )
    counts = (
        traffic.filter("time IS NOT NULL")
        .selectExpr(
            f"floor(unix_seconds(time) / {HOUR}) AS hour", series_expr, "requests"
        )
        .filter("id IS NOT NULL OR kind = 'site'")
        .groupBy("kind", "id", "hour")
        .agg(F.sum("requests").alias("requests"))
    )
    scratch = Scratch(traffic.sparkSession)
    counts, metrics = scratch.save_and_measure(counts, hours=collect_set("hour"))
    last_hour = [] if until is None else [int(as_utc(until).timestamp()) // HOUR - 1]
    hourly_index = _build_hourly_index([*metrics["hours"], *last_hour])

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, history in enumerate(batch["history"]):
                active_hours, requests = (
                    field.to_numpy() for field in history.values.flatten()
                )
                if anomalies := _detect_series_anomalies(
                    hourly_index, active_hours, requests, min_score, min_change
                ):
                    keys = batch.select(["kind", "id"]).take(
                        [row_idx] * len(anomalies["hour"])
                    )
                    yield pa.record_batch(
                        dict(zip(keys.column_names, keys.columns)) | anomalies
                    )

    by_series = repartition_by_size(counts, "kind", "id").groupBy("kind", "id")
    flagged = by_series.agg(
        expr("collect_list(struct(hour, requests)) AS history")
    ).mapInArrow(
        score_batches,
        "kind string, id bigint, hour bigint, requests bigint, expected double, score double",
    )
    return flagged.withColumn("hour", timestamp_seconds(col("hour") * HOUR))


def _join_series_names(anomalies: DataFrame, star: Star) -> DataFrame:
    names = star.paths.selectExpr(
        "'path' AS kind", "path_id AS id", "url_path AS name"
    ).union(star.networks.selectExpr("'network'", "asn", "asn_name"))
    return anomalies.join(names.hint("merge"), ["kind", "id"], "left").selectExpr(
        "kind",
        "id",
        "name",
        "hour AS hour_start",
        "requests",
        "expected",
        "score",
        "IF(score > 0, 'spike', 'drop') AS direction",
    )


def _build_hourly_index(observed_hours: list[int]) -> np.ndarray:
    """Return the sorted observed hours with the gaps between them filled in.

    A gap longer than the number of observed hours is attributed to an outlier timestamp rather
    than an outage, and is not filled.
    """
    hours = np.unique(np.array(observed_hours, np.int64))
    segments = np.split(hours, np.flatnonzero(np.diff(hours) > len(hours)) + 1)
    return np.concatenate(
        [np.arange(seg[0], seg[-1] + 1) if len(seg) else seg for seg in segments]
    )


def _detect_series_anomalies(
    hourly_index: np.ndarray,
    active_hours: np.ndarray,
    counts: np.ndarray,
    min_score: float,
    min_change: int,
) -> dict[str, np.ndarray] | None:
    """Return one series' anomalous hours. Each fit excludes hours flagged by the previous fit."""
    start_idx = min(
        np.searchsorted(hourly_index, active_hours.min()),
        max(len(hourly_index) - WEEK_HOURS, 0),
    )
    hours = hourly_index[start_idx:]
    requests = np.zeros(len(hours), np.int64)
    requests[np.searchsorted(hours, active_hours)] = counts

    def flag_anomalies(score: np.ndarray, expected: np.ndarray) -> np.ndarray:
        change = requests - expected
        ratio = requests / expected
        direction = (ratio >= EPISODE_FACTOR).astype(int) - (
            ratio <= 1 / EPISODE_FACTOR
        )
        episode_ids = np.concatenate(([0], (direction[1:] != direction[:-1]).cumsum()))
        length, total_score, total_change = (
            np.abs(np.bincount(episode_ids, w)) for w in (None, score, change)
        )
        threshold = np.maximum(min_score * np.sqrt(length), EPISODE_MEAN_SCORE * length)
        is_sustained = ((total_score >= threshold) & (total_change >= min_change))[
            episode_ids
        ] & (direction != 0)
        return is_sustained | (np.abs(score) >= min_score) & (
            np.abs(change) >= min_change
        )

    expected = _compute_median_baseline(hours, requests)
    residuals = _compute_deviance_residuals(requests, expected)
    flagged = flag_anomalies(
        residuals / max(1.4826 * np.median(np.abs(residuals)), 1), expected
    )
    for _ in range(FIT_ITERATIONS):
        expected = _fit_seasonal_model(hours, requests, ~flagged)
        residuals = _compute_deviance_residuals(requests, expected)
        inliers = residuals[~flagged & (requests + expected >= 1)]
        score = residuals / np.sqrt(max(inliers @ inliers / max(len(inliers), 1), 1))
        prev_flagged, flagged = flagged, flag_anomalies(score, expected)
        if np.array_equal(prev_flagged, flagged):
            break
    columns = {
        "hour": hours,
        "requests": requests,
        "expected": expected,
        "score": score,
    }
    return (
        {name: values[flagged] for name, values in columns.items()}
        if flagged.any()
        else None
    )


def _compute_median_baseline(hours: np.ndarray, requests: np.ndarray) -> np.ndarray:
    """Return the median per hour of day, an initial baseline robust to spikes and outages."""
    hour_of_day = hours % 24
    group_sizes = np.bincount(hour_of_day)
    median_indices = group_sizes.cumsum() - group_sizes + group_sizes // 2
    medians = requests[np.lexsort((requests, hour_of_day))][median_indices[hour_of_day]]
    return np.maximum(medians, (np.count_nonzero(requests) + 0.5) / len(requests))


def _fit_seasonal_model(
    hours: np.ndarray, requests: np.ndarray, inlier_mask: np.ndarray
) -> np.ndarray:
    """Fit multiplicative level, trend, hour-of-day and weekday factors to the inliers in turn."""
    inlier_counts = requests * inlier_mask
    level = (inlier_counts.sum() + 0.5) / max(inlier_mask.sum(), 1)
    scaled_time = np.linspace(-1, 1, len(hours))
    scaled_time -= scaled_time @ inlier_mask / max(inlier_mask.sum(), 1)
    slope = (
        scaled_time
        @ inlier_counts
        / (level * (scaled_time**2 @ inlier_mask) + PRIOR_REQUESTS)
    )
    expected = np.exp(np.clip(slope, -2, 2) * scaled_time)
    expected *= (inlier_counts.sum() + 0.5) / max(expected @ inlier_mask, 1)
    for phase in (hours % 24, hours // 24 % 7):
        observed, predicted = (
            np.bincount(phase, w) for w in (inlier_counts, expected * inlier_mask)
        )
        expected *= ((observed + PRIOR_REQUESTS) / (predicted + PRIOR_REQUESTS))[phase]
    return expected


def _compute_deviance_residuals(
    requests: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    deviance = 2 * (
        requests * np.log(np.maximum(requests, 1) / expected) - requests + expected
    )
    return np.sign(requests - expected) * np.sqrt(np.maximum(deviance, 0))
