"""Time-ordered operations per key, without sorting all of a key's events in a single task.

Events are first processed in short time buckets. Only one or two rows per bucket reach the per-key
window, so its size is bounded by the time range rather than by the key's event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lead,
    lit,
    row_number,
    unix_seconds,
    when,
)

from edgelog.functions.clock import DAY, HOUR, floor_time, seconds_between

IDS_PER_SLICE = 2**16

# Maps each column to an aggregate that can be reapplied to partial results, e.g. sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


def aggregate_to_spans(
    events: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Pre-aggregate events by ``time`` bucket into spans that never need to be split.

    Two events in the same bucket of ``gap`` seconds cannot be more than ``gap`` apart.
    """
    point_spans = events.withColumns(
        {"started_at": col("time"), "ended_at": col("time")}
    )
    return _collapse_spans(
        point_spans.withColumn("span", floor_time("time", gap)), keys, measures
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` seconds apart."""
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_span = isnull("reached") | (seconds_between("reached", "started_at") > gap)
    spans = spans.withColumn("reached", F.max("ended_at").over(preceding_window))
    spans = spans.withColumn(
        "span", F.max(when(is_new_span, col("started_at"))).over(key_window)
    )
    return _collapse_spans(spans, keys, measures)


def _collapse_spans(
    spans: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    measures = {"started_at": F.min, "ended_at": F.max, **measures}
    aggregates = [
        aggregate(column).alias(column) for column, aggregate in measures.items()
    ]
    return spans.groupBy(*keys, "span").agg(*aggregates).drop("span")


def pair_consecutive_events(
    events: DataFrame, key: str, *value_columns: str
) -> DataFrame:
    """Pair each event with the next one for the same key, ordered by ``time`` and ``id``.

    ``first`` and ``second`` are structs of the time and ``value_columns``. Events are paired within
    progressively wider buckets, and only a bucket's first and last events pass to the next level.
    The narrowest bucket is an ID range within one second, which splits even a burst of identical
    requests.
    """
    bucket_levels = (
        ["time", expr(f"id DIV {IDS_PER_SLICE}")],
        [floor_time("time", DAY)],
        [],
    )
    remaining = events.selectExpr(
        key, "time", "id", f"struct(time, {', '.join(value_columns)}) AS first"
    )
    remaining = remaining.withColumn("unpaired", lit(True))
    pairs = []
    for bucket_columns in bucket_levels:
        window = Window.partitionBy(key, *bucket_columns).orderBy("time", "id")
        with_next = remaining.withColumns(
            {"second": lead("first").over(window), "nth": row_number().over(window)}
        )
        pairs.append(
            with_next.filter("unpaired AND second IS NOT NULL").select(
                key, "first", "second"
            )
        )
        remaining = with_next.withColumn("unpaired", isnull("second")).filter(
            "nth = 1 OR unpaired"
        )
    return reduce(DataFrame.union, pairs)


def compute_rolling_counts(
    events: DataFrame, key: str, window_seconds: int
) -> DataFrame:
    """Return the event ``count`` and rolling count (``load``) per key and distinct ``time``.

    ``load`` counts the key's events at that time or less than ``window_seconds`` earlier. The end
    of each time bucket is replicated into the next, so windows can cross bucket boundaries.
    """
    bucket_seconds = max(HOUR, window_seconds)
    event_bucket = f"floor(second / {bucket_seconds})"
    last_bucket = f"floor((second + {window_seconds - 1}) / {bucket_seconds})"
    trailing_window = (
        Window.partitionBy(key, "slice")
        .orderBy("second")
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        events.groupBy(key, unix_seconds("time").alias("second"))
        .count()
        .withColumn("slice", expr(f"explode(sequence({event_bucket}, {last_bucket}))"))
        .withColumn("load", F.sum("count").over(trailing_window))
        .filter(f"slice = {event_bucket}")
        .selectExpr(key, "timestamp_seconds(second) AS time", "count", "load")
    )
