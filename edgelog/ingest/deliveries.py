"""Log delivery monitoring: duplicate objects and late-arriving entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct

from edgelog.functions.clock import HOUR, floor_time, seconds_between
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.percentiles import compute_exact_percentiles
from edgelog.sources.objects import fingerprint_objects
from edgelog.storage.scratch import materialize


def find_duplicate_deliveries(objects: DataFrame) -> DataFrame:
    """Find objects whose decompressed content matches an earlier one, regardless of compression.

    Only digests are shuffled. Each duplicate is matched to its original, not to other duplicates.
    """
    digests = materialize(fingerprint_objects(objects).filter("unpacked_bytes > 0"))
    earliest = F.min(struct("delivered_at", "object_name", "packed_digest")).alias(
        "original"
    )
    originals = digests.groupBy("unpacked_digest").agg(
        earliest, count("*").alias("copies")
    )
    duplicate_lookup = Lookup(
        originals.filter("copies > 1"), "unpacked_digest", "inner"
    )
    return (
        join_lookups(digests, duplicate_lookup, spread_by=["object_name"])
        .filter("object_name != original.object_name")
        .selectExpr(
            "object_name",
            "original.object_name AS original_name",
            "unpacked_bytes",
            "packed_digest = original.packed_digest AS same_packing",
        )
    )


def compute_delivery_lag(
    entries: DataFrame, late_after_seconds: int = HOUR
) -> DataFrame:
    """Compute delivery lag metrics and the latest delivery time for each request hour."""
    lags = entries.filter("request_start_time IS NOT NULL").withColumns(
        {
            "hour_start": floor_time("request_start_time", HOUR),
            "lag": seconds_between("request_start_time", "delivered_at"),
        }
    )
    hourly_stats = lags.groupBy("hour_start").agg(
        count("*").alias("entries"),
        count_distinct("object_name").alias("files"),
        count_if(col("lag") > late_after_seconds).alias("late_entries"),
        F.max("delivered_at").alias("complete_at"),
    )
    percentiles = compute_exact_percentiles(
        lags,
        ["hour_start"],
        "lag",
        {"p95_lag_seconds": 95},
        spread_by=["object_name", "entry_no"],
    )
    return hourly_stats.join(percentiles, "hour_start").select(
        "hour_start",
        "entries",
        "files",
        "late_entries",
        "p95_lag_seconds",
        "complete_at",
    )
