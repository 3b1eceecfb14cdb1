"""Streaming site health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    struct,
    unix_seconds,
    window,
    xxhash64,
)

from edgelog.functions.clock import utc_date
from edgelog.functions.http import is_cache_hit, is_server_error
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.schema import column_names
from edgelog.storage.merge import make_max_by_combiner, merge_into
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import Table
from edgelog.streaming.deltas import (
    DeltaTableSpec,
    DeltaTables,
    build_time_slot_filter,
    collect_time_slots,
)
from edgelog.streaming.entries import select_timestamped_entries
from edgelog.streaming.sink import LiveTables

RETRY_SECONDS = 60

_REQUEST_SCHEMA = "client_ip string, url_path string, second bigint"
_ERROR_SCHEMA = f"{_REQUEST_SCHEMA}, object_name string, entry_no bigint"


class SiteHealth(LiveTables):
    """Aggregate requests, server errors, cache hits and bytes in five-minute tumbling windows.

    There are 288 windows a day regardless of traffic, so Spark's state store can keep them all
    open for late-arriving entries. Each batch upserts the windows that changed.
    """

    TABLES = {
        "windows": Table(
            """window_start timestamp, requests bigint, server_errors bigint, cache_hits bigint,
            response_bytes bigint, max_duration_us bigint, date date""",
            "date",
        )
    }
    OUTPUT_MODE = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            select_timestamped_entries(stream)
            .groupBy(window("time", "5 minutes"))
            .agg(
                count("*").alias("requests"),
                count_if(is_server_error()).alias("server_errors"),
                count_if(is_cache_hit()).alias("cache_hits"),
                F.sum("response_bytes").alias("response_bytes"),
                F.max("response_duration_us").alias("max_duration_us"),
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
            .withColumn("date", utc_date("window_start"))
        )

    def apply(self, batch: DataFrame) -> None:
        merge_into(
            self, "windows", batch, make_max_by_combiner(["window_start"], "requests")
        )

    def result(self) -> DataFrame:
        return self.read("windows").drop("date")


def _keep_earliest_recovery(errors: DataFrame) -> DataFrame:
    min_delay = F.min("recovered_after_seconds").alias("recovered_after_seconds")
    return errors.groupBy(*column_names(_ERROR_SCHEMA)).agg(min_delay)


class ErrorRetries(DeltaTables):
    """Track each server error and the delay until the same client successfully retried the path.

    Errors and successes can arrive out of order and arbitrarily late, so both are persisted. Each
    batch reads the time slots around its entries and rewrites a stored error only if it finds an
    earlier recovery.
    """

    DELTAS = {
        "errors": DeltaTableSpec(
            f"{_ERROR_SCHEMA}, recovered_after_seconds bigint",
            _keep_earliest_recovery,
            "second",
        ),
        "successes": DeltaTableSpec(
            _REQUEST_SCHEMA, lambda df: df.distinct(), "second"
        ),
    }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            select_timestamped_entries(stream)
            .withColumns({"failed": is_server_error(), "second": unix_seconds("time")})
            .filter("failed OR status BETWEEN 200 AND 399")
            .select(*column_names(_ERROR_SCHEMA), "failed")
        )

    def apply(self, batch: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            batch, slots_by_table = scratch.save_and_measure(
                batch,
                errors=collect_time_slots("IF(failed, second, NULL)"),
                successes=collect_time_slots("IF(failed, NULL, second)"),
            )
            time_filters = {
                table: build_time_slot_filter(slots, RETRY_SECONDS)
                for table, slots in slots_by_table.items()
            }
            new_successes = batch.filter("NOT failed").select(
                *column_names(_REQUEST_SCHEMA)
            )
            # Only new errors need the stored successes; stored errors were already matched to them.
            successes = self.current("successes", time_filters["errors"]).union(
                new_successes
            )
            errors = self.current("errors", time_filters["successes"])
            errors = errors.unionByName(
                batch.filter("failed"), allowMissingColumns=True
            )
            changed_errors = _match_retries(errors, successes).filter(
                "failed OR improved"
            )
            run_concurrently(
                self.spark,
                lambda: self.add("errors", changed_errors),
                lambda: self.add("successes", new_successes.distinct()),
            )

    def result(self) -> DataFrame:
        return self.current("errors").selectExpr(
            "object_name",
            "entry_no",
            "timestamp_seconds(second) AS failed_at",
            "recovered_after_seconds",
        )


def _match_retries(errors: DataFrame, successes: DataFrame) -> DataFrame:
    """Update each error's ``recovered_after_seconds`` if ``successes`` has an earlier retry.

    Most successes match no error and are filtered out before the shuffle. For the rest, the
    distinct seconds within retry range of each time bucket are collected into a small array, so
    each error joins to at most one row regardless of how many requests its client sent.
    """
    request_hash = xxhash64("client_ip", "url_path").alias("request")
    error_lookup = Lookup(errors.select(request_hash).distinct(), "request", "semi")
    bucket_sql = f"floor(second / {RETRY_SECONDS})"
    join_key = struct("client_ip", "url_path", "slice").alias("key")
    retries = (
        join_lookups(
            successes.select("*", request_hash), error_lookup, spread_by=["second"]
        )
        .withColumn("slice", expr(f"explode(array({bucket_sql} - 1, {bucket_sql}))"))
        .groupBy(join_key)
        .agg(collect_set("second").alias("seconds"))
    )
    errors = errors.withColumn("slice", expr(bucket_sql)).select("*", join_key)
    joined = join_lookups(
        errors, Lookup(retries, "key"), spread_by=["object_name", "entry_no"]
    )
    delays_sql = "transform(seconds, retry -> retry - second)"
    min_delay_sql = f"array_min(filter({delays_sql}, delay -> delay > 0 AND delay <= {RETRY_SECONDS}))"
    recovery_delay = expr(f"least(recovered_after_seconds, {min_delay_sql})")
    is_improved = ~recovery_delay.eqNullSafe(col("recovered_after_seconds"))
    return joined.withColumns(
        {"recovered_after_seconds": recovery_delay, "improved": is_improved}
    )
