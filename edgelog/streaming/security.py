"""Streaming alerts for vulnerability scanners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_seconds, window

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.site import Site
from edgelog.storage.merge import make_max_by_combiner, make_sum_combiner
from edgelog.storage.scratch import Scratch
from edgelog.streaming.deltas import (
    DeltaTableSpec,
    DeltaTables,
    build_time_slot_filter,
    collect_time_slots,
)
from edgelog.streaming.entries import select_timestamped_entries

_KEY_COLUMNS = ["second", "client_ip", "asn"]
# Each window is identified by its start time in epoch seconds.
_COUNTS_SCHEMA = "second bigint, client_ip string, asn bigint, scan_requests bigint"


class ScannerAlerts(DeltaTables):
    """Flag clients with at least ``min_scans`` scan requests in a ten-minute sliding window.

    Counts below the threshold are also persisted, since late-arriving entries can push them over it.
    Each batch writes only new or updated alerts.
    """

    DELTAS = {
        "counts": DeltaTableSpec(
            _COUNTS_SCHEMA, make_sum_combiner(_KEY_COLUMNS, "scan_requests"), "second"
        ),
        "alerts": DeltaTableSpec(
            f"{_COUNTS_SCHEMA}, asn_name string, droplist string",
            make_max_by_combiner(_KEY_COLUMNS, "scan_requests"),
            "second",
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        site: Site,
        networks: DataFrame,
        min_scans: int = 5,
    ):
        super().__init__(spark, root)
        self.site, self.min_scans = site, min_scans
        self.networks = networks.selectExpr("asn", "name AS asn_name", "droplist")

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = window("time", "10 minutes", "5 minutes").start
        scans = select_timestamped_entries(stream).filter(self.site.is_scan_target())
        return scans.select(
            unix_seconds(window_start).alias("second"), "client_ip", "asn"
        )

    def apply(self, batch: DataFrame) -> None:
        counts = batch.groupBy(*_KEY_COLUMNS).agg(count("*").alias("scan_requests"))
        with Scratch(self.spark) as scratch:
            counts, metrics = scratch.save_and_measure(
                counts, slots=collect_time_slots("second")
            )
            self.add("counts", counts)
            totals = self.current("counts", build_time_slot_filter(metrics["slots"]))
            alerts = totals.filter(col("scan_requests") >= self.min_scans)
            alerts = alerts.join(counts, _KEY_COLUMNS, "semi")
            self.add(
                "alerts",
                join_lookups(
                    alerts, Lookup(self.networks, "asn"), spread_by=_KEY_COLUMNS
                ),
            )

    def result(self) -> DataFrame:
        window_start = "timestamp_seconds(second) AS window_start"
        return self.current("alerts").selectExpr(window_start, "* EXCEPT (second)")
