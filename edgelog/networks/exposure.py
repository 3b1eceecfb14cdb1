"""Report traffic served to drop-listed networks and audit stored drop-list flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, count_distinct, struct

from edgelog.functions.http import total
from edgelog.networks.droplist import (
    get_latest_download,
    get_listed_networks,
    compute_listing_periods,
    filter_valid_downloads,
)
from edgelog.operators.joins import Lookup
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star


def aggregate_droplisted_traffic(star: Star, records: DataFrame) -> DataFrame:
    """Aggregate each network's daily traffic while listed, which blocking would have prevented.

    Each network has few listing periods, so they are collected into one array, reducing the
    as-of join to a lookup on ``asn``.
    """
    period = struct("listed_from", "listed_until")
    periods = (
        compute_listing_periods(records)
        .groupBy("asn")
        .agg(collect_list(period).alias("periods"))
    )
    scan_paths = star.scan_targets.selectExpr("path_id", "true AS is_scan")
    facts = star.join(
        star.facts,
        Lookup(materialize(periods), "asn", "inner"),
        Lookup(scan_paths, "path_id"),
    )
    was_listed = """
        exists(periods, p -> time >= p.listed_from AND (time < p.listed_until) IS NOT FALSE)"""
    return (
        facts.filter(was_listed)
        .groupBy("date", "asn")
        .agg(
            count("*").alias("requests"),
            count_distinct("client_ip").alias("clients"),
            count("is_scan").alias("scan_requests"),
            total("response_bytes").alias("response_bytes"),
        )
    )


def audit_droplist_flags(
    networks: DataFrame, records: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return stored networks whose flag disagrees with the latest valid download, if one exists."""
    latest_records = materialize(get_latest_download(filter_valid_downloads(records)))
    listed_networks = get_listed_networks(latest_records).selectExpr(
        "asn", "asname AS listed_name"
    )
    traffic = requests.groupBy("asn").agg(
        count("*").alias("requests"), F.max("request_start_time").alias("last_seen")
    )
    return (
        networks.filter(latest_records.exists())
        .join(listed_networks, "asn", "left")
        .filter("(listed_name IS NULL) != (droplist IS NULL)")
        .join(traffic, "asn", "left")
        .selectExpr(
            "asn",
            "IF(droplist IS NULL, 'not_flagged', 'no_longer_listed') AS finding",
            "name",
            "listed_name",
            "coalesce(requests, 0) AS requests",
            "last_seen",
        )
    )
