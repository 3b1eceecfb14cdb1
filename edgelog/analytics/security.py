"""Detect vulnerability scanners and abusive clients, across all statuses and user agents."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, count_distinct, expr, size

from edgelog.functions.addresses import with_subnet
from edgelog.operators.graphs import connected_components
from edgelog.operators.itemsets import find_frequent_itemsets
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.sequences import compute_rolling_counts
from edgelog.operators.similarity import find_similar_owners, find_similar_sets
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star


def get_scan_targets(star: Star) -> DataFrame:
    """Return distinct pairs of scanning client (``owner``) and requested scan path (``item``)."""
    facts = star.facts.filter("client_ip IS NOT NULL")
    scan_requests = star.join(facts, Lookup(star.scan_targets, "path_id", "inner"))
    return scan_requests.selectExpr("client_ip AS owner", "url_path AS item").distinct()


def find_scanner_subnets(star: Star) -> DataFrame:
    """Find subnets with scanners and count the non-scanner requests a block would also affect."""
    targets = star.scan_targets.selectExpr("path_id", "path_id AS target")
    facts = star.join(star.facts, Lookup(targets, "path_id"))
    counts = facts.groupBy("client_ip", "target").count()
    subnets = Lookup(
        with_subnet(star.addresses, "address").drop("address"), "client_ip", "inner"
    )
    counts_with_subnet = materialize(
        join_lookups(counts, subnets, spread_by=["target"])
    )
    subnet_stats = (
        counts_with_subnet.groupBy("subnet", "client_ip")
        .agg(
            F.sum("count").alias("requests"),
            expr("sum(IF(target IS NULL, 0, count)) AS scans"),
        )
        .groupBy("subnet")
        .agg(
            F.sum("scans").alias("scan_requests"),
            expr("count_if(scans > 0) AS scanning_clients"),
            expr("sum(IF(scans = 0, requests, 0)) AS other_requests"),
        )
    )
    scans = counts_with_subnet.filter("target IS NOT NULL")
    path_counts = scans.groupBy("subnet").agg(
        count_distinct("target").alias("scan_paths")
    )
    return subnet_stats.join(path_counts, "subnet").select(
        "subnet", "scan_requests", "scanning_clients", "scan_paths", "other_requests"
    )


def detect_request_bursts(star: Star, limit: int = 10, seconds: int = 60) -> DataFrame:
    """Find clients over ``limit`` requests in a sliding window of ``seconds``, with peak load."""
    return (
        compute_rolling_counts(star.timed_visits, "client_ip", seconds)
        .groupBy("client_ip")
        .agg(
            F.sum("count").alias("requests"),
            expr(f"sum(IF(load > {limit}, count, 0)) AS over_limit"),
            F.max("load").alias("peak_load"),
            expr("min_by(time, struct(-load, time)) AS peak_at"),
        )
        .filter("over_limit > 0")
    )


def find_frequent_scan_sets(
    star: Star,
    min_support: Fraction = Fraction(5, 100),
    min_scanners: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of scan targets, for use as signatures in firewall rules."""
    return find_frequent_itemsets(
        get_scan_targets(star), min_support, min_scanners, max_size
    ).select(
        array_join("itemset", "\n").alias("path_set"),
        size("itemset").alias("size"),
        col("owners").alias("scanners"),
        "support",
    )


def find_scanner_campaigns(star: Star, max_scanners: int = 20) -> DataFrame:
    """Group scanners into campaigns: connected components linked by shared rare targets.

    Linking each scanner to the target's minimum ``client_ip`` yields the same components as
    linking every pair.
    """
    scans = materialize(get_scan_targets(star))
    targets = scans.groupBy("item").agg(
        count("*").alias("scanners"), F.min("owner").alias("dst")
    )
    rare_targets = Lookup(
        targets.filter(col("scanners") <= max_scanners), "item", "inner"
    )
    edges = join_lookups(scans, rare_targets, spread_by=["owner"]).selectExpr(
        "owner AS src", "dst"
    )
    campaigns = connected_components(
        scans.selectExpr("owner AS node").distinct(), edges
    )
    return campaigns.toDF("client_ip", "campaign", "campaign_size")


def find_similar_scanners(
    star: Star, threshold: Fraction = Fraction(4, 5), min_targets: int = 5
) -> DataFrame:
    """Find all pairs of clients with similar target sets, which suggests the same scanning tool."""
    pairs = find_similar_owners(get_scan_targets(star), threshold, min_targets)
    return pairs.toDF("client_a", "client_b", "similarity")


def group_similar_scanners(
    star: Star, threshold: Fraction = Fraction(4, 5), min_targets: int = 5
) -> DataFrame:
    """Return a compact form of ``find_similar_scanners`` that grows linearly with botnet size.

    Clients with identical target sets form a group, identified by its minimum ``client_ip``. A
    ``member`` row maps each ``client_ip`` to its ``group``. A ``similar`` row links one group's
    representative client to another group with a similar target set, once per pair.
    """
    owners, similar_sets = find_similar_sets(
        get_scan_targets(star), threshold, min_targets
    )
    members = owners.selectExpr("'member'", "owner", "set_id", "1D")
    pair_exprs = ("greatest(set_a, set_b)", "least(set_a, set_b)")
    pairs = similar_sets.selectExpr("'similar'", *pair_exprs, "similarity")
    return members.union(pairs).toDF("link", "client_ip", "group", "similarity")
