"""Resolve network names from the registry, falling back to the drop list.

A network that has a name, even an empty one, is never looked up again.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr

from edgelog.networks.droplist import (
    get_latest_download,
    get_listed_networks,
    log_downloads,
    parse_downloads,
)
from edgelog.networks.registry import parse_responses, extract_registry_names
from edgelog.sources.tables import read_table
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

# The value of ``droplist`` for a network whose name came from the drop list.
DROPLIST_FLAG = "spamhaus"

Feed = Callable[[], DataFrame]


def find_unnamed_networks(networks: DataFrame) -> DataFrame:
    """Return the ``asn`` of each network with a null name."""
    return networks.filter("name IS NULL").select("asn")


def apply_registry_names(networks: DataFrame, names: DataFrame) -> DataFrame:
    """Fill null network names from the registry, recording each row's outcome in ``source``."""
    return networks.join(
        names.selectExpr("asn", "name AS found"), "asn", "left"
    ).selectExpr(
        "asn",
        "coalesce(name, found) AS name",
        "droplist",
        """CASE WHEN name IS NOT NULL THEN 'kept'
                WHEN found IS NOT NULL THEN 'registry' ELSE 'unresolved' END AS source""",
    )


def apply_droplist(networks: DataFrame, listed_networks: DataFrame) -> DataFrame:
    """Fill the remaining null names from the drop list and flag those networks."""
    use_droplist = "name IS NULL AND asname IS NOT NULL"
    return networks.join(
        listed_networks.select("asn", "asname"), "asn", "left"
    ).selectExpr(
        "asn",
        "coalesce(name, asname) AS name",
        f"IF({use_droplist}, '{DROPLIST_FLAG}', droplist) AS droplist",
        f"IF({use_droplist}, 'droplist', source) AS source",
    )


@dataclass(frozen=True)
class NamingResult:
    """Counts of unnamed networks that were looked up and of those that were resolved."""

    looked_up: int = 0
    named: int = 0


def resolve_network_names(
    warehouse: Warehouse, load_responses: Feed, load_downloads: Feed
) -> NamingResult:
    """Update the warehouse's network table from the feeds, loading each feed lazily.

    If every network has a name, no feed is read and nothing is written. The drop list is read only
    if the registry leaves a network unresolved, and only its latest download is used. If that
    download is invalid, the registry names are still stored. The drop list's copyright notices are
    logged and saved in the ``droplist_notices`` property.
    """
    stored_networks = warehouse.read("autonomous_systems")
    unnamed_count = find_unnamed_networks(stored_networks).count()
    if not unnamed_count:
        return NamingResult()
    null_count_expr = expr("count_if(name IS NULL)")
    observation = Observation()
    with Scratch(warehouse.spark) as scratch, warehouse.transaction():
        networks = apply_registry_names(
            stored_networks, extract_registry_names(load_responses())
        )
        networks, metrics = scratch.save_and_measure(networks, nameless=null_count_expr)
        latest_records = (
            parse_downloads(get_latest_download(load_downloads()))
            if metrics["nameless"]
            else None
        )
        if latest_records is not None:
            networks = apply_droplist(networks, get_listed_networks(latest_records))
        networks = networks.hint("rebalance", "asn").observe(
            observation, null_count_expr.alias("nameless")
        )
        notices = warehouse.properties.get("droplist_notices", [])
        warehouse.properties["droplist_notices"], _ = run_concurrently(
            warehouse.spark,
            lambda: (
                notices if latest_records is None else log_downloads(latest_records)
            ),
            lambda: warehouse.replace("autonomous_systems", networks),
        )
    return NamingResult(unnamed_count, unnamed_count - observation.get["nameless"])


def try_resolve_network_names(
    warehouse: Warehouse, feeds_path: str
) -> NamingResult | None:
    """Resolve network names from a directory of saved feeds, returning None on failure.

    Errors are logged, not raised: the preceding load stays committed and the next run retries.
    """
    try:
        return resolve_network_names(
            warehouse, *open_saved_feeds(warehouse.spark, feeds_path)
        )
    except Exception:
        log.exception("networks could not be named")
        return None


def open_saved_feeds(spark: SparkSession, path: str) -> tuple[Feed, Feed]:
    """Return lazy loaders for registry responses and drop list downloads exported to ``path``."""
    read_feed = partial(read_table, spark, path)
    return partial(read_feed, "registry_responses"), partial(
        read_feed, "droplist_downloads"
    )


def find_unresolved_networks(
    networks: DataFrame, responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return unnamed networks the registry did not resolve, with the reason and request count."""
    traffic = requests.groupBy("asn").agg(count("*").alias("requests"))
    return (
        find_unnamed_networks(networks)
        .join(parse_responses(responses), "asn", "left")
        .filter("name IS NULL")
        .join(traffic, "asn", "left")
        .fillna({"reason": "no_response", "requests": 0})
        .select("asn", "reason", "requests")
    )
