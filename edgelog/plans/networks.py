"""Plans that process saved registry responses and drop-list downloads."""

from pyspark.sql import DataFrame, SparkSession

from edgelog.networks import droplist, exposure, naming
from edgelog.networks.registry import extract_registry_names
from edgelog.plans.settings import resolve_output_folder, star
from edgelog.sources.tables import read_table
from edgelog.warehouse.tables import Warehouse


def _read_networks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "autonomous_systems")


def _read_registry_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_responses")


def _read_droplist_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "droplist_downloads")


def load_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Extract network names from the registry responses."""
    return extract_registry_names(_read_registry_responses(spark, folder))


def load_droplist(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate and save every download, and return the networks listed in the valid ones."""
    records = droplist.import_downloads(
        _read_droplist_downloads(spark, folder), resolve_output_folder(spark, output)
    )
    return droplist.get_listed_networks(records)


def droplist_download_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each download's validation error (if any), size and copyright notices."""
    return droplist.build_download_report(
        droplist.parse_downloads(_read_droplist_downloads(spark, folder))
    )


def droplist_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the periods during which each network was on the drop list."""
    return droplist.compute_listing_periods(
        droplist.parse_downloads(_read_droplist_downloads(spark, folder))
    )


def droplisted_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily traffic from networks while they were on the drop list."""
    records = droplist.parse_downloads(_read_droplist_downloads(spark, folder))
    return exposure.aggregate_droplisted_traffic(star(spark, folder), records)


def droplist_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored networks whose flag no longer matches the drop list."""
    records = droplist.parse_downloads(_read_droplist_downloads(spark, folder))
    requests = read_table(spark, folder, "requests")
    return exposure.audit_droplist_flags(
        _read_networks(spark, folder), records, requests
    )


def unnamed_asns(spark: SparkSession, folder: str) -> DataFrame:
    """Find unnamed networks that need a registry lookup."""
    return naming.find_unnamed_networks(_read_networks(spark, folder))


def apply_registry_names(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the network table with only the registry names applied."""
    return naming.apply_registry_names(
        _read_networks(spark, folder), load_registry(spark, folder)
    )


def unresolved_asns(spark: SparkSession, folder: str) -> DataFrame:
    """Return unnamed networks the registry cannot resolve, with the reason and their traffic."""
    requests = read_table(spark, folder, "requests")
    return naming.find_unresolved_networks(
        _read_networks(spark, folder), _read_registry_responses(spark, folder), requests
    )


def apply_droplist(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the network table with registry names, using the latest drop list as a fallback."""
    latest_records = droplist.parse_downloads(
        droplist.get_latest_download(_read_droplist_downloads(spark, folder))
    )
    networks = apply_registry_names(spark, folder)
    return naming.apply_droplist(networks, droplist.get_listed_networks(latest_records))


def enrich_networks(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resolve network names in a copy of the warehouse and return its network table."""
    warehouse = Warehouse.create(
        spark, resolve_output_folder(spark, output), copy_of=folder
    )
    looked_up = naming.resolve_network_names(
        warehouse, *naming.open_saved_feeds(spark, folder)
    ).looked_up
    networks = warehouse.read("autonomous_systems")
    return (
        networks
        if looked_up
        else networks.selectExpr("* EXCEPT (source)", "'kept' AS source")
    )
