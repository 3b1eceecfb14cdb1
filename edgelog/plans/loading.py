"""Plans that load and maintain a warehouse, or preview individual load steps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgelog.ingest.load import load_entries, load_lines
from edgelog.ingest.run import ingest, refresh
from edgelog.plans.settings import (
    AS_OF,
    RETENTION_CUTOFF,
    SITE,
    resolve_output_folder,
    star,
)
from edgelog.reports.summary import build_overview
from edgelog.schema import FACT_COLUMNS
from edgelog.sources.tables import read_table, get_table_path
from edgelog.warehouse import archive, audit, dimensions, facts, migration, retention
from edgelog.warehouse.daily_totals import DailyTotals
from edgelog.warehouse.tables import Warehouse


def ingest_landing_area(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load pending objects into a copy of the warehouse and return the newly loaded entries."""
    warehouse_path = resolve_output_folder(spark, output)
    Warehouse.create(spark, warehouse_path, copy_of=folder)
    ingest(spark, get_table_path(folder, "log_objects"), warehouse_path, feeds=folder)
    return facts.read_stored_entries(Warehouse(spark, warehouse_path))


def refresh_and_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load pending objects into a copy of the warehouse and return its weekly summary."""
    output = resolve_output_folder(spark, output)
    warehouse_path = f"{output}/warehouse"
    landing_path = get_table_path(folder, "log_objects")
    Warehouse.create(spark, warehouse_path, copy_of=folder)
    _, summary = refresh(
        spark, landing_path, warehouse_path, folder, SITE, AS_OF, f"{output}/summary"
    )
    return build_overview(summary)


def export_log_archive(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export requests as log objects and return the entries decoded from the export."""
    return archive.export_archive(
        star(spark, folder), resolve_output_folder(spark, output)
    ).entries


def bootstrap_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load a new warehouse from line files and return the fact count per dimension row."""
    warehouse = Warehouse.create(spark, resolve_output_folder(spark, output))
    load_lines(warehouse, read_table(spark, folder, "log_lines"))
    return audit.count_dimension_usage(warehouse.read).select(
        "table_name", "natural_key", "facts"
    )


def append_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Append the decoded entries to a copy of the warehouse and return each table's growth."""
    warehouse_path = resolve_output_folder(spark, output)
    before = Warehouse.create(spark, warehouse_path, copy_of=folder)
    after = Warehouse(spark, warehouse_path)
    load_entries(after, read_table(spark, folder, "log_entries"))
    return audit.compute_table_growth(before, after)


def migrate_legacy_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Migrate legacy requests into a new warehouse and return the stored facts."""
    warehouse = Warehouse.create(spark, resolve_output_folder(spark, output))
    migration.migrate(warehouse, read_table(spark, folder, "legacy_requests"))
    return warehouse.read("requests").select(*FACT_COLUMNS)


def expire_and_compact(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Apply the retention policy to a warehouse copy and return the remaining dimension rows."""
    warehouse = Warehouse.create(
        spark, resolve_output_folder(spark, output), copy_of=folder
    )
    retention.expire_and_compact(warehouse, RETENTION_CUTOFF)
    usage = audit.count_dimension_usage(warehouse.read, with_networks=False)
    return usage.select("table_name", "id", "facts")


def merge_daily_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the daily totals per path, merge in the decoded entries, and return the changes."""
    totals = DailyTotals(spark, resolve_output_folder(spark, output))
    totals.rebuild(star(spark, folder))
    base_version = totals.version
    totals.merge(read_table(spark, folder, "log_entries"))
    return totals.changes_since(base_version)


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity and count unreferenced rows for each dimension."""
    return audit.check_referential_integrity(partial(read_table, spark, folder))


def _extend_dimension(
    spark: SparkSession, folder: str, dimension: dimensions.Dimension
) -> DataFrame:
    entries = read_table(spark, folder, "log_entries")
    return dimension.extend(read_table(spark, folder, dimension.table), entries)


def dim_client_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the client IP dimension extended with new values from the decoded entries."""
    return _extend_dimension(spark, folder, dimensions.CLIENT_IPS)


def dim_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path dimension extended with new values from the decoded entries."""
    return _extend_dimension(spark, folder, dimensions.PATHS)


def dim_referers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the referer dimension extended with new values from the decoded entries."""
    return _extend_dimension(spark, folder, dimensions.REFERERS)


def dim_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user agent dimension extended with new values from the decoded entries."""
    return _extend_dimension(spark, folder, dimensions.USER_AGENTS)


def dim_text_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the three extended text dimensions."""
    dimension_tables = {
        d: read_table(spark, folder, d.table) for d in dimensions.TEXT_DIMENSIONS
    }
    return dimensions.extend_dimensions(
        dimension_tables, read_table(spark, folder, "log_entries")
    )


def dim_asns(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the network dimension from the decoded entries and flag networks that need a name."""
    networks = read_table(spark, folder, "autonomous_systems")
    return dimensions.extend_networks(
        networks, read_table(spark, folder, "log_entries")
    )


def build_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build fact rows from the decoded entries using the existing surrogate keys."""
    dimension_tables = {
        d: read_table(spark, folder, d.table) for d in dimensions.DIMENSIONS
    }
    foreign_keys = [dimension.column for dimension in dimensions.DIMENSIONS]
    fact_rows = facts.build_facts(
        dimension_tables, read_table(spark, folder, "log_entries")
    )
    return fact_rows.select(
        *facts.ENTRY_KEY, *foreign_keys, "asn", "response_status", "request_start_time"
    )
