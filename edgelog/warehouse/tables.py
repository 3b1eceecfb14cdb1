"""Warehouse storage: the six star schema tables and the load audit tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from edgelog.functions.clock import utc_date
from edgelog.schema import SCHEMAS, STAR_TABLES
from edgelog.site import Site
from edgelog.sources.tables import read_table
from edgelog.storage.files import Folder
from edgelog.storage.tableset import Table, TableSet
from edgelog.warehouse.star import Star

_OBJECT_SCHEMA = "object_name string, delivered_at timestamp, run_no int, load_no int, entries bigint"

WAREHOUSE_TABLES = {
    # Each fact records its source object and entry number for lineage.
    "requests": Table(
        f"{SCHEMAS['requests']}, object_name string, entry_no bigint, date date", "date"
    ),
    "client_ips": Table(SCHEMAS["client_ips"]),
    "paths": Table(SCHEMAS["paths"]),
    "referers": Table(SCHEMAS["referers"]),
    "user_agents": Table(SCHEMAS["user_agents"]),
    # The source column records the outcome of the latest name enrichment run for each network.
    "autonomous_systems": Table(f"{SCHEMAS['autonomous_systems']}, source string"),
    "loaded_objects": Table(_OBJECT_SCHEMA),
    "rejected_objects": Table(
        f"{_OBJECT_SCHEMA}, bad_entries bigint, first_bad_entry bigint, reason string"
    ),
    "redelivered_objects": Table(
        "object_name string, delivered_at timestamp, run_no int"
    ),
    "quarantined_lines": Table(f"{SCHEMAS['quarantined_lines']}, load_no int"),
    "failed_removals": Table("object_name string, error string, failed_at timestamp"),
    "unconvertible_values": Table("id bigint, field string, value string"),
}


class Warehouse(TableSet):
    """The warehouse stored under ``root``. Tables that were never written to read as empty."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, WAREHOUSE_TABLES)

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, copy_of: str | None = None
    ) -> "Warehouse":
        """Open the warehouse, initializing it if it does not exist.

        Pass a directory of exported tables as ``copy_of`` to initialize it as a shallow clone.
        Exported files are never copied or modified; they are read in place until their table is
        rewritten.
        """
        warehouse = cls(spark, root)
        if warehouse.version == 0:
            with warehouse.transaction():
                if copy_of is not None:
                    export_dir = Folder(spark, copy_of).path
                    warehouse.properties["inherited"] = dict.fromkeys(
                        STAR_TABLES, export_dir
                    )
        return warehouse

    @property
    def inherited(self) -> dict[str, str]:
        """The export directory of each table that still inherits rows from an export."""
        return self.properties.get("inherited", {})

    def star(self, site: Site) -> Star:
        """Return the star schema for reporting."""
        return Star(self.read, site)

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        """Read a table. Inherited rows belong to no partition, so only full reads include them."""
        local_df = super().read(name, partitions)
        if name not in self.inherited or partitions is not None:
            return local_df
        inherited_df = read_table(self.spark, self.inherited[name], name)
        if name == "requests":
            inherited_df = inherited_df.withColumn(
                "date", utc_date("request_start_time")
            )
        return local_df.unionByName(inherited_df, allowMissingColumns=True)

    def replace(
        self, name: str, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite a table or the given partitions. A full overwrite also drops inherited rows."""
        with self.transaction():
            super().replace(name, df, partitions)
            if partitions is None:
                self.inherited.pop(name, None)


def rebalance_by_date(facts_df: DataFrame) -> DataFrame:
    """Add ``date``, then rebalance and sort facts to write few, evenly sized, time-ordered files.

    Rebalancing splits skewed dates across tasks and coalesces small ones.
    """
    dated_df = facts_df.withColumn("date", utc_date("request_start_time"))
    return dated_df.hint("rebalance", "date").sortWithinPartitions(
        "date", "request_start_time"
    )
