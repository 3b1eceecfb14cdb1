"""Data retention: delete expired facts and orphaned dimension rows."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql.functions import col, isnull

from edgelog.functions.clock import as_utc
from edgelog.storage.parallel import run_concurrently
from edgelog.warehouse.audit import count_rows
from edgelog.warehouse.dimensions import DIMENSIONS, Dimension
from edgelog.warehouse.tables import Warehouse, rebalance_by_date

log = logging.getLogger(__name__)


def expire_and_compact(warehouse: Warehouse, cutoff: datetime) -> dict[str, int]:
    """Delete requests that started before ``cutoff``, then prune orphaned dimension rows.

    Requests with a null timestamp are retained, and ids never change. Returns the number of rows
    removed per table. Replaced files remain on disk for active readers; ``unused_paths`` lists them.
    """
    table_names = ["requests", *(dimension.table for dimension in DIMENSIONS)]
    counts_before = count_rows(warehouse.read, table_names)

    def prune_dimension(dimension: Dimension) -> None:
        referenced_ids_df = facts_df.select(
            col(dimension.column).alias("id")
        ).distinct()
        retained_df = warehouse.read(dimension.table).join(
            referenced_ids_df, "id", "semi"
        )
        warehouse.replace(dimension.table, retained_df.hint("rebalance", "id"))

    with warehouse.transaction():
        _rewrite_facts(warehouse, as_utc(cutoff))
        facts_df = warehouse.read("requests")
        run_concurrently(
            warehouse.spark,
            *(partial(prune_dimension, dimension) for dimension in DIMENSIONS),
            *(
                partial(warehouse.compact, name)
                for name in warehouse.tables
                if name not in table_names
            ),
        )
    counts_after = count_rows(warehouse.read, table_names)
    removed_counts = {
        name: counts_before[name] - counts_after[name] for name in table_names
    }
    log.info("rows removed: %s", removed_counts)
    return removed_counts


def _rewrite_facts(warehouse: Warehouse, cutoff: datetime) -> None:
    """Rewrite only the date partitions that may hold expired rows or span multiple writes.

    A table with inherited rows is rewritten in full.
    """
    dates = None
    if "requests" not in warehouse.inherited:
        write_counts = warehouse.writes_per_partition("requests")
        dates = [
            date
            for date in write_counts
            if write_counts[date] > 1 or date <= str(cutoff.date())
        ]
    within_retention = (col("date") >= cutoff.date()) & (
        col("request_start_time") >= cutoff
    )
    facts_df = warehouse.read("requests", dates).filter(
        isnull("date") | within_retention
    )
    warehouse.replace("requests", rebalance_by_date(facts_df), dates)
