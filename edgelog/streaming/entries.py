"""Filters shared by the streaming jobs that consume decoded log entries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from edgelog.site import NOT_FOUND, Site


def select_timestamped_entries(entries: DataFrame) -> DataFrame:
    """Return entries with a non-null start time, renaming columns to ``time`` and ``status``."""
    column_mapping = {"request_start_time": "time", "response_status": "status"}
    return entries.withColumnsRenamed(column_mapping).filter("time IS NOT NULL")


def clean(entries: DataFrame, site: Site) -> DataFrame:
    """Return timestamped entries, excluding 404s, probes and spoofed user agents."""
    return select_timestamped_entries(entries).filter(
        (col("status") != NOT_FOUND) & site.is_genuine()
    )
