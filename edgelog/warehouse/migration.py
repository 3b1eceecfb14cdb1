"""Migrate facts from the legacy database, which stored them as strings and integers."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from edgelog.functions.timestamps import with_start_time
from edgelog.schema import FACT_COLUMNS
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.facts import append_facts, last_fact_id
from edgelog.warehouse.tables import Warehouse, rebalance_by_date

log = logging.getLogger(__name__)

# Maps each legacy column that changes type to its target column.
COLUMN_CONVERSIONS = {
    "ipv6": "ipv6",
    "http2": "http2",
    "response_status": "response_status",
    "response_duration": "response_duration_us",
    "request_start_time": "request_start_time",
}


class MigrationError(RuntimeError):
    """The migrated facts do not match the legacy facts. Nothing was committed."""


@dataclass(frozen=True)
class MigrationReport:
    """Counts of rows read, rows added, and unconvertible values per legacy column."""

    rows: int
    added: int
    unconvertible: dict[str, int]


def convert_legacy_facts(legacy_df: DataFrame) -> DataFrame:
    """Cast legacy facts to the current schema.

    Invalid values become null, and the originals are preserved in the ``unconvertible`` struct.
    """
    renamed_df = legacy_df.withColumnsRenamed(
        {column: f"old_{column}" for column in COLUMN_CONVERSIONS}
    )
    # Timestamps in newer rows use a space separator and have no offset; they are in UTC.
    rfc3339_expr = (
        r"regexp_replace(old_request_start_time, r'\A(.{10} \d\d:\d\d:\d\d)\z', '$1Z')"
    )
    typed_df = with_start_time(renamed_df, rfc3339_expr).withColumns(
        {
            "ipv6": expr("CASE old_ipv6 WHEN 0 THEN false WHEN 1 THEN true END"),
            "http2": expr("CASE old_http2 WHEN 0 THEN false WHEN 1 THEN true END"),
            "response_status": expr(r"""
                CASE WHEN old_response_status RLIKE r'\A\d+\z'
                     THEN try_cast(old_response_status AS bigint) END"""),
            # Cast to decimal for exact half-up rounding; a double would lose precision first.
            "response_duration_us": expr(r"""
                CASE WHEN old_response_duration RLIKE r'\A(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,4})?\z'
                     THEN try_cast(try_cast(old_response_duration AS decimal(25, 6)) * 1000000
                                   AS bigint) END"""),
            "request_start_time": expr(
                "IF(time_form = 'rfc3339', request_start_time, NULL)"
            ),
        }
    )
    unconvertible_fields = ", ".join(
        f"'{source}', IF({target} IS NULL, string(old_{source}), NULL)"
        for source, target in COLUMN_CONVERSIONS.items()
    )
    return typed_df.selectExpr(
        *FACT_COLUMNS, f"named_struct({unconvertible_fields}) AS unconvertible"
    )


def migrate(warehouse: Warehouse, legacy_df: DataFrame) -> MigrationReport:
    """Idempotently append legacy facts missing from the warehouse, preserving their ids.

    Values that fail conversion are written to ``unconvertible_values``. The transaction commits
    only if every legacy row is found in the warehouse, which also detects id collisions with
    existing requests.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.transaction():
        facts_df, metrics = scratch.save_and_measure(
            convert_legacy_facts(legacy_df),
            rows=count("*"),
            first_id=F.min("id"),
            last_id=F.max("id"),
            **{
                column: count(f"unconvertible.{column}")
                for column in COLUMN_CONVERSIONS
            },
        )

        def read_stored_facts() -> DataFrame:
            in_range = col("id").between(metrics["first_id"], metrics["last_id"])
            return warehouse.read("requests").filter(in_range)

        missing_df = facts_df.join(read_stored_facts(), "id", "anti")
        added_count = append_facts(
            warehouse, rebalance_by_date(missing_df), last_fact_id(warehouse)
        )
        unconvertible_counts = {
            column: metrics[column] for column in COLUMN_CONVERSIONS if metrics[column]
        }
        if unconvertible_counts:
            log.warning("values that could not be converted: %s", unconvertible_counts)
            values_df = missing_df.select("id", "unconvertible.*").unpivot(
                "id", None, "field", "value"
            )
            warehouse.append(
                "unconvertible_values", values_df.filter("value IS NOT NULL")
            )

        matched_count = (
            _hash_rows(read_stored_facts())
            .join(_hash_rows(facts_df), ["id", "digest"], "semi")
            .count()
        )
        if matched_count != metrics["rows"]:
            raise MigrationError(
                f"{metrics['rows']} old rows, but {matched_count} in the warehouse"
            )
    return MigrationReport(metrics["rows"], added_count, unconvertible_counts)


def _hash_rows(facts_df: DataFrame) -> DataFrame:
    return facts_df.select("id", xxhash64(*FACT_COLUMNS).alias("digest"))
