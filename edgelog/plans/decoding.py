"""Plans that inspect raw logs without loading them into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from edgelog.ingest import decode, deliveries, field_checks, screening
from edgelog.plans.settings import resolve_output_folder
from edgelog.sources.objects import scan_lines
from edgelog.sources.tables import read_table


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack each pending log object into numbered lines, or flag it as unreadable."""
    return scan_lines(read_table(spark, folder, "log_objects"))


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pending objects that would be accepted or rejected, and their entries."""
    return screening.count_outcomes(
        decode.decode_objects(read_table(spark, folder, "log_objects"))
    )


def rejected_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending object that would be rejected, with its first error and its location."""
    return screening.find_rejected_objects(
        decode.decode_objects(read_table(spark, folder, "log_objects"))
    )


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending objects that duplicate an earlier delivery and would be double-counted."""
    return deliveries.find_duplicate_deliveries(
        read_table(spark, folder, "log_objects")
    )


def delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery lag of each hour's entries to show when its metrics became reliable."""
    return deliveries.compute_delivery_lag(read_table(spark, folder, "log_entries"))


def repair_trailing_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Remove any trailing comma before the closing brace of each raw line."""
    return decode.repair_trailing_commas(read_table(spark, folder, "log_lines"))


def parse_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw line into a typed entry, or report its parse error."""
    return decode.parse_lines(read_table(spark, folder, "log_lines"))


def coerce_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each line's numeric fields and report which were rejected."""
    return field_checks.coerce_numbers(read_table(spark, folder, "log_lines"))


def coerce_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Coerce each line's protocol flags and report any validation error."""
    return field_checks.coerce_flags(read_table(spark, folder, "log_lines"))


def normalize_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each line's duration to microseconds and seconds."""
    return field_checks.normalize_duration(read_table(spark, folder, "log_lines"))


def normalize_start_time(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each line's start time to UTC and report its source format."""
    return field_checks.normalize_start_time(read_table(spark, folder, "log_lines"))


def split_client_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's client IP in canonical form, split by address family."""
    return field_checks.split_client_ip(read_table(spark, folder, "log_lines"))


def log_format_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON keys and types seen each day to detect schema drift early."""
    return field_checks.detect_schema_drift(read_table(spark, folder, "log_lines"))


def accept_whole_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Accept files with no invalid lines, quarantine the rest, and return each file's status."""
    lines = read_table(spark, folder, "log_lines")
    return screening.validate_line_files(lines, resolve_output_folder(spark, output))
