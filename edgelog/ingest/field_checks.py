"""Field-level diagnostics on raw log lines, for investigating rejected entries.

Each check covers all lines that parse strictly as a single JSON object once the trailing comma is
removed, whether or not they are valid entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from edgelog.functions.addresses import split_by_ip_version
from edgelog.functions.clock import utc_date
from edgelog.functions.json_values import TYPES_BY_KEY, is_missing, with_json
from edgelog.functions.steps import with_derived_columns
from edgelog.ingest.decode import LINE_KEY, deduplicate_lines, strip_trailing_comma
from edgelog.ingest.entry import (
    COLUMN_BY_KEY,
    FLAG_FIELD_EXPRS,
    NUMERIC_FIELD_EXPRS,
    with_client_address,
    with_request_time,
)

_DURATION_SECONDS = "response_duration_us / 1e6"


def _parse_json_objects(lines: DataFrame, keys: list[str]) -> DataFrame:
    cleaned = deduplicate_lines(lines).withColumn("text", strip_trailing_comma())
    return with_json(cleaned, "text", keys).filter("json IS NOT NULL")


def _select_typed_fields(
    lines: DataFrame, field_exprs: dict[str, str], **more: str
) -> DataFrame:
    columns = {COLUMN_BY_KEY[key]: expr for key, expr in field_exprs.items()}
    typed = with_derived_columns(
        _parse_json_objects(lines, list(field_exprs)), **columns, **more
    )
    return typed.select(*LINE_KEY, *columns, *more)


def coerce_numbers(lines: DataFrame) -> DataFrame:
    """Parse the five numeric fields, adding the duration in seconds and the rejected keys."""
    rejected_keys = ", ".join(
        f"IF({COLUMN_BY_KEY[key]} IS NULL, '{key}', NULL)"
        for key in NUMERIC_FIELD_EXPRS
    )
    return _select_typed_fields(
        lines,
        NUMERIC_FIELD_EXPRS,
        duration_seconds=_DURATION_SECONDS,
        rejected=f"concat_ws(',', {rejected_keys})",
    )


def normalize_duration(lines: DataFrame) -> DataFrame:
    """Return the response duration in both microseconds and seconds."""
    field_exprs = {"timeElapsed": NUMERIC_FIELD_EXPRS["timeElapsed"]}
    return _select_typed_fields(lines, field_exprs, duration_seconds=_DURATION_SECONDS)


def coerce_flags(lines: DataFrame) -> DataFrame:
    """Parse the two protocol flags and report whether each is ``missing`` or ``invalid``."""
    error_exprs = {
        f"{COLUMN_BY_KEY[key]}_error": f"""
            CASE WHEN {is_missing(key)} THEN 'missing'
                 WHEN {COLUMN_BY_KEY[key]} IS NULL THEN 'invalid' END"""
        for key in FLAG_FIELD_EXPRS
    }
    return _select_typed_fields(lines, FLAG_FIELD_EXPRS, **error_exprs)


def normalize_start_time(lines: DataFrame) -> DataFrame:
    """Return the start time as a UTC timestamp, with its source format in ``form``."""
    timestamps = with_request_time(_parse_json_objects(lines, ["reqStartTime"]))
    format_expr = "coalesce(time_form, 'rejected') AS form"
    return timestamps.selectExpr(*LINE_KEY, format_expr, "request_start_time")


def split_client_ip(lines: DataFrame) -> DataFrame:
    """Return the canonical client IP address in ``ipv4`` or ``ipv6``, with a ``valid`` flag."""
    addresses = with_client_address(_parse_json_objects(lines, ["clientIP"]))
    return addresses.selectExpr(
        *LINE_KEY, *split_by_ip_version("address"), "address IS NOT NULL AS valid"
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Count lines and files by delivery date, top-level key and JSON type."""
    return (
        _parse_json_objects(lines, keys=[])
        .withColumn("date", utc_date("delivered_at"))
        .selectExpr(
            "date", "object_name", f"explode({TYPES_BY_KEY}) AS (json_key, json_type)"
        )
        .groupBy("date", "json_key", "json_type")
        .agg(count("*").alias("lines"), count_distinct("object_name").alias("files"))
        .withColumn("known", col("json_key").isin(list(COLUMN_BY_KEY)))
    )
