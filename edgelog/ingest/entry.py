"""Map the JSON fields of a log entry to typed columns."""

from pyspark.sql import DataFrame

from edgelog.functions.addresses import with_address
from edgelog.functions.json_values import (
    as_flag,
    as_integer,
    as_number,
    as_string,
    as_text,
    is_missing,
    with_json,
)
from edgelog.functions.steps import with_derived_columns
from edgelog.functions.timestamps import with_start_time
from edgelog.schema import ENTRY_COLUMNS, MAX_ASN

# Maps CDN log keys to column names. The order determines which validation error is reported.
COLUMN_BY_KEY = {
    "clientIP": "client_ip",
    "ispID": "asn",
    "countryCode": "country_code",
    "requests": "requests",
    "isIPv6": "ipv6",
    "isH2": "http2",
    "urlPath": "url_path",
    "httpReferer": "referer",
    "httpUA": "user_agent",
    "cacheState": "cache_state",
    "respStatus": "response_status",
    "respTotalBytes": "response_bytes",
    "timeElapsed": "response_duration_us",
    "reqStartTime": "request_start_time",
}

# SQL expressions that extract each key's value from the parsed object, or null if it is invalid.
NUMERIC_FIELD_EXPRS = {
    "ispID": as_number("ispID", MAX_ASN),
    "requests": as_number("requests"),
    "respStatus": as_number("respStatus"),
    "respTotalBytes": as_number("respTotalBytes"),
    "timeElapsed": as_number("timeElapsed"),
}
FLAG_FIELD_EXPRS = {key: as_flag(key) for key in ("isIPv6", "isH2")}
STRING_FIELD_EXPRS = {
    key: as_string(key)
    for key in ("countryCode", "urlPath", "httpReferer", "httpUA", "cacheState")
}

INVALID_JSON_ERROR = "json"


def with_client_address(df: DataFrame) -> DataFrame:
    """Add ``address`` from the parsed object."""
    return with_address(df, as_text("clientIP"))


def with_request_time(df: DataFrame) -> DataFrame:
    """Add ``request_start_time`` and ``time_form`` from the parsed object."""
    return with_start_time(df, as_text("reqStartTime"), as_integer("reqStartTime"))


def decode_entries(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the 14 typed entry columns and ``error``.

    ``error`` is ``json`` if the text is not exactly one strictly valid JSON object. Otherwise it is
    the first missing or invalid key, or null for a valid entry. On error, all 14 columns are null.
    """
    passthrough_cols = [column for column in df.columns if column != "text"]
    df = with_request_time(with_client_address(with_json(df, "text", COLUMN_BY_KEY)))
    df = df.withColumnRenamed("request_start_time", "time")

    field_exprs = {
        **NUMERIC_FIELD_EXPRS,
        **FLAG_FIELD_EXPRS,
        **STRING_FIELD_EXPRS,
        "clientIP": "address",
        "reqStartTime": "time",
    }
    error_conditions = {
        key: f"_{column} IS NULL" for key, column in COLUMN_BY_KEY.items()
    }
    error_conditions["countryCode"] += f" AND NOT {is_missing('countryCode')}"
    error_conditions["reqStartTime"] = "time_form IS NULL"
    error_cases = " ".join(
        f"WHEN {condition} THEN '{key}'" for key, condition in error_conditions.items()
    )
    decoded = with_derived_columns(
        df,
        **{f"_{column}": field_exprs[key] for key, column in COLUMN_BY_KEY.items()},
        error=f"CASE WHEN json IS NULL THEN '{INVALID_JSON_ERROR}' {error_cases} END",
        **{column: f"IF(error IS NULL, _{column}, NULL)" for column in ENTRY_COLUMNS},
    )
    return decoded.selectExpr(*passthrough_cols, *ENTRY_COLUMNS, "error")
