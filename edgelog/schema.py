"""Schemas for the logs, warehouse tables and stored network feeds."""

# Autonomous system numbers are unsigned 32-bit integers.
MAX_ASN = 2**32 - 1

ENTRY_SCHEMA = """
    client_ip string, asn bigint, country_code string, requests bigint, ipv6 boolean,
    http2 boolean, url_path string, referer string, user_agent string, cache_state string,
    response_status bigint, response_bytes bigint, response_duration_us bigint,
    request_start_time timestamp
"""

SCHEMAS = {
    "log_objects": "object_name string, delivered_at timestamp, content binary",
    "log_lines": "object_name string, line_no bigint, delivered_at timestamp, line string",
    "quarantined_lines": """
        object_name string, line_no bigint, delivered_at timestamp, line string, reason string,
        first_bad_entry bigint
    """,
    "log_entries": f"object_name string, entry_no bigint, delivered_at timestamp, {ENTRY_SCHEMA}",
    "requests": """
        id bigint, client_ip bigint, asn bigint, country_code string, requests bigint,
        ipv6 boolean, http2 boolean, cache_state string, response_status bigint,
        response_bytes bigint, response_duration_us bigint, request_start_time timestamp,
        url_path bigint, referer bigint, user_agent bigint
    """,
    "legacy_requests": """
        id bigint, client_ip bigint, asn bigint, country_code string, requests bigint,
        ipv6 bigint, http2 bigint, cache_state string, response_status string,
        response_bytes bigint, response_duration string, request_start_time string,
        url_path bigint, referer bigint, user_agent bigint
    """,
    "client_ips": "id bigint, ipv4 string, ipv6 string",
    "paths": "id bigint, path string",
    "referers": "id bigint, referer string",
    "user_agents": "id bigint, user_agent string",
    "autonomous_systems": "asn bigint, name string, droplist string",
    "registry_responses": "asn bigint, http_status int, body string",
    "droplist_downloads": "fetched_at timestamp, http_status int, body string",
    "edge_counters": """
        id bigint, hour_start timestamp, asn bigint, url_path bigint, request_count bigint
    """,
}

STAR_TABLES = (
    "requests",
    "client_ips",
    "paths",
    "referers",
    "user_agents",
    "autonomous_systems",
)


def parse_column_types(schema: str) -> dict[str, str]:
    """Map column names to types for a flat DDL schema (``name type, name type``)."""
    return dict(column.split() for column in schema.split(","))


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema."""
    return list(parse_column_types(schema))


ENTRY_COLUMNS = column_names(ENTRY_SCHEMA)
FACT_COLUMNS = column_names(SCHEMAS["requests"])
