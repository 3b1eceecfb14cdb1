"""Reference implementation of the decoding rules, using stdlib parsers to verify Spark results."""

import gzip
import ipaddress
import json
import re
import zlib
from datetime import datetime, timedelta, timezone
from email.utils import parsedate_to_datetime

from tests.support import ENTRY, RAW_ENTRY, read_rows

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
JSON_KEY_TO_COLUMN = dict(zip(RAW_ENTRY, ENTRY))


def try_convert(converter, *args):
    """Return the converted value, or None if the converter raises ValueError."""
    try:
        return converter(*args)
    except ValueError:
        return None


def require(condition) -> None:
    if not condition:
        raise ValueError


def _reject_duplicate_keys(pairs: list) -> dict:
    require(len(dict(pairs)) == len(pairs))
    return dict(pairs)


_DECODER = json.JSONDecoder(
    object_pairs_hook=_reject_duplicate_keys, parse_constant=lambda name: require(False)
)


def repair(line: str) -> str:
    whitespace = " \t\n\v\f\r"
    stripped = line.rstrip(whitespace)
    prefix = stripped[:-1].rstrip(whitespace)
    return (
        prefix[:-1] + "}" if stripped.endswith("}") and prefix.endswith(",") else line
    )


def json_objects(text: str) -> list[dict]:
    objects = []
    while text := text.lstrip(" \t\r\n"):
        value, end = _DECODER.raw_decode(text)
        require(isinstance(value, dict))
        objects.append(value)
        text = text[end:]
    return objects


def json_object(text: str) -> dict:
    (parsed,) = json_objects(text)
    return parsed


def string(value) -> str:
    require(isinstance(value, str))
    return value


def number(value, max_value: int = 2**63 - 1) -> int:
    require(type(value) is int or re.fullmatch(r"\+?[0-9]+", string(value)))
    require(0 <= int(value) <= max_value)
    return int(value)


def flag(value) -> bool:
    return value if isinstance(value, bool) else number(value, 1) == 1


def address(value) -> str:
    require("%" not in string(value))
    parsed = ipaddress.ip_address(value)
    mapped = getattr(parsed, "ipv4_mapped", None)
    return str(parsed) if mapped is None else f"::ffff:{mapped}"


def start_time(value) -> tuple[str, datetime | None]:
    """Parse a request start time into its format name and UTC timestamp."""
    if type(value) is int or re.fullmatch(r"[+-]?[0-9]+", string(value)):
        time_format = "epoch_number" if type(value) is int else "epoch_string"
        seconds = int(value)
        require(seconds <= 8210266876799)
        return time_format, (
            EPOCH + timedelta(seconds=seconds) if seconds < 253402300800 else None
        )
    # datetime supports neither leap seconds nor years past 9999, so validate substitute values.
    text = re.sub(r"(:\d\d):60", r"\1:59", value)
    if extended_year := re.search(r" (\d{5,}) ", text):
        require(int(extended_year[1]) <= 262142)
        text = text.replace(extended_year[1], str(2000 + int(extended_year[1]) % 400))
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text.upper()
    ):
        time_format = "rfc3339"
        timestamp = datetime.fromisoformat(text.upper())
    else:
        time_format = "rfc2822"
        timestamp = parsedate_to_datetime(text)
        require("," not in text or text[:3].title() == timestamp.strftime("%a"))
    require(timestamp.tzinfo)
    return time_format, (
        timestamp.replace(microsecond=0).astimezone(timezone.utc)
        if text == value
        else None
    )


CONVERTERS = dict.fromkeys(RAW_ENTRY, string) | {
    "clientIP": address,
    "ispID": lambda value: number(value, 2**32 - 1),
    "countryCode": lambda value: None if value is None else string(value),
    **dict.fromkeys(
        ("requests", "respStatus", "respTotalBytes", "timeElapsed"), number
    ),
    **dict.fromkeys(("isIPv6", "isH2"), flag),
    "reqStartTime": lambda value: start_time(value)[1],
}


def entry(fields: dict | None) -> tuple[dict, str | None]:
    """Decode JSON fields into the 14 entry columns and an error code (None if valid)."""
    if fields is None:
        return dict.fromkeys(ENTRY), "json"
    values = {}
    for key, converter in CONVERTERS.items():
        try:
            values[JSON_KEY_TO_COLUMN[key]] = converter(fields.get(key))
        except ValueError:
            return dict.fromkeys(ENTRY), key
    return values, None


def read_distinct_lines(data_dir: str) -> list[dict]:
    """Return sorted, deduplicated non-blank lines, each with its ``key`` and JSON ``fields``."""
    rows_by_key = {
        (row["object_name"], row["line_no"]): row
        for row in read_rows(data_dir, "log_lines")
    }
    return [
        row
        | {
            "key": {"object_name": name, "line_no": line_no},
            "fields": try_convert(json_object, repair(row["line"])),
        }
        for (name, line_no), row in sorted(rows_by_key.items())
        if row["line"].strip(" \t\r")
    ]


def decode_lines_by_file(data_dir: str) -> dict[str, list[tuple[dict, str | None]]]:
    """Return decoded lines grouped by source file."""
    lines_by_file = {row["object_name"]: [] for row in read_rows(data_dir, "log_lines")}
    for line in read_distinct_lines(data_dir):
        lines_by_file[line["object_name"]].append(entry(line["fields"]))
    return lines_by_file


def try_decompress(content: bytes) -> str | None:
    try:
        return gzip.decompress(content).decode() if content else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def object_entries(content: bytes) -> list[dict] | None:
    """Return the decoded entries of a log object, or None if it is malformed."""
    text = try_decompress(content)
    if text is None:
        return None
    objects = try_convert(json_objects, "\n".join(map(repair, text.split("\n"))))
    decoded = [entry(None)] if objects is None else list(map(entry, objects))
    return (
        None
        if any(error for _, error in decoded)
        else [values for values, _ in decoded]
    )


def read_landed_entries(data_dir: str) -> list[dict]:
    """Return the entries of all well-formed log objects."""
    return [
        {"object_name": row["object_name"], "entry_no": entry_no} | values
        for row in read_rows(data_dir, "log_objects")
        for entry_no, values in enumerate(object_entries(row["content"]) or [])
    ]


def parse_registry_response(response: dict) -> tuple[str | None, str | None]:
    """Return ``(asn_name, None)`` on success or ``(None, reason)`` on failure."""
    if response["http_status"] not in range(200, 300):
        return None, "http_error"
    body = try_convert(json_object, response["body"] or "") or {}
    data = body.get("data")
    is_valid = isinstance(data, list) and all(
        isinstance(item, dict)
        and all(isinstance(value, str) for value in item.values())
        for item in data
    )
    if "meta" not in body or not is_valid:
        return None, "bad_body"
    names = [
        item[str(response["asn"])] for item in data if str(response["asn"]) in item
    ]
    return (names[0], None) if names else (None, "no_match")


def read_registry_names(data_dir: str) -> dict[int, str]:
    responses = {
        row["asn"]: parse_registry_response(row)
        for row in read_rows(data_dir, "registry_responses")
    }
    return {asn: name for asn, (name, _) in responses.items() if name is not None}


def _parse_droplist(download: dict) -> dict[int, str]:
    require(download["http_status"] in range(200, 300))
    names_by_asn = {}
    for record in json_objects(string(download["body"])):
        asn = record.get("asn")
        name = record.get("asname")
        if type(asn) is int and 0 <= asn < 2**32 and isinstance(name, str):
            names_by_asn[asn] = name
        else:
            string(record.get("copyright"))
    return names_by_asn


def read_droplists(data_dir: str) -> dict[datetime, dict[int, str] | None]:
    """Return parsed droplists keyed and ordered by fetch time, with None for invalid downloads."""
    downloads = sorted(
        read_rows(data_dir, "droplist_downloads"), key=lambda row: row["fetched_at"]
    )
    return {row["fetched_at"]: try_convert(_parse_droplist, row) for row in downloads}


def enrich_networks(data_dir: str, networks: list[dict]) -> list[dict]:
    registry_names = read_registry_names(data_dir)
    droplist = [None, *read_droplists(data_dir).values()][-1] or {}

    def resolve_name(row: dict) -> dict:
        if row["name"] is not None:
            return row | {"source": "kept"}
        if row["asn"] in registry_names:
            return row | {"name": registry_names[row["asn"]], "source": "registry"}
        if row["asn"] in droplist:
            return row | {
                "name": droplist[row["asn"]],
                "droplist": "spamhaus",
                "source": "droplist",
            }
        return row | {"source": "unresolved"}

    return [resolve_name(row) for row in networks]


def expected_networks(
    existing_rows: list[dict], entries: list[dict], data_dir: str
) -> dict[int, dict]:
    """Return the expected network rows by ``asn`` after loading the entries and enriching them."""
    new_rows = [{"asn": row["asn"], "name": None, "droplist": None} for row in entries]
    networks = {row["asn"]: row for row in new_rows + existing_rows}
    return {
        row["asn"]: row for row in enrich_networks(data_dir, list(networks.values()))
    }
