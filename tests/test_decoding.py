"""Test decoding of raw lines and objects against the brute-force reference decoder."""

import gzip
import json
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from edgelog.functions.addresses import with_address
from edgelog.functions.timestamps import with_start_time
from edgelog.ingest import decode, screening
from edgelog.plans import decoding
from edgelog.sources.objects import entry_end, scan_lines, decompress_objects
from edgelog.sources.tables import read_table
from edgelog.storage.scratch import Scratch
from tests import brute_force as brute
from tests.brute_force import try_convert
from tests.support import (
    ENTRY,
    assert_same_rows,
    create_df,
    line_rows,
    log_line,
    object_rows,
    read_rows,
    rows,
    collect_sorted,
    utc,
)


def json_lines(folder: str) -> list[dict]:
    return [
        line for line in brute.read_distinct_lines(folder) if line["fields"] is not None
    ]


def test_parses_line_with_trailing_comma(spark):
    lines = create_df(spark, "log_lines", line_rows("a", [f" {log_line()[:-1]}, }}"]))
    key = {"object_name": "a", "line_no": 0}
    assert rows(decode.parse_lines(lines)) == [key | ENTRY | {"error": None}]


def test_parses_known_timestamp_formats(spark):
    expected = {
        "1704164645": ("epoch_string", utc("2024-01-02 03:04:05")),
        "2024": ("epoch_string", utc("1970-01-01 00:33:44")),
        "1704164645000": ("epoch_string", None),
        "Tue, 2 Jan 2024 03:04:05 GMT": ("rfc2822", utc("2024-01-02 03:04:05")),
        "2 Jul 2024 03:04:05 EST": ("rfc2822", utc("2024-07-02 08:04:05")),
        "2 Jul 2024 03:04:05 -0000": ("rfc2822", utc("2024-07-02 03:04:05")),
        "2024-01-02T05:04:05.987+02:00": ("rfc3339", utc("2024-01-02 03:04:05")),
        "2024-01-02 03:04:05Z": ("rfc3339", utc("2024-01-02 03:04:05")),
        "2016-12-31T23:59:60Z": ("rfc3339", None),
        "Mon, 2 Jan 2024 03:04:05 GMT": (None, None),
        "2024-01-02T03:04:05": (None, None),
    }
    raw_timestamps = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    )
    actual = collect_sorted(with_start_time(raw_timestamps, "text"))
    assert {text: (time_format, time) for text, time_format, time in actual} == expected


def test_parse_logs(run, folder):
    expected = []
    for line in brute.read_distinct_lines(folder):
        values, error = brute.entry(line["fields"])
        expected.append(line["key"] | values | {"error": error})
    assert_same_rows(run(decoding.parse_logs), expected)


def test_coerce_numbers_and_normalize_duration(run, folder):
    keys = ("ispID", "requests", "respStatus", "respTotalBytes", "timeElapsed")
    expected_numbers, expected_durations = [], []
    for line in json_lines(folder):
        values = {
            key: try_convert(brute.CONVERTERS[key], line["fields"].get(key))
            for key in keys
        }
        duration_us = values["timeElapsed"]
        duration = {
            "response_duration_us": duration_us,
            "duration_seconds": None if duration_us is None else duration_us / 1e6,
        }
        typed_columns = {
            brute.JSON_KEY_TO_COLUMN[key]: value for key, value in values.items()
        }
        rejected = ",".join(key for key in keys if values[key] is None)
        expected_numbers.append(
            line["key"] | typed_columns | duration | {"rejected": rejected}
        )
        expected_durations.append(line["key"] | duration)
    assert_same_rows(run(decoding.coerce_numbers), expected_numbers)
    assert_same_rows(run(decoding.normalize_duration), expected_durations)


def test_coerce_flags(run, folder):
    expected = []
    for line in json_lines(folder):
        raw = {
            "ipv6": line["fields"].get("isIPv6"),
            "http2": line["fields"].get("isH2"),
        }
        row = line["key"] | {
            name: try_convert(brute.flag, value) for name, value in raw.items()
        }
        for name, value in raw.items():
            error = "missing" if value is None else "invalid"
            row[f"{name}_error"] = error if row[name] is None else None
        expected.append(row)
    assert_same_rows(run(decoding.coerce_flags), expected)


def test_normalize_start_time(run, folder):
    expected = []
    for line in json_lines(folder):
        parsed = try_convert(brute.start_time, line["fields"].get("reqStartTime"))
        time_format, time = parsed or ("rejected", None)
        expected.append(line["key"] | {"form": time_format, "request_start_time": time})
    assert_same_rows(run(decoding.normalize_start_time), expected)


def test_split_client_ip(run, folder):
    expected = []
    for line in json_lines(folder):
        ip = try_convert(brute.address, line["fields"].get("clientIP"))
        ip_field = {"ipv6" if ":" in ip else "ipv4": ip} if ip else {}
        expected.append(
            line["key"] | {"ipv4": None, "ipv6": None, "valid": bool(ip)} | ip_field
        )
    assert_same_rows(run(decoding.split_client_ip), expected)


_GROUPS = st.sampled_from(
    ["0", "0", "0", "00", "1", "0a0", "FFFF", "ffff", "", "1.2.3.4"]
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(_GROUPS, min_size=3, max_size=9).map(":".join), min_size=200))
def test_ipv6_normalization_matches_reference(spark, texts):
    addresses = spark.createDataFrame([(text,) for text in texts], "text string")
    actual = dict(collect_sorted(with_address(addresses, "text")))
    assert actual == {text: try_convert(brute.address, text) for text in texts}


def test_format_drift(run, folder):
    json_types = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    files_by_group = defaultdict(list)
    for line in json_lines(folder):
        for key, value in line["fields"].items():
            json_type = json_types.get(type(value), "number")
            files_by_group[line["delivered_at"].date(), key, json_type].append(
                line["object_name"]
            )
    expected = [
        (*group, len(files), len(set(files)), group[1] in brute.JSON_KEY_TO_COLUMN)
        for group, files in files_by_group.items()
    ]
    assert collect_sorted(run(decoding.log_format_drift)) == sorted(expected)


def test_invalid_line_rejects_entire_file(spark, folder, tmp_path):
    summaries, entries, first_errors = [], [], {}
    for name, decoded in brute.decode_lines_by_file(folder).items():
        invalid = [position for position, (_, error) in enumerate(decoded) if error]
        accepted = [] if invalid else [values for values, _ in decoded]
        first_invalid = min(invalid, default=None)
        summaries.append(
            (
                name,
                len(decoded),
                len(invalid),
                first_invalid,
                not invalid,
                len(accepted),
            )
        )
        entries += [
            {"object_name": name, "entry_no": n} | row for n, row in enumerate(accepted)
        ]
        if invalid:
            first_errors[name] = (decoded[invalid[0]][1], invalid[0])
    assert collect_sorted(
        decoding.accept_whole_files(spark, folder, str(tmp_path))
    ) == sorted(summaries)

    validation_tables = screening.open_validation_tables(spark, str(tmp_path))
    assert_same_rows(validation_tables.read("entries").drop("delivered_at"), entries)
    quarantined = {
        (*row.values(), *first_errors[row["object_name"]])
        for row in read_rows(folder, "log_lines")
        if row["object_name"] in first_errors
    }
    assert collect_sorted(validation_tables.read("quarantined_lines")) == sorted(
        quarantined
    )


def expected_lines(folder: str) -> list[tuple]:
    expected = []
    for row in read_rows(folder, "log_objects"):
        text = brute.try_decompress(row["content"])
        if text is None:
            expected.append((row["object_name"], -1, None, False))
        elif text:
            lines = text.removesuffix("\n").split("\n")
            expected += [
                (row["object_name"], n, line, True) for n, line in enumerate(lines)
            ]
    return sorted(expected)


def test_scan_logs(run, folder):
    assert collect_sorted(run(decoding.scan_logs)) == expected_lines(folder)


def test_ingest_stats(run, folder):
    contents = [row["content"] for row in read_rows(folder, "log_objects")]
    valid = [
        entries
        for entries in map(brute.object_entries, contents)
        if entries is not None
    ]
    unreadable = sum(brute.try_decompress(content) is None for content in contents)
    expected = (
        len(contents),
        len(valid),
        len(contents) - len(valid),
        unreadable,
        sum(map(len, valid)),
    )
    assert collect_sorted(run(decoding.ingest_stats)) == [expected]


def test_rejected_objects_report_first_error(spark, odd):
    rejected = decoding.rejected_objects(spark, odd)
    assert collect_sorted(rejected, "object_name", "reason", "first_bad_entry") == [
        ("bad checksum", "unreadable", None),
        ("bad second entry", "respStatus", 1),
        ("bad utf-8", "unreadable", None),
        ("comma between entries", "json", 0),
        ("comma in mid-line", "json", 0),
        ("comma on its own line", "json", 0),
        ("cut", "unreadable", None),
        ("plain text", "unreadable", None),
        ("trailing junk", "unreadable", None),
        ("trailing text", "json", 1),
        ("zero bytes", "unreadable", None),
    ]


def test_duplicate_deliveries(run, folder):
    originals, expected = {}, []
    objects = read_rows(folder, "log_objects")
    for row in sorted(
        objects, key=lambda row: (row["delivered_at"], row["object_name"])
    ):
        text = brute.try_decompress(row["content"])
        first = originals.setdefault(text, row)
        if text and first is not row:
            same_bytes = row["content"] == first["content"]
            expected.append(
                (
                    row["object_name"],
                    first["object_name"],
                    len(text.encode()),
                    same_bytes,
                )
            )
    assert collect_sorted(run(decoding.duplicate_deliveries)) == sorted(expected)


def test_scan_lines_is_independent_of_block_size(spark, odd):
    lines = scan_lines(read_table(spark, odd, "log_objects"), block_chars=1)
    assert collect_sorted(lines) == expected_lines(odd)


@pytest.mark.parametrize(
    "decoder, table",
    [(decode.decode_objects, "log_objects"), (decode.decode_line_files, "log_lines")],
)
def test_validation_is_independent_of_block_size(spark, odd, decoder, table):
    with Scratch(spark) as scratch:
        baseline = screening.validate_objects(
            decoder(read_table(spark, odd, table)), scratch
        )
        chunked = screening.validate_objects(
            decoder(read_table(spark, odd, table), 2), scratch
        )
        assert chunked.outcome == baseline.outcome
        assert_same_rows(chunked.objects, rows(baseline.objects))
        assert_same_rows(chunked.entries, rows(baseline.entries))


def test_large_object_is_decoded_in_blocks_and_validated_as_a_unit(spark):
    text = "\n".join(log_line(respTotalBytes=entry_no) for entry_no in range(9000))
    compressed = gzip.compress(text.encode())
    # The last two objects are deliberately corrupted at the very end.
    contents = {
        "good": compressed,
        "cut": compressed[:-2],
        "bad": gzip.compress(f"{text}\n{json.dumps({})}".encode()),
    }
    decoded = decode.decode_objects(
        create_df(spark, "log_objects", object_rows(contents))
    )
    assert (
        decoded.filter("object_name = 'good'").select("block").distinct().count() == 3
    )
    with Scratch(spark) as scratch:
        validated = screening.validate_objects(decoded, scratch)
        entries = collect_sorted(
            validated.entries, "object_name", "entry_no", "response_bytes"
        )
        assert entries == [("good", entry_no, entry_no) for entry_no in range(9000)]
        rejected = collect_sorted(
            validated.rejected, "object_name", "reason", "first_bad_entry"
        )
        assert rejected == [("bad", "clientIP", 9000), ("cut", "unreadable", None)]


def test_entries_on_one_line_are_split_into_bounded_blocks(spark):
    user_agent = 'a}{"b": \\"}  {\\'
    text = "".join(
        log_line(respTotalBytes=entry_no, httpUA=user_agent) for entry_no in range(3000)
    )
    # The second object is deliberately malformed: its trailing comma is not at the end of the line.
    contents = {
        "good": text,
        "comma": f"{log_line(httpUA='a' * 2**15)[:-1]},}}{log_line()}",
    }
    records = object_rows(
        {name: gzip.compress(body.encode()) for name, body in contents.items()}
    )
    objects = create_df(spark, "log_objects", records)
    sizes = collect_sorted(
        decompress_objects(objects, entry_end, 2**15).selectExpr("length(text)")
    )
    assert len(sizes) > 25 and max(sizes) < (2**15 + 1000,)
    with Scratch(spark) as scratch:
        validated = screening.validate_objects(
            decode.decode_objects(objects, 2**15), scratch
        )
        actual = collect_sorted(
            validated.entries, "entry_no", "response_bytes", "user_agent"
        )
        assert actual == [(entry_no, entry_no, user_agent) for entry_no in range(3000)]
        assert collect_sorted(validated.rejected, "object_name", "reason") == [
            ("comma", "json")
        ]


def test_rejects_lone_surrogates_and_values_exceeding_parser_limits(spark):
    valid = [r'"\ud83d\ude00"', r'"\\ud800"', "1" * 900, "[" * 900 + "]" * 900]
    invalid = [r'"\ud800"', r'"\uDC00\uD83D"', r'"\ud83d\\ude00"']
    invalid += ["1" * 1200, "[" * 1100 + "]" * 1100]
    lines = [f'{log_line()[:-1]}, "ignored": {value}}}' for value in valid + invalid]
    parsed = decode.parse_lines(create_df(spark, "log_lines", line_rows("a", lines)))
    errors = [error for _, error in collect_sorted(parsed, "line_no", "error")]
    assert errors == [None] * len(valid) + ["json"] * len(invalid)
