"""Small test tables densely populated with edge cases.

All data is synthetic, including the deliberately corrupted logs and feeds.
"""

import gzip
import json
import random
from datetime import timedelta

from tests.support import (
    DELIVERED_AT,
    RAW_ENTRY,
    entry_row,
    line_rows,
    log_line,
    object_rows,
    utc,
)

PATHS = [
    "/",
    "",
    "/writing/",
    "/WRITING/Upper/",
    "/writing/a",
    "/writing/a/",
    "/writing/a/",
    "/writing/b\n/",
    "/writing/b/\n",
    f"/writing/{'😀' * 70}1/",
    f"/writing/{'😀' * 70}2/",
    "/writing/\uffff/",
    "/reading/",
    "/reading/index.XML",
    "/reading/cover.jpg",
    "/tags/",
    "/wpx",
    "/wp-admin/",
    "/shell.PHP",
    "/shell.PHP",
    *(f"/vendor/{number}.php" for number in range(6)),
]
REFERERS = [
    "",
    " ",
    "-",
    "https://",
    "HTTP://News.Example.net:8080/a",
    "http://news.example.net?x",
    "https://blogXexample.org/",
    "https://\u212a.example/#BLOG.example.org",
    "https://blog.example.org",
    "https://blog.example.org/nowhere/",
    *(f"https://blog.example.org{path}" for path in PATHS[:13]),
]
AGENTS = [
    "Mozilla/5.0",
    "Mozilla/5.0",
    "",
    " Mozlila",
    "MOZLILA/5.0",
    "BlackBox Exporter",
    "Blac\u212abox",
    "a lychee/0.15",
]
ADDRESSES = [
    ("192.0.2.1", None),
    ("192.0.2.1", None),
    ("192.0.2.200", None),
    (None, "::ffff:192.0.2.1"),
    (None, "2001:db8::1"),
    (None, "2001:db8:0:1::1"),
    (None, "0:0:1::"),
    (None, "::1"),
    ("198.51.100.7", "2001:db8:7::"),
    ("not an address", None),
    (None, None),
    *((f"203.0.113.{number}", None) for number in range(9)),
]
NETWORKS = [
    (1, "Old", None),
    (2, "", None),
    (3, "Old", "spamhaus"),
    (4294967295, None, "spamhaus"),
    *((asn, None, None) for asn in range(4, 20)),
]
ANCHOR_TIMES = [
    utc(text)
    for text in (
        "2023-12-04",
        "2024-01-01",
        "2024-01-17",
        "2024-01-24",
        "2024-01-29",
        "2024-01-31",
    )
]
OUTLIER_TIMES = [None, utc("1582-10-10"), utc("1969-12-31 23:59:59"), utc("2999-01-01")]
OFFSETS = [
    -3601,
    -1801,
    -1800,
    -60,
    -59,
    -1,
    0,
    0,
    0,
    1,
    30,
    59,
    60,
    61,
    1800,
    1861,
    3662,
]

# Raw JSON values to substitute for each field's value.
EDGE_CASE_NUMBERS = (
    '0 "012" "+12" "+" -1 "-0" 1.0 2e2 "" true null [1] {} "1_0" "２" "12\\n" "\\u002012" '
    '4294967295 4294967296 9223372036854775807 "9223372036854775808" 18446744073709551616 '
    '"000000000000000000000000007"'
).split()
EDGE_CASE_FLAGS = 'true false 0 1 2 "0" "01" "+1" "true" "" 1.0 null [true]'.split()
EDGE_CASE_STRINGS = [
    '""',
    '"\\u00e9\\"\\\\\\n"',
    '"}{ ,}"',
    '"\\ud83d\\ude00"',
    "7",
    "null",
    "{}",
]
EDGE_CASE_STRINGS += '-1 1e999 -1e999 true false [] "7" "true" "{}"'.split()
EDGE_CASE_ADDRESSES = (
    "0.0.0.0 255.255.255.255 256.0.0.1 192.0.2.01 1.2.3 1.2.3.4.5 :: ::1 1:: ::: :1 1: 1::2::3 "
    "2001:0DB8:0:0:0:0:0:1 1:0:0:2:0:0:3:4 1:0:0:2:0:0:0:3 1:0:2:3:4:5:6:7 1::2:3:4:5:6:7 "
    "1:2:3:4:5:6:7:: ::1:2:3:4:5:6:7:8 1:2:3:4:5:6:7 1:2:3:4:5:6:7:8:9 12345:: g:: 10:0:0:100:: "
    "::FFFF:c000:201 ::ffff:192.0.2.1 ::ffff:0:0 ::192.0.2.1 64:ff9b::192.0.2.1 ::ffff:1.2.3.04 "
    "1:2:3:4:5:6:1.2.3.4 1:2:3:4:5:6:7:1.2.3.4 1.2.3.4:: fe80::1%eth0 [::1]"
).split() + ["", " 192.0.2.1", "192.0.2.1\n", "::1\n", "x\n::1.2.3.4", "::\n:1.2.3.4"]
EDGE_CASE_TIMES = [
    *(
        0,
        -1,
        1704164645,
        1704164645.5,
        1704164645000,
        253402300799,
        253402300800,
        None,
        True,
    ),
    *(
        8210266876799,
        8210266876800,
        2**63,
        "2024",
        "+5",
        "-5",
        "9" * 30,
        "",
        "2024-01-02",
    ),
    "Tue, 2 Jan 2024 03:04:05 GMT",
    "Mon, 2 Jan 2024 03:04:05 GMT",
    "tue, 02 JAN 2024 23:30 -0330",
    "2 Jul 2024 03:04:05 EST",
    "2 Jul 24 03:04:05 PDT (Pacific)",
    "2 Jul 99 03:04:05 Z",
    "31 Dec 2016 23:59:60 UT",
    "29 Feb 2023 03:04:05 UT",
    "1 Jan 10000 00:00:00 UT",
    "1 Jan 300000 00:00:00 UT",
    "2 Jan 2024 03:04:05",
    "2 Jan 2024 03:04:05 CET",
    "2024-01-02T05:04:05.987+02:00",
    "2024-01-02T00:04:05-00:30",
    "2024-01-02t03:04:05z",
    "1969-12-31T23:59:59.9Z",
    "2016-12-31T23:59:60Z",
    "2024-02-29T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2024-13-01T00:00:00Z",
    "2024-01-02T24:00:00Z",
    "2024-01-02T03:04:05",
    "2024-01-02T03:04:05+24:00",
    "2024-01-02T03:04:05Z\n",
]


def build() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "requests": [_random_request(rng, index) for index in range(1500)],
        "client_ips": [
            {"id": n, "ipv4": v4, "ipv6": v6} for n, (v4, v6) in enumerate(ADDRESSES)
        ],
        "paths": [{"id": n, "path": text} for n, text in enumerate(PATHS)],
        "referers": [{"id": n, "referer": text} for n, text in enumerate(REFERERS)],
        "user_agents": [{"id": n, "user_agent": text} for n, text in enumerate(AGENTS)],
        "autonomous_systems": [
            dict(zip(("asn", "name", "droplist"), row)) for row in NETWORKS
        ],
        "log_entries": [_random_entry(rng, entry_no) for entry_no in range(600)],
        "log_lines": _build_log_lines(),
        "log_objects": _build_log_objects(),
        "legacy_requests": _build_legacy_requests(rng),
        "registry_responses": _build_registry_responses(),
        "droplist_downloads": _build_droplist_downloads(),
    }


def _skewed_choice(rng: random.Random, values):
    """Return the first value with probability 1/3, otherwise choose uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_time(rng: random.Random):
    if rng.random() < 0.02:
        return rng.choice(OUTLIER_TIMES)
    return rng.choice(ANCHOR_TIMES) + timedelta(seconds=rng.choice(OFFSETS))


def _random_response(rng: random.Random) -> dict:
    return {
        "asn": rng.choice([1, 2, 3, 4, 5, 6, 99, 4294967295]),
        "country_code": rng.choice(["US", "us", "", None]),
        "ipv6": rng.random() < 0.3,
        "http2": rng.random() < 0.6,
        "cache_state": rng.choice(["HIT", "hit-stale", "MISS", "", " HIT"]),
        "response_status": rng.choice(
            [200, 200, 200, 304, 399, 400, 404, 500, 599, 600]
        ),
        "response_bytes": rng.choice([0, 10, 2**40]),
        "response_duration_us": rng.choice([0, 1000, 1001, rng.randrange(2**33)]),
        "request_start_time": _random_time(rng),
    }


def _random_request(rng: random.Random, index: int) -> dict:
    """Generate a fact row that may contain dangling foreign keys and null values."""
    values = _random_response(rng) | {
        "client_ip": _skewed_choice(rng, range(len(ADDRESSES) + 2)),
        "referer": _skewed_choice(rng, range(len(REFERERS) + 1)),
        "user_agent": _skewed_choice(rng, range(len(AGENTS) + 1)),
        "requests": 3,
    }
    sampled_values = {
        name: value for name, value in values.items() if rng.random() > 0.03
    }
    return sampled_values | {
        "id": index * 7919 % 1500,
        "url_path": rng.randrange(len(PATHS) + 1),
    }


def _random_entry(rng: random.Random, entry_no: int) -> dict:
    file_no = _skewed_choice(rng, range(8))
    addresses = ["192.0.2.1", "::ffff:192.0.2.1", "2001:db8:7::", "10.0.0.1", "a::"]
    return entry_row(
        f"file:{file_no}",
        entry_no,
        delivered_at=DELIVERED_AT + timedelta(hours=7 * file_no),
        client_ip=_skewed_choice(rng, addresses),
        url_path=_skewed_choice(rng, ["/new.php", "/New.php", *PATHS[:10]]),
        referer=rng.choice(
            [*REFERERS[:9], "https://new.example/", "https://NEW.example/"]
        ),
        user_agent=rng.choice([*AGENTS, "é", "e\u0301"]),
        **_random_response(rng),
    )


def _log_line_with_raw_value(key: str, json_text: str) -> str:
    return log_line(**{key: "@"}).replace('"@"', json_text)


def _build_log_lines() -> list[dict]:
    valid = log_line()
    values_by_key = {
        **dict.fromkeys(("ispID", "timeElapsed"), EDGE_CASE_NUMBERS),
        **dict.fromkeys(("isIPv6", "isH2"), EDGE_CASE_FLAGS),
        **dict.fromkeys(("countryCode", "httpUA"), EDGE_CASE_STRINGS),
        "clientIP": [*map(json.dumps, EDGE_CASE_ADDRESSES), "3221225985"],
        "reqStartTime": map(json.dumps, EDGE_CASE_TIMES),
    }
    endings = (",}", ", \t\v}\f\r", ",,}", ",\u00a0}", "", ',"a":{"b":1,}}')
    leading_fields = ('"httpUA":"",', '"x":"\t",', '"x":NaN,', '"":[{}],')
    cases = [
        *(
            _log_line_with_raw_value(key, text)
            for key, texts in values_by_key.items()
            for text in texts
        ),
        *(
            json.dumps({k: v for k, v in RAW_ENTRY.items() if k != key})
            for key in RAW_ENTRY
        ),
        *(valid[:-1] + suffix for suffix in endings),
        *(
            valid + suffix
            for suffix in (valid, f",{valid}", "]", ",1]", " #", "\r", "\f")
        ),
        *("{" + field + valid[1:] for field in leading_fields),
        *(
            "{}",
            "null",
            "7",
            f"[{valid}]",
            f"\ufeff{valid}",
            "\f",
            valid.replace('"', "'"),
        ),
        valid.replace("urlPath", "urlpath"),
    ]
    rows = [
        row for n, line in enumerate(cases) for row in line_rows(f"single:{n}", [line])
    ]
    rows += line_rows("blank", ["", " \t\r"])
    rows += line_rows("good", [valid, "", valid, log_line(urlPath="/other")]) * 2
    rows += (
        line_rows("late fault", ["", valid, " ", valid, "{", valid, log_line(isH2=2)])
        * 2
    )
    return rows


def _build_log_objects() -> list[dict]:
    valid = log_line()
    nested = json.dumps(
        RAW_ENTRY | {"httpUA": '}\n{"', "geo": {"a": [{}, {}]}}, indent=1
    )
    compressed = gzip.compress(f"{valid}\n{valid}\n".encode(), mtime=0)
    texts = {
        "_no final line feed": valid,
        ".nothing": "",
        "blank lines": "\n\r\n \n",
        "2024-01-25T03:00:00.000 crlf.log": f"{valid[:-1]}, }}\r\n\r\n{valid}\r\n",
        "shared lines": f"{valid}{log_line(ispID=5)} {log_line(ispID=77, urlPath='/x.php')}\n",
        "spanning lines": f"{nested}\n{nested}{valid}",
        "null time": log_line(reqStartTime=1704164645000, clientIP="2001:DB8::0:1"),
        "unicode line ends": log_line(httpUA="a\u2028b\x85c"),
        "comma on its own line": f"{valid[:-1]},\n}}\n",
        "comma in mid-line": f"{valid[:-1]},}}{valid}\n",
        "comma between entries": f"{valid},\n{valid}\n",
        "bad second entry": f"{valid}\n{log_line(respStatus='x', urlPath='/never')}\n{valid}\n",
        "trailing text": f"{valid}\n#",
    }
    contents = {
        name: gzip.compress(text.encode(), mtime=0) for name, text in texts.items()
    } | {
        "b copy": compressed,
        "a original": compressed,
        "two members": gzip.compress(f"{valid}\n{valid[:9]}".encode(), mtime=0)
        + gzip.compress(f"{valid[9:]}\n".encode(), mtime=0),
        "also nothing": gzip.compress(b"", mtime=0),
        "zero bytes": b"",
        "plain text": valid.encode(),
        "cut": compressed[:-1],
        "bad checksum": compressed[:-8] + bytes(4) + compressed[-4:],
        "trailing junk": compressed + b"junk",
        "bad utf-8": gzip.compress(valid.encode() + b"\n\xe2\x82", mtime=0),
    }
    return [
        row
        | {"delivered_at": DELIVERED_AT + timedelta(days=len(row["object_name"]) % 2)}
        for row in object_rows(contents)
    ]


def _build_legacy_requests(rng: random.Random) -> list[dict]:
    choices = {
        "ipv6": [0, 1, 2, None],
        "http2": [0, 1, -1],
        "response_status": ["200", "0404", "+1", " 200", "２００", "", "9" * 20, None],
        "response_duration": [
            *(
                "0.00143599999137223",
                "4.6e-05",
                "1E3",
                "0.0000005",
                "0.00000049999999999999999",
            ),
            *(
                "0.0000025",
                "7",
                "-1",
                "nan",
                "",
                " 1",
                "1e30",
                "9223372036854.775807",
                None,
            ),
        ],
        "request_start_time": [
            *(
                "2023-10-05T03:04:05+00:00",
                "2023-10-05 03:04:05",
                "2023-10-05T23:04:05.9-02:00",
            ),
            *(
                "2023-10-05T03:04:05",
                "2023-02-30 00:00:00",
                "1696475045",
                "2023-10-05",
                None,
            ),
        ],
    }
    return [
        _random_request(rng, index)
        | {name: rng.choice(values) for name, values in choices.items()}
        for index in range(150)
    ]


def _build_registry_responses() -> list[dict]:
    responses = [
        (1, 200, '{"data":[{"1":"Ignored"}],"meta":{}}'),
        (
            4,
            299,
            '{"data":[{"9":"Other"},{"4":" First\\u00e9"},{"4":"Second"}],"meta":null}',
        ),
        (6, 200, '{"data":[{"6":""}],"meta":1}'),
        (7, 300, '{"data":[{"7":"Redirected"}],"meta":{}}'),
        (8, None, None),
        (9, 200, None),
        (10, 200, '{"data":[{"10":"No meta"}]}'),
        (11, 200, '{"data":[{"11":"Spoilt"},{"x":1}],"meta":{}}'),
        (12, 200, '{"data":[{"12":"Spoilt"},null],"meta":{}}'),
        (13, 200, '{"data":[{"13":null}],"meta":{}}'),
        (14, 200, '{"data":{"14":"Not a list"},"meta":{}}'),
        (15, 200, '{"data":[{"015":"Padded"},{}],"meta":{}}'),
        (16, 200, '{"data":[{"16":"Twice"}],"meta":{}}{}'),
        (17, 200, '{"data":[],"meta":{}}'),
        (77, 200, '{"data":[{"77":"Newcomer"}],"meta":{}}'),
        (4294967295, 200, '{"data":[{"4294967295":"Keeps its flag"}],"meta":{}}'),
    ]
    return [
        dict(zip(("asn", "http_status", "body"), response)) for response in responses
    ]


def _build_droplist_downloads() -> list[dict]:
    def build_body(*asns: int) -> str:
        return "\n".join(
            json.dumps({"asn": asn, "asname": f"BAD-{asn}"}) for asn in asns
        )

    notice = '{"copyright":"made up","asn":"quoted"}'
    downloads = [
        ("2023-12-04", 200, build_body(1, 2, 4294967295) + notice),
        ("2023-12-10", 200, ""),
        (
            "2023-12-20",
            200,
            build_body(1, 3) + '{"asn":3,\n"asname":"}{","copyright":"c","x":{}}',
        ),
        ("2023-12-21", 503, build_body(9)),
        ("2023-12-22", 200, None),
        ("2023-12-23", None, build_body(9)),
        ("2023-12-24", 200, build_body(9, 4294967296)),
        ("2023-12-25", 200, build_body(9) + '{"asn":9.0,"asname":"x"}'),
        ("2023-12-26", 200, build_body(9, 10)[:-3]),
        ("2023-12-27", 200, f"[{build_body(9)}]"),
        ("2024-01-17", 200, build_body(1, 2)),
        (
            "2024-01-29",
            204,
            notice + build_body(1, 4, 5, 8, 1000) + ' {"asn":5,"asname":"WORSE"}\r\n',
        ),
    ]
    return [
        {"fetched_at": utc(day), "http_status": status, "body": body}
        for day, status, body in downloads
    ]
