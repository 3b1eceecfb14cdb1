"""Check the parsed network feeds and derived tables against a brute-force reference."""

import logging
from collections import Counter, defaultdict
from io import BytesIO
from itertools import groupby
from unittest.mock import Mock, patch
from urllib.error import HTTPError
from urllib.response import addinfourl

from edgelog.networks import fetch
from edgelog.networks.naming import (
    NamingResult,
    resolve_network_names,
    find_unnamed_networks,
)
from edgelog.plans import networks
from edgelog.sources.tables import read_table
from edgelog.warehouse.tables import Warehouse
from tests import brute_force as brute
from tests.support import (
    DELIVERED_AT,
    assert_same_rows,
    create_df,
    query,
    read_rows,
    collect_sorted,
    write_tables,
)


def valid_droplists(folder: str) -> dict:
    return {
        time: entries
        for time, entries in brute.read_droplists(folder).items()
        if entries is not None
    }


def test_registry_names(run, folder):
    assert collect_sorted(run(networks.load_registry)) == sorted(
        brute.read_registry_names(folder).items()
    )


def test_droplist_entries(run, folder):
    droplists = valid_droplists(folder)
    expected = [
        (time, *entry)
        for time, entries in droplists.items()
        for entry in entries.items()
    ]
    assert collect_sorted(run(networks.load_droplist)) == sorted(expected)


def test_download_report(spark, odd):
    report = [
        row[1:] for row in collect_sorted(networks.droplist_download_report(spark, odd))
    ]
    assert report == [
        (None, 3, "made up"),
        (None, 0, ""),
        (None, 3, ""),
        ("http_error", 0, None),
        ("no_body", 0, None),
        ("http_error", 0, None),
        *[("bad_record", 0, None)] * 4,
        (None, 2, ""),
        (None, 6, "made up"),
    ]


def test_enrichment(run, folder):
    stored = read_rows(folder, "autonomous_systems")
    expected = brute.enrich_networks(folder, stored)
    assert_same_rows(run(networks.enrich_networks), expected)
    assert_same_rows(run(networks.apply_droplist), expected)
    registry_only = [
        (
            original | {"source": "unresolved"}
            if enriched["source"] == "droplist"
            else enriched
        )
        for original, enriched in zip(stored, expected)
    ]
    assert_same_rows(run(networks.apply_registry_names), registry_only)


def test_precedence_of_stored_name_registry_and_droplist(spark, odd, tmp_path, caplog):
    caplog.set_level(logging.INFO, "edgelog")
    for _ in range(2):
        enriched_df = networks.enrich_networks(spark, odd, str(tmp_path))
        assert collect_sorted(
            enriched_df.filter("asn <= 7"), "asn", "name", "droplist"
        ) == [
            (1, "Old", None),
            (2, "", None),
            (3, "Old", "spamhaus"),
            (4, " Firsté", None),
            (5, "WORSE", "spamhaus"),
            (6, "", None),
            (7, None, None),
        ]
    assert "made up" in caplog.text
    assert Warehouse(spark, str(tmp_path)).properties["droplist_notices"] == ["made up"]


def test_applies_only_registry_names_when_latest_droplist_is_invalid(
    spark, odd, tmp_path, caplog
):
    warehouse = Warehouse.create(spark, str(tmp_path), copy_of=odd)
    downloads_df = read_table(spark, odd, "droplist_downloads").filter(
        "fetched_at < '2024-01-01'"
    )
    responses_df = read_table(spark, odd, "registry_responses")
    resolve_network_names(warehouse, lambda: responses_df, lambda: downloads_df)
    sources = set(collect_sorted(warehouse.read("autonomous_systems"), "source"))
    assert sources == {("kept",), ("registry",), ("unresolved",)}
    assert "unusable: bad_record" in caplog.text


def test_fetched_feeds_cover_only_unnamed_networks(spark, odd, tmp_path):
    # Stubbed HTTP responses; requests to any other URL fail.
    responses_by_url = {
        "registry/4": (200, '{"data":[{"4":"FOUR"}],"meta":{}}'),
        "list": (200, '{"asn":5,"asname":"FIVE"}'),
    }

    def fake_get(url: str) -> tuple:
        return responses_by_url.get(url, (None, None))

    warehouse = Warehouse.create(spark, str(tmp_path), copy_of=odd)
    unnamed_df = find_unnamed_networks(warehouse.read("autonomous_systems"))
    responses_df = fetch.fetch_registry(unnamed_df, "registry/{asn}", get=fake_get)
    assert collect_sorted(responses_df, "asn") == collect_sorted(unnamed_df)
    resolve_network_names(
        warehouse,
        lambda: responses_df,
        lambda: fetch.fetch_droplist(spark, "list", fake_get),
    )
    resolved_df = warehouse.read("autonomous_systems").filter(
        "source IN ('registry', 'droplist')"
    )
    assert collect_sorted(resolved_df, "name", "source") == [
        ("FIVE", "droplist"),
        ("FOUR", "registry"),
    ]


def test_http_get_returns_no_body_on_failure():
    outcomes = [
        addinfourl(BytesIO("é".encode()), {}, "url", 200),
        HTTPError("url", 429, "slow down", {}, None),
        TimeoutError(),
    ]
    with patch.object(fetch, "urlopen", side_effect=outcomes):
        assert [fetch.http_get("url") for _ in outcomes] == [
            (200, "é"),
            (429, None),
            (None, None),
        ]


def test_unresolved_networks(run, folder):
    responses = read_rows(folder, "registry_responses")
    reasons = {row["asn"]: brute.parse_registry_response(row)[1] for row in responses}
    request_counts = Counter(row["asn"] for row in read_rows(folder, "requests"))
    expected = [
        (row["asn"], reason, request_counts[row["asn"]])
        for row in read_rows(folder, "autonomous_systems")
        if row["name"] is None and (reason := reasons.get(row["asn"], "no_response"))
    ]
    assert collect_sorted(run(networks.unresolved_asns)) == sorted(expected)


def test_droplist_history(run, folder):
    droplists, expected = valid_droplists(folder), []
    for asn in set().union(*droplists.values()):
        for is_listed, period in groupby(
            droplists, key=lambda time: asn in droplists[time]
        ):
            times = list(period)
            end_time = min(
                (time for time in droplists if time > times[-1]), default=None
            )
            if is_listed:
                expected.append(
                    (asn, times[0], end_time, len(times), droplists[times[-1]][asn])
                )
    assert collect_sorted(run(networks.droplist_history)) == sorted(expected)


def test_droplisted_traffic_uses_droplist_as_of_request_time(run, folder):
    droplists = valid_droplists(folder)
    groups = defaultdict(list)
    for request in query(folder, "FROM {{ spelled_out }} WHERE time IS NOT NULL"):
        snapshot_time = max(
            (time for time in droplists if time <= request["time"]), default=None
        )
        if request["asn"] in droplists.get(snapshot_time, ()):
            groups[request["date"], request["asn"]].append(request)
    expected = [
        (
            *key,
            len(group),
            len({request["client_ip"] for request in group} - {None}),
            sum(bool(request["is_scan"]) for request in group),
            sum(request["response_bytes"] or 0 for request in group),
        )
        for key, group in groups.items()
    ]
    assert collect_sorted(run(networks.droplisted_traffic)) == sorted(expected)


def test_flag_audit(run, folder):
    times_by_asn, expected = defaultdict(list), []
    for request in read_rows(folder, "requests"):
        times_by_asn[request["asn"]].append(request["request_start_time"])
    for latest_droplist in list(valid_droplists(folder).values())[-1:]:
        for asn, name, flag in (
            row.values() for row in read_rows(folder, "autonomous_systems")
        ):
            if (asn in latest_droplist) == (flag is None):
                finding = "not_flagged" if flag is None else "no_longer_listed"
                last_seen = max(filter(None, times_by_asn[asn]), default=None)
                expected.append(
                    (
                        asn,
                        finding,
                        name,
                        latest_droplist.get(asn),
                        len(times_by_asn[asn]),
                        last_seen,
                    )
                )
    assert collect_sorted(run(networks.droplist_flag_audit)) == sorted(expected)


def test_flag_audit_distinguishes_empty_droplist_from_failed_download(spark, tmp_path):
    flagged = [{"asn": 1, "name": "Old", "droplist": "spamhaus"}]
    for status, findings in ((200, [("no_longer_listed",)]), (500, [])):
        download = {"fetched_at": DELIVERED_AT, "http_status": status, "body": ""}
        folder = write_tables(
            tmp_path / str(status),
            autonomous_systems=flagged,
            droplist_downloads=[download],
        )
        assert (
            collect_sorted(networks.droplist_flag_audit(spark, folder), "finding")
            == findings
        )


def test_feed_is_read_only_when_unnamed_networks_remain(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append(
        "autonomous_systems", create_df(spark, "autonomous_systems", [{"asn": 4}])
    )
    response = {
        "asn": 4,
        "http_status": 200,
        "body": '{"data":[{"4":"FOUR"}],"meta":{}}',
    }
    responses_df = create_df(spark, "registry_responses", [response])
    fail_if_called = Mock(side_effect=AssertionError)
    assert resolve_network_names(
        warehouse, lambda: responses_df, fail_if_called
    ) == NamingResult(looked_up=1, named=1)
    version = warehouse.version
    assert (
        resolve_network_names(warehouse, fail_if_called, fail_if_called)
        == NamingResult()
    )
    assert Warehouse(spark, str(tmp_path)).version == version
