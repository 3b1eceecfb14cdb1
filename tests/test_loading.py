"""Loads store every accepted entry exactly once, even across failures and retries."""

import gzip
import os
from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from edgelog.ingest.load import load_entries, load_lines, load_objects
from edgelog.ingest.run import ingest
from edgelog.ingest.screening import Outcome
from edgelog.plans import loading, sql
from edgelog.plans.settings import SITE
from edgelog.schema import ENTRY_COLUMNS, FACT_COLUMNS, STAR_TABLES
from edgelog.sources.landing import read_landing
from edgelog.sources.tables import read_table
from edgelog.streaming.ingest import ingest_available
from edgelog.warehouse import audit
from edgelog.warehouse.archive import export_archive
from edgelog.warehouse.facts import read_stored_entries
from edgelog.warehouse.star import Star
from edgelog.warehouse.tables import Warehouse
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    entry_row,
    create_df,
    log_line,
    physical_plan,
    query,
    read_rows,
    rows,
    saves_measured_by,
    collect_sorted,
    write_tables,
)

ENTRY_WITH_KEY = ["object_name", "entry_no", *ENTRY_COLUMNS]


def write_log_object(folder: Path, name: str, *lines: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(gzip.compress("\n".join(lines).encode()))


def assert_warehouse_integrity(warehouse: Warehouse) -> None:
    """Assert unique ids and natural keys, valid foreign keys, and no unused dimension rows."""
    ids = collect_sorted(warehouse.read("requests"), "id")
    assert len(set(ids)) == len(ids)
    usage_df = audit.count_dimension_usage(warehouse.read)
    for key in ("id", "natural_key"):
        assert set(Counter(collect_sorted(usage_df, "table_name", key)).values()) <= {1}
    for table_stats in rows(audit.check_referential_integrity(warehouse.read)):
        assert (table_stats["unused_rows"], table_stats["matched_references"]) == (
            0,
            len(ids),
        )


def check_ingest(spark, folder: str, root: str) -> None:
    entries = brute.read_landed_entries(folder)
    networks = brute.expected_networks(
        read_rows(folder, "autonomous_systems"), entries, folder
    )
    expected = [
        e
        | {
            "asn_name": networks[e["asn"]]["name"],
            "droplist": networks[e["asn"]]["droplist"],
        }
        for e in entries
    ]
    assert_same_rows(loading.ingest_landing_area(spark, folder, root), expected)
    facts_df = Warehouse(spark, root).read("requests")
    existing_facts_df = facts_df.filter("object_name IS NULL").select(*FACT_COLUMNS)
    assert_same_rows(existing_facts_df, read_rows(folder, "requests"))
    assert facts_df.select("id").distinct().count() == facts_df.count()


def test_ingest_appends_entries_from_well_formed_objects(spark, folder, tmp_path):
    check_ingest(spark, folder, str(tmp_path))


def test_ingest_with_shuffled_and_salted_joins(spark, odd, as_if_huge, tmp_path):
    check_ingest(spark, odd, str(tmp_path))


def test_refresh_reports_on_existing_and_new_facts(run, folder, tmp_path):
    entries = brute.read_landed_entries(folder)
    tables = {name: read_rows(folder, name) for name in STAR_TABLES}
    networks = brute.expected_networks(tables["autonomous_systems"], entries, folder)
    tables["autonomous_systems"] = list(networks.values())
    # Reports use dimension values rather than ids, so each new fact can get its own dimension rows.
    for new_id, entry in enumerate(entries, start=10**12):
        ids = dict.fromkeys(
            ("id", "client_ip", "url_path", "referer", "user_agent"), new_id
        )
        tables["requests"].append(entry | ids)
        tables["paths"].append({"id": new_id, "path": entry["url_path"]})
        tables["referers"].append({"id": new_id, "referer": entry["referer"]})
        tables["user_agents"].append({"id": new_id, "user_agent": entry["user_agent"]})
    expected = query(
        write_tables(tmp_path, **tables), sql.load_statements()["write_summary"]
    )
    assert_same_rows(run(loading.refresh_and_report), expected)


def test_bootstrap_populates_all_dimensions_from_accepted_files(run, folder):
    expected = Counter(
        (table, str(values[column]))
        for decoded in brute.decode_lines_by_file(folder).values()
        if not any(error for _, error in decoded)
        for values, _ in decoded
        for table, column in audit.FOREIGN_KEY_BY_TABLE.items()
    )
    actual = collect_sorted(run(loading.bootstrap_warehouse))
    assert actual == sorted((*key, fact_count) for key, fact_count in expected.items())


def test_load_lines_quarantines_all_lines_of_rejected_file(spark, odd, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path))
    lines_df = read_table(spark, odd, "log_lines").filter(
        "NOT startswith(object_name, 'single')"
    )
    assert load_lines(warehouse, lines_df) == Outcome(
        total=3, ok=2, errors=1, entries=3
    )
    quarantined = collect_sorted(
        warehouse.read("quarantined_lines"), "object_name", "reason", "line_no"
    )
    assert quarantined == [("late fault", "json", line_no) for line_no in range(7)]
    assert_warehouse_integrity(warehouse)


def test_entries_round_trip_across_overlapping_loads(spark, odd, tmp_path):
    entries_df = read_table(spark, odd, "log_entries")
    warehouse = Warehouse.create(spark, str(tmp_path))
    load_entries(warehouse, entries_df.filter("object_name > 'file:4'"))
    snapshot = Warehouse(spark, str(tmp_path))
    outcome = load_entries(warehouse, entries_df)
    version = warehouse.version
    assert load_entries(warehouse, entries_df) == Outcome()
    assert Warehouse(spark, str(tmp_path)).version == version

    stored_df = read_stored_entries(warehouse).select(*ENTRY_WITH_KEY)
    assert_same_rows(stored_df, rows(entries_df.select(*ENTRY_WITH_KEY)))
    assert_warehouse_integrity(warehouse)
    assert set(collect_sorted(snapshot.read("paths"))) <= set(
        collect_sorted(warehouse.read("paths"))
    )
    rows_used = dict(
        collect_sorted(
            audit.compute_table_growth(snapshot, warehouse), "table_name", "rows_used"
        )
    )
    assert rows_used["requests"] == outcome.entries


def test_load_failure_before_commit_leaves_tables_unchanged(spark, tmp_path):
    class FailingWarehouse(Warehouse):
        def append(self, name, df):
            super().append(name, df)
            if name == "requests":
                raise ConnectionError

    root = str(tmp_path)
    entries = [
        entry_row("a"),
        entry_row("b", url_path="/b"),
        entry_row("b", 1, url_path="/b"),
    ]
    load_entries(Warehouse(spark, root), create_df(spark, "log_entries", entries[:1]))
    with pytest.raises(ConnectionError):
        load_entries(
            FailingWarehouse(spark, root), create_df(spark, "log_entries", entries)
        )

    warehouse = Warehouse(spark, root)
    assert collect_sorted(audit.summarize_loaded_objects(warehouse)) == [
        ("a", 1, 1, 5120, 1, 1)
    ]
    assert any("/requests/" in path for path in warehouse.unused_paths())
    load_entries(warehouse, create_df(spark, "log_entries", entries))
    assert collect_sorted(audit.summarize_loaded_objects(warehouse))[1:] == [
        ("b", 2, 2, 10240, 1, 1)
    ]
    assert_warehouse_integrity(warehouse)


def test_ingest_reads_any_object_name_and_leaves_landing_files_unchanged(
    spark, odd, tmp_path
):
    landing = tmp_path / "landing 100%"
    root = str(tmp_path / "warehouse")
    landing.mkdir()
    contents = {
        row["object_name"]: row["content"] for row in read_rows(odd, "log_objects")
    }
    for name, content in contents.items():
        (landing / name).write_bytes(content)

    report = ingest(spark, str(landing), root, feeds=str(tmp_path / "no such folder"))
    assert (report.outcome.total, report.naming) == (len(contents), None)
    stored_df = read_stored_entries(Warehouse(spark, root)).select(*ENTRY_WITH_KEY)
    assert_same_rows(stored_df, brute.read_landed_entries(odd))
    assert {file.name: file.read_bytes() for file in landing.iterdir()} == contents


def test_landing_listing_excludes_files_added_later(spark, tmp_path):
    write_log_object(tmp_path, "first", log_line())
    write_log_object(tmp_path / "2024" / "01", "nested", log_line())
    listing_df = read_landing(spark, str(tmp_path))
    write_log_object(tmp_path / "2024", "later", log_line())
    assert collect_sorted(listing_df, "object_name") == [
        ("2024/01/nested",),
        ("first",),
    ]


def test_backlog_is_committed_in_batches_oldest_first(spark, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    for mtime, name in enumerate("dcba"):
        write_log_object(landing, name, log_line())
        os.utime(landing / name, (mtime, mtime))
    assert ingest(spark, str(landing), root, commits=2).outcome == Outcome(
        4, ok=4, entries=4
    )
    loads = collect_sorted(
        Warehouse(spark, root).read("loaded_objects"), "object_name", "load_no"
    )
    assert loads == [("a", 2), ("b", 2), ("c", 1), ("d", 1)]


def test_only_committed_objects_are_removed_and_failures_are_retried(spark, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    for name in ("good", "locked", "overwritten"):
        write_log_object(landing, name, log_line())
    write_log_object(landing, "bad", log_line(), "{")

    def delete_unless_locked(name: str) -> None:
        if name != "good":
            raise PermissionError(name)
        (landing / name).unlink()

    assert (
        ingest(spark, str(landing), root, retire=delete_unless_locked).failed_removals
        == 2
    )
    assert sorted(os.listdir(landing)) == ["bad", "locked", "overwritten"]
    failures = collect_sorted(
        Warehouse(spark, root).read("failed_removals"), "object_name"
    )
    assert failures == [("locked",), ("overwritten",)]

    write_log_object(landing, "bad", log_line(), log_line())
    write_log_object(landing, "overwritten", log_line(), log_line(), log_line())
    report = ingest(
        spark, str(landing), root, retire=lambda name: (landing / name).unlink()
    )
    assert (report.outcome, report.failed_removals) == (
        Outcome(1, 1, entries=2, redelivered=1),
        0,
    )
    outcomes_df = audit.get_object_outcomes(Warehouse(spark, root)).drop("delivered_at")
    assert collect_sorted(
        outcomes_df.filter("object_name IN ('bad', 'overwritten')")
    ) == [
        (1, "bad", "rejected"),
        (1, "overwritten", "loaded"),
        (2, "bad", "loaded"),
        (2, "overwritten", "redelivered"),
    ]
    assert os.listdir(landing) == ["overwritten"]
    assert Warehouse(spark, root).read("requests").count() == 5


def test_incremental_ingest_loads_only_new_objects(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")

    def run_ingest(checkpoint: str = "checkpoint") -> Outcome:
        return ingest_available(
            spark, str(landing), root, str(tmp_path / checkpoint), odd
        ).outcome

    write_log_object(landing, "_2024-01-25T03:00:00", log_line(), log_line())
    write_log_object(landing, "bad", "{")
    assert run_ingest() == Outcome(total=2, ok=1, errors=1, entries=2)
    assert run_ingest() == Outcome()

    write_log_object(landing / "2024/01/25/03/a", "slow upload", log_line(ispID=77))
    os.utime(landing / "2024/01/25/03/a/slow upload", (0, 0))
    assert run_ingest() == Outcome(total=1, ok=1, entries=1)
    assert run_ingest("lost checkpoint") == Outcome()

    stored = collect_sorted(
        read_stored_entries(Warehouse(spark, root)), "asn", "asn_name"
    )
    assert stored == [(77, "Newcomer"), (64512, None), (64512, None)]


def test_ingest_terminates_despite_new_arrivals_and_replays_idempotently(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    root = str(tmp_path / "warehouse")
    run_ingest = partial(
        ingest_available, spark, str(landing), root, str(tmp_path / "checkpoint")
    )

    def load_then_crash(*args) -> Outcome:
        load_objects(*args)
        raise ConnectionError

    def load_then_add_object(*args) -> Outcome:
        outcome = load_objects(*args)
        write_log_object(landing, str(uuid4()), log_line())
        return outcome

    write_log_object(landing, "first", log_line())
    with patch("edgelog.streaming.ingest.load_objects", load_then_crash):
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            run_ingest()
    write_log_object(landing / "next day", "second", log_line())
    with patch("edgelog.streaming.ingest.load_objects", load_then_add_object):
        run_ingest()
    facts = collect_sorted(Warehouse(spark, root).read("requests"), "object_name")
    assert facts == [("first",), ("next day/second",)]


def test_missing_object_is_recorded_as_unavailable_while_others_load(spark, tmp_path):
    landing = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_log_object(landing, "here", log_line())
    listing_df = read_landing(spark, str(landing))
    listing_df = listing_df.union(listing_df.replace("here", "gone"))
    assert load_objects(warehouse, listing_df) == Outcome(
        total=2, ok=1, errors=1, entries=1
    )
    rejected = collect_sorted(
        warehouse.read("rejected_objects"), "object_name", "reason"
    )
    assert rejected == [("gone", "unavailable")]
    write_log_object(landing, "gone", log_line())
    assert load_objects(warehouse, listing_df) == Outcome(total=1, ok=1, entries=1)


def exportable_entries(folder: str) -> list[dict]:
    entries = query(
        folder,
        f"""SELECT {", ".join(ENTRY_COLUMNS)} FROM (
                SELECT r.* REPLACE (coalesce(c.ipv4, c.ipv6) AS client_ip, p.path AS url_path,
                                    f.referer AS referer, a.user_agent AS user_agent)
                FROM requests r JOIN client_ips c ON c.id = r.client_ip
                JOIN paths p ON p.id = r.url_path JOIN referers f ON f.id = r.referer
                JOIN user_agents a ON a.id = r.user_agent)
            WHERE asn BETWEEN 0 AND 4294967295 AND epoch_us(request_start_time) % 1000000 = 0
              AND least(requests, response_status, response_bytes, response_duration_us) >= 0""",
    )
    entries = [
        e | {"client_ip": brute.try_convert(brute.address, e["client_ip"])}
        for e in entries
    ]
    return [e for e in entries if None not in (e | {"country_code": ""}).values()]


def test_archive_round_trips_exportable_requests_and_reports_skipped_ones(
    spark, folder, tmp_path
):
    archive = export_archive(Star.from_export(spark, folder, SITE), str(tmp_path))
    expected = exportable_entries(folder)
    assert_same_rows(archive.entries, expected)
    skip_reasons = dict(collect_sorted(archive.set_aside))
    assert len(skip_reasons) + len(expected) == len(read_rows(folder, "requests"))
    assert set(skip_reasons.values()) <= set(ENTRY_COLUMNS)
    for file in filter(Path.is_file, Path(archive.landing).rglob("*")):
        entries = brute.object_entries(file.read_bytes())
        assert len({entry["request_start_time"].date() for entry in entries}) == 1


def test_large_archive_is_materialized_once_and_read_without_shuffle(
    spark, odd, as_if_huge, tmp_path
):
    with saves_measured_by(lambda df: (df.columns, physical_plan(df))) as saves:
        archive = export_archive(Star.from_export(spark, odd, SITE), str(tmp_path))
    expected = exportable_entries(odd)
    assert_same_rows(archive.entries, expected)
    assert len(dict(collect_sorted(archive.set_aside))) + len(expected) == len(
        read_rows(odd, "requests")
    )
    (decode_plan,) = (plan for columns, plan in saves if "user_agent" in columns)
    assert "Exchange" not in decode_plan.partition("MapInArrow")[0]
    assert "Exchange" not in physical_plan(archive.entries)
