"""Tests for dimension loading, legacy migration, retention and daily totals."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from edgelog.ingest.load import load_entries
from edgelog.plans import loading
from edgelog.plans.settings import SITE
from edgelog.schema import FACT_COLUMNS
from edgelog.sources.tables import read_table
from edgelog.warehouse import dimensions
from edgelog.warehouse.daily_totals import DailyTotals
from edgelog.warehouse.migration import COLUMN_CONVERSIONS, MigrationError, migrate
from edgelog.warehouse.retention import expire_and_compact
from edgelog.warehouse.tables import Warehouse
from tests.brute_force import try_convert, number, require
from tests.support import (
    assert_same_rows,
    entry_row,
    create_df,
    read_rows,
    rows,
    collect_sorted,
    utc,
)

TEXT_PLANS = {
    dimensions.PATHS: loading.dim_paths,
    dimensions.REFERERS: loading.dim_referers,
    dimensions.USER_AGENTS: loading.dim_user_agents,
}


def assert_extended(
    actual: list[dict], existing_rows: list[dict], new_rows: list[dict]
) -> None:
    assert_same_rows(
        [row for row in actual if row["kept_id"] is not None],
        [row | {"kept_id": row["id"]} for row in existing_rows],
    )
    inserted_rows = [row | {"id": 0} for row in actual if row["kept_id"] is None]
    assert_same_rows(
        inserted_rows, [{"id": 0} | row | {"kept_id": None} for row in new_rows]
    )
    assert len({row["id"] for row in actual} - {None}) == len(actual)


def test_new_addresses_populate_matching_ip_version_column(run, folder):
    existing_rows = read_rows(folder, "client_ips")
    existing_ips = {row[family] for row in existing_rows for family in ("ipv4", "ipv6")}
    new_rows = [
        {"ipv4": None, "ipv6": None} | {"ipv6" if ":" in address else "ipv4": address}
        for address in {row["client_ip"] for row in read_rows(folder, "log_entries")}
        - existing_ips
    ]
    assert_extended(rows(run(loading.dim_client_ips)), existing_rows, new_rows)


def test_new_text_dimension_values_are_inserted_once(spark, run, folder):
    combined_rows = collect_sorted(
        run(loading.dim_text_values), "table_name", "id", "value", "kept_id"
    )
    for dimension, plan in TEXT_PLANS.items():
        existing_rows, value_column = (
            read_rows(folder, dimension.table),
            dimension.value_sql,
        )
        incoming_values = {
            row[dimension.column] for row in read_rows(folder, "log_entries")
        }
        new_rows = [
            {value_column: value}
            for value in incoming_values - {row[value_column] for row in existing_rows}
        ]
        assert_extended(rows(plan(spark, folder)), existing_rows, new_rows)
        dimension_rows = [row[1:] for row in combined_rows if row[0] == dimension.table]
        assert_extended(
            [dict(zip(("id", value_column, "kept_id"), row)) for row in dimension_rows],
            existing_rows,
            new_rows,
        )


def test_surrogate_keys_are_independent_of_partitioning(spark, sample):
    existing_df = read_table(spark, sample, "paths")
    entries = read_table(spark, sample, "log_entries")
    expected = rows(dimensions.PATHS.extend(existing_df, entries))
    assert_same_rows(
        dimensions.PATHS.extend(existing_df.repartition(3), entries.repartition(5)),
        expected,
    )


def test_surrogate_keys_stay_unique_with_many_values_per_sequence(spark):
    existing_df = spark.createDataFrame(
        [(-4, "/0"), (9, "/1")], "id bigint, path string"
    )
    entries = spark.range(30_000).selectExpr("concat('/', id) AS url_path")
    extended_df = dimensions.PATHS.extend(existing_df, entries).drop("kept_id")
    assert extended_df.count() == extended_df.select("id").distinct().count() == 30_000
    assert (
        dimensions.PATHS.extend(extended_df, entries)
        .filter("kept_id IS NULL")
        .isEmpty()
    )


def convert_legacy_row(legacy_row: dict) -> dict:
    def parse_status(text: str) -> int:
        require(not text.startswith("+"))
        return number(text)

    def parse_duration_us(text: str) -> int:
        require(re.fullmatch(r"[0-9.]+([eE][+-]?[0-9]+)?", text))
        return number(int(Decimal(text).scaleb(6).to_integral_value(ROUND_HALF_UP)))

    def parse_timestamp(text: str) -> datetime:
        timestamp = datetime.fromisoformat(text + "Z" if " " in text else text)
        require(timestamp.tzinfo)
        return timestamp.replace(microsecond=0)

    converted_row = legacy_row | {
        "ipv6": {0: False, 1: True}.get(legacy_row["ipv6"]),
        "http2": {0: False, 1: True}.get(legacy_row["http2"]),
        "response_status": try_convert(
            parse_status, legacy_row["response_status"] or ""
        ),
        "response_duration_us": try_convert(
            parse_duration_us, legacy_row["response_duration"] or ""
        ),
        "request_start_time": try_convert(
            parse_timestamp, legacy_row["request_start_time"] or ""
        ),
    }
    return {column: converted_row[column] for column in FACT_COLUMNS}


def test_legacy_facts_are_converted_to_current_schema(run, folder):
    expected = [
        convert_legacy_row(legacy_row)
        for legacy_row in read_rows(folder, "legacy_requests")
    ]
    assert_same_rows(run(loading.migrate_legacy_requests), expected)


def test_migration_reports_unconvertible_values_and_is_idempotent(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    legacy_df = read_table(spark, odd, "legacy_requests")
    first_run = migrate(warehouse, legacy_df)
    second_run = migrate(warehouse, legacy_df)
    assert (first_run.rows, first_run.added, second_run.added) == (150, 150, 0)
    unconvertible_values = [
        (legacy_row["id"], field, str(legacy_row[field]))
        for legacy_row in read_rows(odd, "legacy_requests")
        for field, column in COLUMN_CONVERSIONS.items()
        if legacy_row[field] is not None
        and convert_legacy_row(legacy_row)[column] is None
    ]
    assert collect_sorted(warehouse.read("unconvertible_values")) == sorted(
        unconvertible_values
    )
    assert sum(first_run.unconvertible.values()) == len(unconvertible_values)

    load_entries(warehouse, create_df(spark, "log_entries", [entry_row()]))
    assert warehouse.read("requests").select("id").distinct().count() == 151


def test_migration_rejects_conflicting_request_ids(spark, odd, tmp_path):
    warehouse = Warehouse.create(spark, str(tmp_path), copy_of=odd)
    with pytest.raises(MigrationError):
        migrate(warehouse, read_table(spark, odd, "legacy_requests"))
    assert Warehouse(spark, str(tmp_path)).version == 1


def create_entries_df(spark, object_name: str, times_by_path: dict):
    entries = [
        entry_row(object_name, entry_no, url_path=path, request_start_time=time)
        for entry_no, (path, time) in enumerate(times_by_path.items())
    ]
    return create_df(spark, "log_entries", entries)


def test_retention_rewrites_only_affected_partitions(spark, tmp_path):
    cutoff = utc("2024-01-02 12:00")
    next_day = utc("2024-01-03")
    last_day = utc("2024-01-04")
    warehouse = Warehouse(spark, str(tmp_path))
    times_by_path = {
        "/old": utc("2023-01-01"),
        "/early": cutoff - timedelta(seconds=1),
        "/noon": cutoff,
    }
    load_entries(
        warehouse,
        create_entries_df(spark, "a", times_by_path | {"/": next_day, "/none": None}),
    )
    load_entries(
        warehouse,
        create_entries_df(
            spark, "b", {"/": next_day, "/none": None, "/last": last_day}
        ),
    )
    original_files = warehouse.read("requests", [last_day.date()]).inputFiles()

    deleted_counts = expire_and_compact(warehouse, cutoff)
    assert deleted_counts == {
        "requests": 2,
        "client_ips": 0,
        "paths": 2,
        "referers": 0,
        "user_agents": 0,
    }
    assert set(warehouse.writes_per_partition("requests").values()) == {1}
    assert warehouse.read("requests", [last_day.date()]).inputFiles() == original_files
    assert any(
        folder.endswith("date=2023-01-01") for folder in warehouse.unused_paths()
    )

    facts = rows(warehouse.read("requests"))
    assert not any(expire_and_compact(warehouse, cutoff).values())
    assert_same_rows(warehouse.read("requests"), facts)


def test_daily_totals_merge_is_idempotent_and_preserves_other_partitions(
    spark, tmp_path
):
    first_day = utc("2024-01-01")
    second_day = utc("2024-01-02")
    loaded_df = create_entries_df(spark, "a", {"/": first_day, "/a": second_day})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_entries(warehouse, loaded_df)
    totals = DailyTotals(spark, str(tmp_path / "totals"))
    totals.rebuild(warehouse.star(SITE))
    base_version = totals.version
    original_files = totals.read("totals", [first_day.date()]).inputFiles()

    for _ in range(2):
        totals.merge(
            loaded_df.union(
                create_entries_df(
                    spark, "b", {"/a": second_day, "/b": second_day, "/c": None}
                )
            )
        )
        assert collect_sorted(
            totals.changes_since(base_version), "url_path", "requests", "change"
        ) == [
            ("/", 1, "kept"),
            ("/a", 2, "updated"),
            ("/b", 1, "inserted"),
        ]
    assert totals.read("totals", [first_day.date()]).inputFiles() == original_files
