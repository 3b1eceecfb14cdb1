"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgelog.plans import sql, streams
from edgelog.plans.settings import SITE
from edgelog.sources.tables import stream_table
from edgelog.streaming.audience import Sessions, TopArticles
from edgelog.streaming.deltas import GROWTH_FACTOR, SLOT_SECONDS, build_time_slot_filter
from edgelog.streaming.health import SiteHealth
from edgelog.streaming.ingest import DecodedLines
from edgelog.streaming.sink import LiveTables
from tests import brute_force as brute
from tests.support import (
    arrow_table,
    assert_same_rows,
    entry_row,
    line_rows,
    log_line,
    query,
    read_rows,
    collect_sorted,
    utc,
)

ENTRY_STREAMS = [name for name in sql.load_statements() if name.startswith("stream_")]


def append_input_file(input_dir: Path, table: str, rows: list[dict]) -> str:
    """Append one Parquet file to an exported table and return the input directory."""
    (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table, rows), input_dir / f"{table}.parquet" / f"{uuid4()}.parquet"
    )
    return str(input_dir)


def expected_decoded_rows(folder: str) -> list[tuple]:
    expected = []
    for name, decoded in brute.decode_lines_by_file(folder).items():
        valid_rows = [row for row, error in decoded if not error]
        latest_time = max(
            filter(None, (row["request_start_time"] for row in valid_rows)),
            default=None,
        )
        total_bytes = sum(row["response_bytes"] for row in valid_rows)
        if decoded:
            expected.append(
                (
                    name,
                    len(valid_rows),
                    len(decoded) - len(valid_rows),
                    total_bytes,
                    latest_time,
                )
            )
    return sorted(expected)


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Fail the second batch once, after the table commit but before Spark's checkpoint commit."""
    original_handle = LiveTables._handle
    attempts = defaultdict(int)

    def handle_and_crash(self, batch, batch_id):
        original_handle(self, batch, batch_id)
        attempts[batch_id] += 1
        if batch_id == 1 and attempts[batch_id] == 1:
            raise ConnectionError

    monkeypatch.setattr(LiveTables, "_handle", handle_and_crash)
    yield
    assert attempts[1] == 2


def run_in_three_batches(spark, plan, table: str, rows: list[dict], tmp_path: Path):
    random.Random(1).shuffle(rows)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    plan(spark, append_input_file(input_dir, table, rows[0::3]), output_dir)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        plan(spark, append_input_file(input_dir, table, rows[1::3]), output_dir)
    return plan(spark, append_input_file(input_dir, table, rows[2::3]), output_dir)


@pytest.mark.parametrize("name", ENTRY_STREAMS)
def test_stream_matches_sql_with_out_of_order_entries_and_crash(
    spark, odd, tmp_path, crash_after_commit, name
):
    for table in ("referers", "autonomous_systems"):
        append_input_file(tmp_path / "inbox", table, read_rows(odd, table))
    entries = read_rows(odd, "log_entries")
    result = run_in_three_batches(
        spark, getattr(streams, name), "log_entries", entries, tmp_path
    )
    assert_same_rows(result, query(odd, sql.load_statements()[name]))


def test_lines_are_decoded_or_quarantined(run, folder):
    assert collect_sorted(run(streams.stream_decode_lines)) == expected_decoded_rows(
        folder
    )


def test_late_redelivered_lines_are_deduplicated(
    spark, odd, tmp_path, crash_after_commit
):
    lines = read_rows(odd, "log_lines")
    lines += [row | {"delivered_at": utc("2030-01-01")} for row in lines]
    result = run_in_three_batches(
        spark, streams.stream_decode_lines, "log_lines", lines, tmp_path
    )
    assert collect_sorted(result) == expected_decoded_rows(odd)


def test_late_entries_merge_and_update_sessions_without_rewrite(spark, tmp_path):
    start = utc("2024-01-01 23:00")
    step = timedelta(minutes=30)
    sessions = Sessions(spark, str(tmp_path / "output"), SITE)

    def process_batch(*offsets: int) -> list[tuple]:
        entries = [
            entry_row(request_start_time=start + offset * step) for offset in offsets
        ]
        input_dir = append_input_file(tmp_path, "log_entries", entries)
        result = sessions.catch_up(stream_table(spark, input_dir, "log_entries"))
        return collect_sorted(result, "started_at", "ended_at", "requests")

    isolated_session = (start + 900 * step, start + 900 * step, 1)
    assert len(process_batch(0, *range(2, 200), 900)) == 3
    (original_file,) = sessions.read("sessions").inputFiles()
    assert process_batch(1) == [(start, start + 199 * step, 200), isolated_session]
    assert process_batch(70) == [(start, start + 199 * step, 201), isolated_session]
    assert sessions.read("sessions", [0]).inputFiles() == [original_file]


def test_errors_match_retries_across_midnight_in_either_arrival_order(spark, tmp_path):
    midnight = utc("2024-01-02")
    output_dir = str(tmp_path / "output")

    def process_batch(*events: tuple[int, int]) -> list[tuple]:
        entries = [
            entry_row(
                entry_no=offset_seconds,
                response_status=status,
                request_start_time=midnight + timedelta(seconds=offset_seconds),
            )
            for offset_seconds, status in events
        ]
        input_dir = append_input_file(tmp_path, "log_entries", entries)
        result = streams.stream_error_retries(spark, input_dir, output_dir)
        return collect_sorted(result, "entry_no", "recovered_after_seconds")

    assert process_batch((30, 200)) == []
    assert process_batch((-31, 500), (-30, 503)) == [(-31, None), (-30, 60)]
    assert process_batch((5, 304)) == [(-31, 36), (-30, 35)]


def test_partition_is_compacted_when_batches_reach_next_period(spark, tmp_path):
    lines = DecodedLines(spark, str(tmp_path / "output"))

    def process_batch(object_name: str, hour: int) -> list[int]:
        (line,) = line_rows(object_name, [log_line()])
        input_dir = append_input_file(
            tmp_path, "log_lines", [line | {"delivered_at": utc(f"2024-01-01 {hour}")}]
        )
        lines.catch_up(stream_table(spark, input_dir, "log_lines"))
        return list(lines.writes_per_partition("entries").values())

    assert [
        process_batch("a", 10),
        process_batch("b", 10),
        process_batch("c", 11),
        process_batch("a", 12),
    ] == [[1], [2], [1, 1], [1, 1]]
    assert collect_sorted(lines.result(), "object_name", "entries") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_merges_counts_for_dates_in_gregorian_cutover_gap(spark, tmp_path):
    gap_time = utc("1582-10-10")
    for _ in range(2):
        input_dir = append_input_file(
            tmp_path, "log_entries", [entry_row(request_start_time=gap_time)]
        )
        result = streams.stream_top_articles(spark, input_dir, str(tmp_path / "output"))
    assert collect_sorted(result, "date", "count") == [(gap_time.date(), 2)]


def test_long_running_query_processes_multiple_batches(spark, tmp_path):
    for _ in range(3):
        input_dir = append_input_file(tmp_path, "log_entries", [entry_row()])
    health = SiteHealth(spark, str(tmp_path / "output"))
    streaming_query = health.follow(
        stream_table(spark, input_dir, "log_entries", batch_bytes=1), "0 seconds"
    )
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert (health.version, collect_sorted(health.result(), "requests")) == (3, [(3,)])


def test_result_excludes_uncommitted_batch(spark, tmp_path):
    visible_row_counts = []

    class TopArticlesSpy(TopArticles):
        def apply(self, batch):
            super().apply(batch)
            visible_row_counts.append(articles.result().count())

    articles = TopArticlesSpy(spark, str(tmp_path / "output"), SITE)
    stream = stream_table(
        spark, append_input_file(tmp_path, "log_entries", [entry_row()]), "log_entries"
    )
    assert (articles.catch_up(stream).count(), visible_row_counts) == (1, [0])


def test_sink_rejects_mismatched_checkpoint(spark, tmp_path):
    stream = stream_table(
        spark, append_input_file(tmp_path, "log_entries", [entry_row()]), "log_entries"
    )
    articles = TopArticles(spark, str(tmp_path / "output"), SITE)
    articles.catch_up(stream)
    articles.checkpoint = str(tmp_path / "other")
    with pytest.raises(StreamingQueryException, match="ForeignCheckpointError"):
        articles.catch_up(stream)
    assert collect_sorted(articles.result(), "count") == [(1,)]


def count_stored_rows(output_dir: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in output_dir.rglob("part-*.parquet")
    )


@pytest.mark.parametrize("name", [*ENTRY_STREAMS, "stream_decode_lines"])
def test_small_batch_has_bounded_write_amplification(spark, odd, tmp_path, name):
    def make_entry(entry_no: int) -> dict:
        return entry_row(
            entry_no=entry_no,
            client_ip=f"client {entry_no // 5}",
            url_path=f"/reading/{entry_no // 2}.php",
            referer=f"https://example.net/{entry_no}",
            response_status=(500, 200)[entry_no % 2],
            request_start_time=utc("2024-01-25") + timedelta(seconds=entry_no % 20_000),
        )

    def process_batch(entry_numbers: range) -> int:
        if name == "stream_decode_lines":
            append_input_file(
                input_dir,
                "log_lines",
                line_rows(
                    f"file {entry_numbers[0]}", [log_line()] * len(entry_numbers)
                ),
            )
        else:
            append_input_file(
                input_dir,
                "log_entries",
                [make_entry(entry_no) for entry_no in entry_numbers],
            )
        getattr(streams, name)(spark, str(input_dir), str(output_dir))
        return count_stored_rows(output_dir)

    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    for table in ("referers", "autonomous_systems"):
        append_input_file(input_dir, table, read_rows(odd, table))
    initial_row_count = process_batch(range(20_000))
    assert 0 < process_batch(range(20_000, 20_100)) - initial_row_count <= 200


def test_compaction_bounds_run_count_and_write_amplification(spark, tmp_path):
    articles = TopArticles(spark, str(tmp_path), SITE)
    num_batches = GROWTH_FACTOR**2 + 2
    for batch_id in range(num_batches):
        paths_sql = f"explode(array('/shared/', '/{batch_id}/', '/{batch_id}/more/')) AS url_path"
        with articles.transaction():
            counts = spark.sql(f"SELECT 0 AS day, {paths_sql}, 1L AS count")
            articles.add("counts", counts)
        assert len(articles.run_sizes("counts")) < 2 * GROWTH_FACTOR
    counts = dict(collect_sorted(articles.current("counts"), "url_path", "count"))
    assert (counts.pop("/shared/"), list(counts.values())) == (
        num_batches,
        [1] * 2 * num_batches,
    )
    assert count_stored_rows(tmp_path) <= 3 * (3 * num_batches)


def test_time_slot_filter_covers_all_sparse_slots(spark):
    slots = [number**2 for number in range(-3, 50)]
    times = spark.range(3000).selectExpr("id", f"id * {SLOT_SECONDS} + 1 AS second")
    matched_slots = {
        slot
        for (slot,) in collect_sorted(
            times.filter(build_time_slot_filter(set(slots))), "id"
        )
    }
    assert matched_slots >= set(slots) and len(matched_slots) < 500
