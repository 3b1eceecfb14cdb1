"""Test that sketch-based estimates match exact counts within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from edgelog.analytics.sketches import VisitorSketches
from edgelog.plans import analytics
from edgelog.plans.settings import star
from tests.support import query, read_rows, collect_sorted

TABLE_SETS = ("large_sample", "odd", "empty")


def group_values_by_key(
    folder: str, key_col: str, value_col: str, condition: str
) -> dict[object, list]:
    groups = defaultdict(list)
    statement = f"SELECT {key_col}, {value_col} FROM {{{{ spelled_out }}}} WHERE {value_col} IS NOT NULL"
    for row in query(folder, f"{statement} AND {condition}"):
        groups[row[key_col]].append(row[value_col])
    return dict(groups)


def test_rolling_visitors(spark, folder, tmp_path):
    clients = group_values_by_key(
        folder, "date", "client_ip", "is_clean AND date IS NOT NULL"
    )
    actual = collect_sorted(
        analytics.approx_rolling_visitors(spark, folder, str(tmp_path))
    )
    assert [row[:2] for row in actual] == sorted(
        (day, len(ips)) for day, ips in clients.items()
    )
    for day, _, visitors, visitors_7d in actual:
        week_ips = set().union(
            *(clients.get(day - timedelta(lag), ()) for lag in range(7))
        )
        assert visitors == pytest.approx(len(set(clients[day])), rel=0.05, abs=2)
        assert visitors_7d == pytest.approx(len(week_ips), rel=0.05, abs=2)

    start, end = date(2024, 1, 1), date(2024, 1, 31)
    month_ips = [
        ip for day, ips in clients.items() if start <= day <= end for ip in ips
    ]
    estimate = collect_sorted(VisitorSketches(spark, str(tmp_path)).between(start, end))
    assert estimate == [(len(month_ips), pytest.approx(len(set(month_ips)), rel=0.05))]


def test_incremental_rebuild_preserves_earlier_sketches(spark, odd, empty, tmp_path):
    sketches = VisitorSketches(spark, str(tmp_path))
    since = date(2024, 1, 17)
    sketches.rebuild(star(spark, odd))
    baseline = collect_sorted(sketches.rolling())
    sketches.rebuild(star(spark, empty), since)
    assert collect_sorted(sketches.rolling()) == [
        row for row in baseline if row[0] < since
    ]
    sketches.rebuild(star(spark, odd), since)
    assert collect_sorted(sketches.rolling()) == baseline


def test_latency_quantiles(run, folder):
    durations = group_values_by_key(folder, "asn", "response_duration_us", "true")
    actual = collect_sorted(run(analytics.approx_latency_quantiles))
    assert {asn: size for asn, size, *_ in actual} == {
        a: len(d) for a, d in durations.items()
    }
    for asn, size, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = math.floor((quantile - 0.005) * size)
            high = math.ceil((quantile + 0.005) * size)
            assert estimate in sorted(durations[asn])[max(low - 1, 0) : high]


def test_heavy_hitters(run, folder):
    entries = read_rows(folder, "log_entries")
    fields = ("client_ip", "url_path", "referer", "user_agent")
    counts = Counter((field, entry[field]) for entry in entries for field in fields)
    expected = [
        (*key, n, len(entries)) for key, n in counts.items() if n * 200 >= len(entries)
    ]
    assert collect_sorted(run(analytics.approx_heavy_hitters)) == sorted(expected)


def test_audience_overlap(run, folder):
    readers = group_values_by_key(
        folder, "url_path", "client_ip", "is_clean AND is_article"
    )
    top_paths = sorted(readers, key=lambda path: (-len(readers[path]), path))[:20]
    actual = collect_sorted(run(analytics.approx_audience_overlap))
    assert [row[:2] for row in actual] == list(combinations(sorted(top_paths), 2))
    for path_a, path_b, union, overlap in actual:
        a, b = set(readers[path_a]), set(readers[path_b])
        assert [union, overlap] == pytest.approx(
            [len(a | b), len(a & b)], abs=2 + 0.08 * len(a | b)
        )
