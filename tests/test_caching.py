"""Test the cache TTL simulation against a sequential replay of requests."""

from collections import Counter
from datetime import timedelta

from edgelog.plans import analytics
from tests.support import read_rows, settings, collect_sorted, utc, write_tables


def simulate_cache(folder: str) -> list[tuple]:
    served = [
        row for row in read_rows(folder, "requests") if row["response_status"] == 200
    ]
    ordered = sorted(
        (r["request_start_time"], r["id"], r) for r in served if r["request_start_time"]
    )
    requests = Counter()
    hits = Counter()
    origin_bytes = Counter()
    cached_at = {}
    for ttl in (60, 3600, 86400):
        for time, _, row in ordered:
            day_key = (ttl, time.date())
            cache_key = (ttl, row["country_code"], row["url_path"])
            requests[day_key] += 1
            if (
                cache_key in cached_at
                and (time - cached_at[cache_key]).total_seconds() < ttl
            ):
                hits[day_key] += 1
            else:
                cached_at[cache_key] = time
                origin_bytes[day_key] += row["response_bytes"] or 0
    return sorted(
        (*key, n, hits[key], hits[key] / n, origin_bytes[key])
        for key, n in requests.items()
    )


def test_cache_simulation_matches_sequential_replay(run, folder):
    assert collect_sorted(run(analytics.simulate_cache_lifetimes)) == simulate_cache(
        folder
    )


def test_hits_do_not_extend_ttl_and_cache_persists_across_days_and_batches(
    spark, tmp_path
):
    start = utc("2024-01-01 23:59:30")
    requests = [
        {
            "id": -index,
            "url_path": 1,
            "response_status": 200,
            "response_bytes": 10**index,
        }
        | {"request_start_time": start + timedelta(seconds=offset)}
        for index, offset in enumerate((0, 0, 40, 59, 60, 119, 120))
    ]
    folder = write_tables(tmp_path, requests=requests)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        result = analytics.simulate_cache_lifetimes(spark, folder)
        actual = collect_sorted(
            result.filter("lifetime_seconds = 60"), "requests", "hits", "origin_bytes"
        )
    assert actual == [(2, 1, 10), (5, 3, 1_010_000)]
