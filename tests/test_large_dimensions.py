"""Joins on dimensions too large to broadcast return the same rows with limited shuffling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from edgelog.operators import joins
from edgelog.operators.joins import (
    Lookup,
    fits_broadcast,
    join_lookups_partial_broadcast,
)
from edgelog.plans import reports
from edgelog.sources.tables import read_table, get_table_path
from tests.support import ENTRY, settings, shuffled_rows, collect_sorted, write_tables

NUM_REQUESTS = 20_000
NUM_TEXTS = 500
LOW_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
DEFAULT_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "10m"}


@pytest.fixture(scope="module")
def long_tail(tmp_path_factory) -> str:
    """Write skewed synthetic traffic: 90% of requests use one of seven hot keys per dimension."""

    def make_request(request_id: int) -> dict:
        foreign_keys = {
            column: (
                request_id // 10 % (NUM_TEXTS + 5)
                if request_id % 10 == i
                else request_id % 7
            )
            for i, column in enumerate(("url_path", "referer", "user_agent"))
        }
        status = 404 if request_id % 11 == 0 else 200
        return (
            ENTRY
            | foreign_keys
            | {"id": request_id, "client_ip": 1, "response_status": status}
        )

    agents = ["blackbox", "Mozlila/5.0", *(f"Browser/{i}" for i in range(2, NUM_TEXTS))]
    return write_tables(
        tmp_path_factory.mktemp("long_tail"),
        requests=[make_request(i) for i in range(NUM_REQUESTS)],
        paths=[{"id": key, "path": f"/writing/{key}/"} for key in range(NUM_TEXTS)],
        referers=[
            {"id": key, "referer": f"https://{key}.example/"}
            for key in range(NUM_TEXTS)
        ],
        user_agents=[
            {"id": key, "user_agent": agent} for key, agent in enumerate(agents)
        ],
    )


@pytest.fixture(scope="module")
def many_referers(spark, long_tail, tmp_path_factory) -> str:
    """Write 1M synthetic requests, larger in size than their 14 MB of uniformly used referers."""
    folder = str(tmp_path_factory.mktemp("many_referers"))
    table_names = ("requests", "paths", "user_agents", "autonomous_systems")
    tables = {name: read_table(spark, long_tail, name) for name in table_names}
    column_overrides = {
        "id": expr(f"copy * {NUM_REQUESTS} + id"),
        "referer": expr("pmod(xxhash64(copy, id), 101000)"),
        "client_ip": expr("xxhash64(id, copy)"),
        "response_bytes": expr("abs(xxhash64(id, copy, 1))"),
    }
    copies_df = spark.range(50).toDF("copy")
    tables["requests"] = (
        tables["requests"]
        .crossJoin(copies_df)
        .withColumns(column_overrides)
        .drop("copy")
    )
    referer_expr = "rpad('https://' || id || '.example/', 110, 'x') AS referer"
    tables["referers"] = spark.range(100_000).selectExpr("id", referer_expr)
    for name, df in tables.items():
        df.write.parquet(get_table_path(folder, name))
    return folder


def assert_same_rows_without_shuffle(spark, plan, folder: str) -> None:
    checksum_aggs = count("*"), F.sum(F.hash("*"))
    expected = plan(spark, folder).agg(*checksum_aggs).first()
    with settings(spark, DEFAULT_BROADCAST_THRESHOLD):
        assert not fits_broadcast(read_table(spark, folder, "referers"))
        result_df = plan(spark, folder)
        assert result_df.agg(*checksum_aggs).first() == expected
        assert shuffled_rows(result_df) == 0


def assert_same_rows_with_bounded_shuffle(spark, plan, folder: str) -> None:
    expected = collect_sorted(plan(spark, folder))
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        result_df = plan(spark, folder)
        assert collect_sorted(result_df) == expected
        assert shuffled_rows(result_df) < NUM_REQUESTS


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_partial_broadcast_matches_plain_join_on_null_unmatched_and_duplicate_keys(
    spark, how
):
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN -1 WHEN 2 THEN 7 ELSE id % 901 END AS key"
    facts_df = spark.range(5000).selectExpr(
        "id", key_expr, "id % 703 AS other", "id % 3 AS kind"
    )
    lookups = [
        Lookup(
            spark.range(1000).selectExpr("nullif(id % 800, 9) AS key", "id AS a"),
            "key",
            how,
        ),
        Lookup(spark.range(2).selectExpr("id AS kind", "id AS b"), "kind", how),
        Lookup(spark.range(600).selectExpr("id AS other", "string(id) AS c"), "other"),
    ]
    expected_df = facts_df
    for lookup in lookups:
        expected_df = expected_df.join(lookup.table, lookup.key, lookup.how)
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        result_df = join_lookups_partial_broadcast(facts_df, *lookups, spread_by=["id"])
        assert result_df.columns == expected_df.columns
        assert collect_sorted(result_df) == collect_sorted(expected_df)


def test_drop_probes_avoids_full_shuffle(spark, long_tail):
    assert_same_rows_with_bounded_shuffle(spark, reports.drop_probes, long_tail)


def test_denormalize_requests_avoids_full_shuffle(spark, long_tail):
    assert_same_rows_with_bounded_shuffle(
        spark, reports.denormalize_requests, long_tail
    )


def test_drop_spam_avoids_full_shuffle(spark, long_tail):
    assert_same_rows_with_bounded_shuffle(spark, reports.drop_spam, long_tail)


def test_register_views_avoids_full_shuffle(spark, long_tail):
    assert_same_rows_with_bounded_shuffle(spark, reports.register_views, long_tail)


def test_denormalize_requests_does_not_shuffle_when_dimensions_fit_in_memory(
    spark, many_referers
):
    assert_same_rows_without_shuffle(spark, reports.denormalize_requests, many_referers)


def test_less_broadcast_memory_increases_shuffle_with_same_result(
    spark, long_tail, monkeypatch
):
    expected = collect_sorted(reports.denormalize_requests(spark, long_tail))
    shuffle_counts = []
    for memory in (0, 100_000):
        monkeypatch.setattr(joins, "broadcast_memory", lambda df, memory=memory: memory)
        with settings(spark, LOW_BROADCAST_THRESHOLD):
            result_df = reports.denormalize_requests(spark, long_tail)
            assert collect_sorted(result_df) == expected
            shuffle_counts.append(shuffled_rows(result_df))
    assert shuffle_counts[0] > shuffle_counts[1] > 0


def test_broadcast_memory_respects_lowered_threshold(spark):
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        assert joins.broadcast_memory(spark.range(1)) == 0
    with settings(spark, DEFAULT_BROADCAST_THRESHOLD):
        assert 0 < joins.broadcast_memory(spark.range(1)) <= joins.MAX_BROADCAST_BYTES


def test_drop_spam_does_not_shuffle_when_dimensions_fit_in_memory(spark, many_referers):
    assert_same_rows_without_shuffle(spark, reports.drop_spam, many_referers)


def test_404_paths_do_not_displace_clean_paths_from_broadcast(spark, tmp_path):
    # Synthetic traffic: one request in forty reads one of ten pages, and all others are 404s.
    def make_request(request_id: int) -> dict:
        path_id, status = (
            (10 + request_id % 97, 404)
            if request_id % 40
            else (request_id // 40 % 10, 200)
        )
        ids = {
            "id": request_id,
            "client_ip": 1,
            "url_path": path_id,
            "referer": 1,
            "user_agent": 1,
        }
        return ENTRY | ids | {"response_status": status}

    folder = write_tables(
        tmp_path,
        requests=[make_request(i) for i in range(2 * NUM_REQUESTS)],
        paths=[{"id": key, "path": f"/writing/{key}/"} for key in range(NUM_TEXTS)],
        user_agents=[{"id": 1, "user_agent": "Browser/1"}],
    )
    expected = [
        (i, f"/writing/{i // 40 % 10}/") for i in range(0, 2 * NUM_REQUESTS, 40)
    ]
    with settings(spark, LOW_BROADCAST_THRESHOLD):
        result_df = reports.drop_spam(spark, folder)
        assert collect_sorted(result_df, "id", "url_path") == expected
        assert shuffled_rows(result_df) <= NUM_TEXTS
