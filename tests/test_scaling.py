"""Tests for behavior at scale: scan pruning, broadcasts, shuffles and data skew."""

import re

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from edgelog.ingest.load import load_entries
from edgelog.operators.joins import Lookup, fits_broadcast, join_lookups
from edgelog.operators.partitioning import estimate_size_bytes
from edgelog.operators.percentiles import compute_exact_percentiles
from edgelog.operators.ranking import number_rows
from edgelog.operators.sequences import IDS_PER_SLICE, pair_consecutive_events
from edgelog.plans import analytics, decoding, reports
from edgelog.plans.settings import AS_OF, SITE
from edgelog.reports import views, weekly
from edgelog.sources.tables import read_table
from edgelog.warehouse.star import Star
from edgelog.warehouse.tables import Warehouse
from tests.support import physical_plan, settings, collect_sorted

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE = {"spark.sql.adaptive.enabled": "false"}


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_join_key_is_distributed_evenly_across_tasks(spark, hot_key):
    facts = spark.range(240_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 9000) AS key"
    )
    lookup_df = spark.range(9000).selectExpr("id AS key", "string(id) AS name")
    with settings(spark, NO_BROADCAST | NO_AQE):
        joined_df = join_lookups(facts, Lookup(lookup_df, "key"), spread_by=["id"])
        rows_per_task = dict(
            collect_sorted(joined_df.groupBy(spark_partition_id()).count())
        ).values()
        assert joined_df.filter("name IS DISTINCT FROM string(key)").isEmpty()
    assert sum(rows_per_task) == 240_000
    assert max(rows_per_task) < 1.25 * 240_000 / 8


def test_broadcast_decision_uses_measured_size(spark, sample):
    paths = read_table(spark, sample, "paths")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert not fits_broadcast(paths)
        assert fits_broadcast(paths.filter("id < 5"))
    with settings(spark, NO_BROADCAST):
        assert not fits_broadcast(paths.limit(0))
        assert "Broadcast" not in physical_plan(
            reports.denormalize_requests(spark, sample)
        )


def test_highly_compressed_text_is_not_broadcast(spark, tmp_path):
    long_paths = spark.range(20_000).selectExpr(
        "id AS key", "repeat('/a', 1500) || id AS path"
    )
    long_paths.write.parquet(str(tmp_path / "paths"))
    paths = spark.read.parquet(str(tmp_path / "paths"))
    assert estimate_size_bytes(paths) < 8 * 2**20 and not fits_broadcast(paths)
    joined_df = join_lookups(
        spark.range(10).toDF("key"), Lookup(paths, "key"), spread_by=["key"]
    )
    assert "Broadcast" not in physical_plan(joined_df)


def test_facts_are_aggregated_before_joins_when_broadcast_is_disabled(spark, sample):
    with settings(spark, NO_BROADCAST):
        result = reports.top_pages(spark, sample)
        assert not any("requests" in file for file in result.inputFiles())
        assert "count:bigint" in physical_plan(result)


def test_views_are_profiled_in_one_salted_scan(spark, odd, as_if_huge):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(reports.register_views(spark, odd))
    assert plan.count("/requests.parquet") == 1 and "_salt" in plan


def test_aqe_splits_skewed_joins_in_sql_views(spark, large_sample):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | low_skew_thresholds):
        star = Star.from_export(spark, large_sample, SITE)
        result = views.run_sql(star, AS_OF, "SELECT max(hash(*)) FROM reqs")
        result.collect()
        assert "skew=true" in physical_plan(result)


def test_reports_prune_partitions_and_columns(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load_entries(warehouse, read_table(spark, odd, "log_entries"))
    star = warehouse.star(SITE)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            weekly.top_pages(star, weekly.get_last_week_facts(star, AS_OF))
        )
    (scan,) = (line for line in plan.splitlines() if "/requests/" in line)
    assert re.search(r"PartitionFilters: \[[^]]*date#\d+ >= 2024-01-24", scan)
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema: struct")[2])
    assert scanned_columns == [
        "response_status",
        "request_start_time",
        "url_path",
        "user_agent",
    ]
    assert "TakeOrderedAndProject" in plan and "/referers/" not in plan


@pytest.mark.parametrize(
    "plan", [reports.top_articles_by_date, analytics.related_articles]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan):
    plan_text = physical_plan(plan(spark, sample))
    assert (
        len(re.findall(r"WindowGroupLimit .*Partial", plan_text))
        == plan_text.count("Window [")
        > 0
    )


def test_lines_are_decoded_once_and_codegen_stays_under_jit_limit(
    spark, sample, capsys
):
    with settings(spark, NO_AQE | {"spark.sql.debug.maxToStringFields": "1000"}):
        valid_df = decoding.parse_logs(spark, sample).filter("error IS NULL")
        plan = physical_plan(valid_df)
        valid_df.explain("codegen")
    assert "Python" not in plan
    assert (
        plan.count("parseJson"),
        plan.count("from_json"),
        plan.count("Exchange"),
    ) == (1, 1, 1)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_rows_are_numbered_across_many_tasks(spark, as_if_huge):
    numbers = spark.range(3000).selectExpr("id", "least(id % 3, 1) AS group")
    global_ranks = collect_sorted(number_rows(numbers, [desc("id")]), "id", "rank")
    assert global_ranks == [(row_id, 3000 - row_id) for row_id in range(3000)]
    group_ranks = collect_sorted(
        number_rows(numbers, ["id"], keys=["group"]), "group", "id", "rank"
    )
    assert [rank for *_, rank in group_ranks] == [*range(1, 1001), *range(1, 2001)]


def test_consecutive_events_are_paired_across_time_and_id_slices(spark):
    # Nine events share each timestamp, with ids spanning several slices; two timestamps per day.
    events = spark.range(90).selectExpr(
        "id AS position",
        "'hot' AS client",
        "timestamp_seconds(id DIV 9 * 43200) AS time",
        f"(id % 9 - 4) * {IDS_PER_SLICE // 3} AS id",
    )
    pairs = pair_consecutive_events(events, "client", "position")
    actual = collect_sorted(
        pairs.selectExpr("first.position AS a", "second.position AS b")
    )
    assert actual == [(position, position + 1) for position in range(89)]


def test_percentiles_handle_extreme_negative_and_duplicate_values(spark):
    groups = {
        None: [-(2**63), -5, -1, 0, 1, 2**63 - 2, 2**63 - 1],
        "ties": [10**6] * 97 + [7] * 3,
    }
    percentiles = {f"p{percent}": percent for percent in (1, 3, 4, 28, 50, 85, 100)}
    values = [(key, value) for key, group in groups.items() for value in group]
    values = spark.createDataFrame(values, "key string, value bigint")
    expected = [
        (
            key,
            len(group),
            *(sorted(group)[(p * len(group) - 1) // 100] for p in percentiles.values()),
        )
        for key, group in groups.items()
    ]
    assert (
        collect_sorted(
            compute_exact_percentiles(values, ["key"], "value", percentiles, ["value"])
        )
        == expected
    )
