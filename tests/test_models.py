"""Evaluate models on held-out data and check that they handle edge-case and empty tables."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from edgelog.plans import models
from edgelog.plans.settings import AS_OF, NEW_CLIENTS_FROM, TRAIN_UNTIL
from tests.support import (
    assert_same_rows,
    query,
    read_rows,
    rows,
    collect_sorted,
    utc,
    write_tables,
)

TABLE_SETS = ("large_sample", "sample", "odd", "empty")


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_scanner_classifier(run, folder):
    expected = query(
        folder,
        f"""SELECT client_ip, bool_or(is_scan IS TRUE) AS is_scanner FROM {{{{ spelled_out }}}}
            WHERE client_ip IS NOT NULL AND time IS NOT NULL
            GROUP BY client_ip HAVING min(time) >= '{NEW_CLIENTS_FROM}'""",
    )
    result_df = run(models.classify_scanners)
    assert_same_rows(result_df.drop("score"), expected)
    predictions = collect_sorted(result_df, "is_scanner", "score")
    assert all(0 <= score <= 1 for _, score in predictions)
    if len(predictions) > 100:
        assert area_under_roc(*zip(*predictions)) >= 0.85


def test_cache_miss_model(run, folder):
    expected = query(
        folder,
        f"""SELECT id, NOT regexp_matches(cache_state, '^[Hh][Ii][Tt]') AS missed FROM requests
            WHERE cache_state IS NOT NULL AND request_start_time >= '{TRAIN_UNTIL}'""",
    )
    result_df = run(models.predict_cache_miss)
    assert_same_rows(result_df.drop("probability"), expected)
    predictions = collect_sorted(result_df, "missed", "probability")
    assert all(0 <= probability <= 1 for _, probability in predictions)
    if len(predictions) >= 2000:
        labels, probabilities = zip(*predictions)
        assert area_under_roc(labels, probabilities) >= 0.7
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.07)


def test_duration_model(run, folder):
    from_sql = "FROM requests WHERE response_duration_us >= 0 AND request_start_time"
    holdout_rows = query(
        folder,
        f"SELECT id, response_duration_us actual_us {from_sql} >= '{TRAIN_UNTIL}'",
    )
    (baseline,) = query(
        folder,
        f"SELECT avg(ln(1 + response_duration_us)) m {from_sql} < '{TRAIN_UNTIL}'",
    )
    result_df = run(models.predict_duration)
    assert_same_rows(result_df.drop("expected_us"), holdout_rows)
    predictions = collect_sorted(result_df, "actual_us", "expected_us")
    assert all(0 <= predicted < math.inf for _, predicted in predictions)
    if len(predictions) >= 2000:
        actual, predicted = np.log1p(predictions).T
        assert np.linalg.norm(actual - predicted) <= 0.4 * np.linalg.norm(
            actual - baseline["m"]
        )


def test_hourly_forecast(run, folder):
    counts = Counter(
        row["hour"]
        for row in query(
            folder,
            "SELECT date_trunc('hour', time) AS hour FROM {{ spelled_out }} WHERE is_clean",
        )
    )
    hours = [TRAIN_UNTIL + timedelta(hours=offset) for offset in range(168)]
    predictions = collect_sorted(run(models.forecast_hourly_traffic))
    assert [row[:2] for row in predictions] == [(hour, counts[hour]) for hour in hours]
    assert all(0 <= forecast < math.inf for *_, forecast in predictions)
    if sum(counts[hour] for hour in hours) >= 2000:
        baseline_error = sum(
            abs(counts[hour] - counts[hour - timedelta(days=7)]) for hour in hours
        )
        assert (
            sum(abs(actual - forecast) for _, actual, forecast in predictions)
            <= 0.95 * baseline_error
        )


@pytest.mark.parametrize(
    "plan, columns",
    [
        (models.predict_cache_miss, ("id", "probability")),
        (models.predict_duration, ("id", "expected_us")),
        (models.forecast_hourly_traffic, ("hour_start", "forecast")),
    ],
)
def test_predictions_have_no_target_leakage(spark, sample, tmp_path, plan, columns):
    perturb_target = {
        models.predict_cache_miss: lambda row: {
            "cache_state": row["cache_state"] and "MISS"
        },
        models.predict_duration: lambda row: {
            "response_duration_us": row["response_duration_us"] and 1
        },
        models.forecast_hourly_traffic: lambda row: {"response_status": 404},
    }[plan]
    tables = {
        name: read_rows(sample, name) for name in ("requests", "paths", "user_agents")
    }
    for row in tables["requests"]:
        if (row["request_start_time"] or TRAIN_UNTIL) >= TRAIN_UNTIL:
            row.update(perturb_target(row))
    perturbed_df = plan(spark, write_tables(tmp_path, **tables)).select(*columns)
    assert_same_rows(perturbed_df, rows(plan(spark, sample).select(*columns)))


def test_client_clustering(run, folder):
    expected = query(
        folder,
        """SELECT client_ip, ln(1 + count(*)) AS log_requests,
                  count(*) FILTER (status = 404) / count(*) AS not_found_share,
                  count(*) FILTER (coalesce(referer, '') = '') / count(*) AS no_referer_share,
                  count(*) FILTER (http2) / count(*) AS http2_share
           FROM {{ spelled_out }} WHERE client_ip IS NOT NULL GROUP BY client_ip""",
    )
    result_df = run(models.cluster_clients)
    assert_same_rows(result_df.drop("cluster"), expected)
    if expected:
        matrix = np.array(collect_sorted(result_df))
        features, labels = matrix[:, 1:5], matrix[:, 5].astype(int)
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.97
        assert (
            distances[np.arange(len(features)), labels].sum()
            <= 0.45 * (features**2).sum()
        )


def test_recommendations(run, folder):
    train_reads = defaultdict(set)
    holdout_reads = defaultdict(set)
    for read in query(
        folder,
        """SELECT client_ip, url_path, time FROM {{ spelled_out }}
           WHERE is_clean AND is_article AND client_ip IS NOT NULL AND time IS NOT NULL""",
    ):
        (train_reads if read["time"] < TRAIN_UNTIL else holdout_reads)[
            read["client_ip"]
        ].add(read["url_path"])
    popularity = dict(
        Counter(path for paths in train_reads.values() for path in paths).most_common()
    )
    recommendations = defaultdict(dict)
    for client, rank, path in collect_sorted(run(models.recommend_articles)):
        recommendations[client][path] = rank
    assert recommendations.keys() <= train_reads.keys()

    hits = baseline_hits = 0
    for client, read in train_reads.items():
        baseline = set(islice((path for path in popularity if path not in read), 5))
        assert list(recommendations[client].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert all(
            path in popularity and path not in read for path in recommendations[client]
        )
        hits += not holdout_reads[client].isdisjoint(recommendations[client])
        baseline_hits += not holdout_reads[client].isdisjoint(baseline)
    if len(train_reads) >= 1000:
        assert hits > 1.15 * baseline_hits


def test_detects_only_injected_anomalies(spark, tmp_path):
    start, rng, requests = utc("2024-01-01"), random.Random(3), []
    spike_hour, outage_hour = 100, 205
    for hour in range(336):
        seasonal_factor = 2 if hour % 24 > 11 else 1
        for source in range(1, 7):
            count = seasonal_factor * rng.randint(27, 33)
            # Source 6 is a nightly job, so its recurring burst is not an anomaly.
            count = (80 if hour % 24 == 3 else 0) if source == 6 else count
            count = {(spike_hour, 1): 110, (outage_hour, 2): 0}.get(
                (hour, source), count
            )
            time = start + timedelta(hours=hour)
            requests += [
                {"asn": source, "url_path": source, "request_start_time": time}
            ] * count
    folder = write_tables(
        tmp_path,
        requests=[request | {"id": i} for i, request in enumerate(requests)],
        paths=[{"id": 1, "path": "/viral/"}, {"id": 2, "path": "/down/"}],
        autonomous_systems=[{"asn": 1, "name": "NOISY"}],
    )
    anomalies_df = models.traffic_anomalies(spark, folder).where("kind != 'site'")
    assert collect_sorted(
        anomalies_df, "kind", "id", "name", "hour_start", "direction"
    ) == [
        ("network", 1, "NOISY", start + timedelta(hours=spike_hour), "spike"),
        ("network", 2, None, start + timedelta(hours=outage_hour), "drop"),
        ("path", 1, "/viral/", start + timedelta(hours=spike_hour), "spike"),
        ("path", 2, "/down/", start + timedelta(hours=outage_hour), "drop"),
    ]


def test_counter_anomalies_use_per_series_baseline_for_every_hour(spark, tmp_path):
    num_hours, rng = 1000, random.Random(4)
    baselines = {1: 30, 2: 30, 3: 30, 4: 30, 5: 4}
    # Keyed by (ASN, hour): a spike, a site-wide spike and outage, and two outages of over a week.
    multipliers = {(1, 100): 100}
    multipliers |= {
        (asn, hour): factor
        for asn in baselines
        for hour, factor in ((200, 20), (300, 0))
    }
    multipliers |= {(5, hour): 0 for hour in range(400, 600)}
    multipliers |= {(2, hour): 0 for hour in range(750, num_hours)}
    times = [AS_OF - timedelta(hours=num_hours - hour) for hour in range(num_hours)]
    counters = [
        {"hour_start": time, "asn": asn, "url_path": 0}
        | {
            "request_count": (baseline + rng.randint(0, 2))
            * multipliers.get((asn, hour), 1)
        }
        for hour, time in enumerate(times)
        for asn, baseline in baselines.items()
        if multipliers.get((asn, hour), 1)
    ]
    epoch_outlier = {
        "hour_start": utc("1970-01-01"),
        "asn": 3,
        "url_path": 0,
        "request_count": 30,
    }
    folder = write_tables(tmp_path, edge_counters=[*counters, epoch_outlier])
    anomalies = rows(models.counter_anomalies(spark, folder))
    # The smallest network loses only five requests in a one-hour outage, too few to report.
    del multipliers[5, 300]
    flagged = {
        (row["kind"], row["id"], row["hour_start"]): row["direction"]
        for row in anomalies
    }
    assert {
        key[1:]: direction for key, direction in flagged.items() if key[0] == "network"
    } == {
        (asn, times[hour]): "spike" if factor else "drop"
        for (asn, hour), factor in multipliers.items()
    }
    assert [flagged["site", None, times[hour]] for hour in (200, 300)] == [
        "spike",
        "drop",
    ]


def test_anomalies_are_rare(run, folder):
    anomalies = rows(run(models.traffic_anomalies))
    assert len(anomalies) <= len(read_rows(folder, "requests")) / 100
    assert all(math.isfinite(row["score"]) and row["expected"] > 0 for row in anomalies)


def test_agent_families_ignore_versions_platforms_and_compatibility_tokens(
    spark, tmp_path
):
    # Synthetic user agents with fictional product names.
    families = {
        "Mozilla/5.0 (Deskos 11) Quillkit/612.4 (like Newt) Skiff/118.0 Common/5": "skiff",
        "mozilla/5.0 (Pomix 14_2) quillkit/613 skiff/99.1b common/5 ": "skiff",
        "Mozilla/5.0 (Deskos 11) Quillkit/612.4 Voyara/118.0 Common/5": "voyara",
        "Mozilla/5.0 (compatible; TopuziBot/2.4; +https://topuzi.example/1)": "topuzibot",
        "TopuziBot/3.0": "topuzibot",
        "Uptime Watch/0.25": "uptime watch",
        "Feed Fetcher v2.1 (12 subscribers)": "feed fetcher",
        "Feed Fetcher 3": "feed fetcher",
        "": "(unknown)",
    }
    folder = write_tables(
        tmp_path,
        user_agents=[
            {"id": i, "user_agent": agent} for i, agent in enumerate(families)
        ],
        requests=[
            {"id": i, "url_path": 0, "user_agent": agent_id}
            for i, agent_id in enumerate([0, 0, 1, None])
        ],
    )
    result_df = models.agent_families(spark, folder)
    assert dict(collect_sorted(result_df, "user_agent", "family")) == families
    skiff_counts = collect_sorted(
        result_df.where("family = 'skiff'"),
        "requests",
        "family_agents",
        "family_requests",
    )
    assert skiff_counts == [(1, 2, 3), (2, 2, 3)]


def test_each_common_browser_maps_to_one_family_across_versions_and_platforms(
    spark, tmp_path
):
    windows = "(Windows NT 10.0; Win64; x64)"
    mac = "(Macintosh; Intel Mac OS X 10_15_7)"
    iphone = "(iPhone; CPU iPhone OS 17_2 like Mac OS X)"
    android = "(Linux; Android 14; K Build/1)"
    webkit = "AppleWebKit/537.36 (KHTML, like Gecko)"
    families = {
        f"{mac} {webkit} Version/17.2 Safari/605.1.15": "safari",
        f"{iphone} {webkit} Version/16.6 Mobile/15E148 Safari/604.1": "safari",
        f"{windows} {webkit} Chrome/120.0.0.0 Safari/537.36": "chrome",
        f"{android} {webkit} Chrome/119.0.0.0 Mobile Safari/537.36": "chrome",
        f"{iphone} {webkit} CriOS/120.0 Mobile/15E148 Safari/604.1": "chrome",
        f"{windows} {webkit} Chrome/120.0.0.0 Safari/537.36 Edg/120.0.2210.91": "edge",
        f"{android} {webkit} Chrome/120.0 Mobile Safari/537.36 EdgA/120.0": "edge",
        "(Windows NT 10.0; rv:121.0) Gecko/20100101 Firefox/121.0": "firefox",
        "(X11; Linux i686; rv:1.9.2) Gecko/20100308 Ubuntu/10.04 (lucid) Firefox/3.6": "firefox",
        f"{iphone} {webkit} FxiOS/121.0 Mobile/15E148 Safari/605.1.15": "firefox",
    }
    agents = [
        {"id": i, "user_agent": f"Mozilla/5.0 {suffix}"}
        for i, suffix in enumerate(families)
    ]
    result_df = models.agent_families(spark, write_tables(tmp_path, user_agents=agents))
    assert collect_sorted(result_df, "agent_id", "family") == list(
        enumerate(families.values())
    )


def test_every_user_agent_has_exactly_one_family(run, folder):
    ids = sorted((row["id"],) for row in read_rows(folder, "user_agents"))
    assert collect_sorted(run(models.agent_families).dropna(), "agent_id") == ids
