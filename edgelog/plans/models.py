"""Plans that train a model on warehouse data and apply it."""

from pyspark.sql import DataFrame, SparkSession

from edgelog.models import agents, anomalies, clients, forecast, recommend, requests
from edgelog.plans.settings import AS_OF, NEW_CLIENTS_FROM, TRAIN_UNTIL, star
from edgelog.sources.tables import read_table


def classify_scanners(spark: SparkSession, folder: str) -> DataFrame:
    """Score each new client for scanner-like behaviour."""
    return clients.classify_scanners(star(spark, folder), NEW_CLIENTS_FROM)


def cluster_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all clients into five behavioural segments."""
    return clients.cluster_clients(star(spark, folder))


def predict_cache_miss(spark: SparkSession, folder: str) -> DataFrame:
    """Predict cache miss probability for each request in the last week to guide pre-warming."""
    return requests.predict_cache_miss(star(spark, folder), TRAIN_UNTIL)


def predict_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the response time of each request in the last week to identify slow outliers."""
    return requests.predict_duration(star(spark, folder), TRAIN_UNTIL)


def forecast_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample forecasts and actuals for the last week's hourly clean traffic."""
    return forecast.forecast_hourly_traffic(star(spark, folder), TRAIN_UNTIL)


def recommend_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unread articles for each reader."""
    return recommend.recommend_articles(star(spark, folder), TRAIN_UNTIL)


def traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hours with unusually high or low traffic for a network, a path or the whole site."""
    return anomalies.detect_traffic_anomalies(star(spark, folder))


def counter_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes, dips and outages in the hourly counters of edge servers without logs."""
    counters = read_table(spark, folder, "edge_counters")
    return anomalies.detect_counter_anomalies(counters, star(spark, folder), AS_OF)


def agent_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group user agents by software family so that all versions are reported together."""
    return agents.classify_user_agents(star(spark, folder))
