"""Traffic analytics: volume by traffic class, protocol, country and network."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, trunc

from edgelog.functions.http import total
from edgelog.operators.joins import Lookup
from edgelog.site import NOT_FOUND
from edgelog.warehouse.star import Star


def daily_traffic_classes(star: Star) -> DataFrame:
    """Aggregate daily requests by the first report filter that excludes them, or as ``clean``."""
    agent_flags = star.agents.select(
        "agent_id",
        star.site.is_probe().alias("probe"),
        star.site.is_spoofed().alias("spoofed"),
    )
    traffic_class = expr(f"""
        CASE WHEN probe IS NULL THEN 'no_agent'
             WHEN probe THEN 'monitoring'
             WHEN status IS NULL THEN 'no_status'
             WHEN status = {NOT_FOUND} THEN 'not_found'
             WHEN spoofed THEN 'spoofed'
             ELSE 'clean' END AS traffic_class""")
    return (
        star.join(star.facts, Lookup(agent_flags, "agent_id"))
        .groupBy("date", traffic_class)
        .agg(
            count("*").alias("requests"),
            count_distinct("client_ip").alias("clients"),
            total("response_bytes").alias("response_bytes"),
        )
        .withColumn(
            "share",
            col("requests") / F.sum("requests").over(Window.partitionBy("date")),
        )
    )


def protocol_adoption(star: Star) -> DataFrame:
    """Compute weekly IPv6 and HTTP/2 shares of clean requests per country from the logged flags."""
    return (
        star.clean(star.facts.filter("time IS NOT NULL"))
        .groupBy(trunc("date", "week").alias("week"), "country_code")
        .agg(
            count("*").alias("requests"),
            expr("avg(int(ipv6)) AS ipv6_share"),
            expr("avg(int(http2)) AS http2_share"),
        )
    )


def bandwidth_rollup(star: Star) -> DataFrame:
    """Roll up requests, clients and bytes by country and network, by country, and overall.

    The fact table is scanned and shuffled once, into a per-client aggregate that all three levels
    reuse.
    """
    per_client = star.facts.groupBy("country_code", "asn", "client_ip").agg(
        count("*").alias("requests"), F.sum("response_bytes").alias("response_bytes")
    )
    agg_exprs = [
        total("requests").alias("requests"),
        count_distinct("client_ip").alias("clients"),
        total("response_bytes").alias("response_bytes"),
    ]

    def aggregate_level(name: str, *keys: str) -> DataFrame:
        return per_client.groupBy(*keys).agg(*agg_exprs).withColumn("level", lit(name))

    return (
        aggregate_level("network", "country_code", "asn")
        .join(star.networks, "asn", "left")
        .unionByName(
            aggregate_level("country", "country_code"), allowMissingColumns=True
        )
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
        .select(
            "level",
            "country_code",
            "asn",
            "asn_name",
            "requests",
            "clients",
            "response_bytes",
        )
    )
