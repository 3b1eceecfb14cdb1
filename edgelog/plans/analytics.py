"""Plans that analyse the full request history in the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from edgelog.analytics import (
    audience,
    caching,
    content,
    links,
    reliability,
    security,
    sketches,
    traffic,
)
from edgelog.plans.settings import AS_OF, resolve_output_folder, star
from edgelog.sources.tables import read_table


def daily_traffic_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily traffic into clean requests and each class excluded from the reports."""
    return traffic.daily_traffic_classes(star(spark, folder))


def protocol_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly IPv6 and HTTP/2 adoption rates by country."""
    return traffic.protocol_adoption(star(spark, folder))


def bandwidth_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up requests, clients and bytes by country and network, with subtotals and a total."""
    return traffic.bandwidth_rollup(star(spark, folder))


def cache_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cache hit ratio per path to identify sources of origin load."""
    return reliability.cache_efficiency(star(spark, folder))


def simulate_cache_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate daily hit ratio and origin load for cache TTLs of a minute, an hour and a day."""
    return caching.simulate_cache_lifetimes(star(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily latency percentiles by cache state."""
    return reliability.latency_percentiles(star(spark, folder))


def error_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Detect origin outages as consecutive hours with elevated server errors."""
    return reliability.error_incidents(star(spark, folder))


def monitoring_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in uptime-monitor requests, which indicate missing logs."""
    return reliability.monitoring_gaps(star(spark, folder))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's sessions with their entry and exit paths."""
    return audience.sessionize_requests(star(spark, folder))


def reader_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for weekly cohorts of article readers."""
    return audience.reader_retention(star(spark, folder))


def page_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute page-to-page transitions and the time between page views."""
    return audience.page_transitions(star(spark, folder))


def trending_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each article's traffic in the last week with the previous week."""
    return content.trending_articles(star(spark, folder), AS_OF)


def related_articles(spark: SparkSession, folder: str) -> DataFrame:
    """For each article, return the five others most often read by the same clients."""
    return content.related_articles(star(spark, folder))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find links to missing pages, which are excluded from the weekly reports."""
    return content.broken_links(star(spark, folder))


def referer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return external referer hosts and their top landing pages."""
    return content.referer_hosts(star(spark, folder))


def page_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank for the site's pages over the graph of followed links."""
    return links.compute_pagerank(star(spark, folder))


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's click depth from the home page to find hard-to-reach content."""
    return links.compute_click_depth(star(spark, folder))


def article_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect topic communities in the graph of followed links between articles."""
    return links.detect_article_communities(star(spark, folder))


def scanner_subnets(spark: SparkSession, folder: str) -> DataFrame:
    """Return scanning subnets as blocklist candidates, along with their non-scan traffic."""
    return security.find_scanner_subnets(star(spark, folder))


def request_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients that would exceed a rate limit of ten requests in any one-minute window."""
    return security.detect_request_bursts(star(spark, folder))


def frequent_scan_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets of targets that scanners request together."""
    return security.find_frequent_scan_sets(star(spark, folder))


def scanner_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Group scanners into campaigns by the rare targets they share."""
    return security.find_scanner_campaigns(star(spark, folder))


def similar_scanners(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of clients with nearly identical sets of scan targets."""
    return security.find_similar_scanners(star(spark, folder))


def scanner_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group scanners with identical target sets and find pairs of similar groups."""
    return security.group_similar_scanners(star(spark, folder))


def approx_rolling_visitors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write per-date visitor sketches and use them to estimate daily and seven-day visitors."""
    visitor_sketches = sketches.VisitorSketches(
        spark, resolve_output_folder(spark, output)
    )
    visitor_sketches.rebuild(star(spark, folder))
    return visitor_sketches.rolling()


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate latency quantiles for each network."""
    return sketches.latency_quantiles(star(spark, folder))


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent IPs, paths, referers and user agents in the decoded entries."""
    return sketches.find_heavy_hitters(read_table(spark, folder, "log_entries"))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate audience overlap for each pair of the 20 most requested articles."""
    return sketches.estimate_audience_overlap(star(spark, folder))
