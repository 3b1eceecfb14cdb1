"""Plans that stream exported logs until all available data is processed.

Rerunning a plan with the same ``output`` resumes with the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from edgelog.plans.settings import SITE, STREAM_PERIOD, resolve_output_folder
from edgelog.sources.tables import read_table, stream_table
from edgelog.streaming.audience import NewReferers, Sessions, TopArticles
from edgelog.streaming.health import ErrorRetries, SiteHealth
from edgelog.streaming.ingest import DecodedLines
from edgelog.streaming.security import ScannerAlerts


def stream_site_health(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Aggregate requests, server errors, cache hits and bytes in five-minute windows."""
    job = SiteHealth(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_error_retries(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return each server error and the time until the client retried successfully."""
    job = ErrorRetries(spark, resolve_output_folder(spark, output))
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_top_articles(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the three most requested articles for each date."""
    job = TopArticles(spark, resolve_output_folder(spark, output), SITE)
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_sessions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Sessionize requests by client IP and user agent."""
    job = Sessions(spark, resolve_output_folder(spark, output), SITE)
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_new_referers(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect previously unseen external referers."""
    known_referers = read_table(spark, folder, "referers")
    job = NewReferers(spark, resolve_output_folder(spark, output), SITE, known_referers)
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_scanner_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Detect clients that sent five scans within ten minutes, with their network name and flag."""
    networks = read_table(spark, folder, "autonomous_systems")
    job = ScannerAlerts(spark, resolve_output_folder(spark, output), SITE, networks)
    return job.catch_up(stream_table(spark, folder, "log_entries"))


def stream_decode_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Decode or quarantine each raw line exactly once and return per-file totals."""
    job = DecodedLines(spark, resolve_output_folder(spark, output), STREAM_PERIOD)
    return job.catch_up(stream_table(spark, folder, "log_lines"))
