"""Plans for the request views and the weekly summary."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgelog.plans.settings import (
    AS_OF,
    BACKFILL_FROM,
    SITE,
    resolve_output_folder,
    star,
)
from edgelog.reports import summary, views, weekly
from edgelog.warehouse.star import Star


def _run_weekly_report(
    build_report: Callable[[Star, DataFrame], DataFrame], tables: Star
) -> DataFrame:
    return build_report(tables, weekly.get_last_week_facts(tables, AS_OF))


def denormalize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Join every request to its path, referer, user agent and network name."""
    tables = star(spark, folder)
    return views.denormalize(tables, tables.facts)


def drop_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Return requests excluding the site's own monitoring and link checks."""
    return views.drop_probes(denormalize_requests(spark, folder), SITE)


def drop_spam(spark: SparkSession, folder: str) -> DataFrame:
    """Return clean requests with all view columns."""
    tables = star(spark, folder)
    return views.denormalize_clean(tables, tables.facts)


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ID, status, time, path and user agent of each clean request."""
    tables = star(spark, folder)
    requests = views.denormalize_clean(tables, tables.facts, ["user_agent", "url_path"])
    return requests.select("id", "status", "time", "url_path", "user_agent")


def recent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's clean requests with all view columns."""
    tables = star(spark, folder)
    return views.denormalize_clean(tables, views.filter_recent(tables.facts, AS_OF))


def recent_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's clean requests for articles."""
    tables = star(spark, folder)
    article_reads = tables.article_reads(views.filter_recent(tables.facts, AS_OF))
    return article_reads.select("id", "time", "date", "client_ip", "url_path")


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the tables and request views as temp views and profile each request view by date."""
    return views.profile_views(star(spark, folder), AS_OF)


def non_404_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count clean requests in the last week."""
    return _run_weekly_report(weekly.non_404_traffic, star(spark, folder))


def article_views(spark: SparkSession, folder: str) -> DataFrame:
    """Count clean requests for articles and their feeds in the last week."""
    return _run_weekly_report(weekly.article_views, star(spark, folder))


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's 20 most requested articles."""
    return _run_weekly_report(weekly.top_articles, star(spark, folder))


def top_articles_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three most requested articles for each date in the last week."""
    return _run_weekly_report(weekly.top_articles_by_date, star(spark, folder))


def top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's 20 most requested pages."""
    return _run_weekly_report(weekly.top_pages, star(spark, folder))


def top_referers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's 20 most common external referers."""
    return _run_weekly_report(weekly.top_referers, star(spark, folder))


def top_user_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's 20 most common user agents."""
    return _run_weekly_report(weekly.top_user_agents, star(spark, folder))


def top_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last week's 20 most common errors, by status and path."""
    return _run_weekly_report(weekly.top_errors, star(spark, folder))


def top_scanning_asns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 networks with the most scan requests in the last week."""
    return _run_weekly_report(weekly.top_scanning_asns, star(spark, folder))


def write_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all nine weekly reports and return the saved rows."""
    summary_tables = summary.write_summary(
        star(spark, folder), AS_OF, resolve_output_folder(spark, output)
    )
    return summary.build_overview(summary_tables)


def summary_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the top-articles report for each historical as-of date."""
    return summary.backfill_top_articles(
        star(spark, folder), BACKFILL_FROM, AS_OF.date()
    )
