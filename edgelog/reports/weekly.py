"""The nine reports in the weekly summary.

Each report takes the star schema and the facts from ``get_last_week_facts``, so all reports can
share one scan, and counts only clean requests. Rankings are ordered by count, with ties broken by
the full grouping key. Text values are truncated only for display.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from edgelog.functions.http import is_page, total
from edgelog.functions.text import label
from edgelog.operators.ranking import top_k, top_k_per_group
from edgelog.reports.views import filter_recent
from edgelog.warehouse.star import Star

TOP_ROWS = 20
TOP_ROWS_PER_DATE = 3


def get_last_week_facts(star: Star, as_of: datetime) -> DataFrame:
    """Return the facts for the last seven days, with only the columns the reports use."""
    week = filter_recent(star.facts, as_of)
    return week.select("date", "status", "asn", "path_id", "referer_id", "agent_id")


def _rank_dimension_values(
    star: Star,
    week: DataFrame,
    dimension: DataFrame,
    output_column: str,
    limit: int,
    *group_keys: str
) -> DataFrame:
    text_column = dimension.columns[1]
    counts = star.count_clean_by_text(week, dimension, *group_keys)
    top_rows = top_k(counts, limit, [desc("count"), *group_keys, text_column])
    return top_rows.select(
        "rank", *group_keys, label(text_column).alias(output_column), "count"
    )


def non_404_traffic(star: Star, week: DataFrame) -> DataFrame:
    """Count clean requests."""
    return star.count_clean(week).toDF("non_404_traffic")


def article_views(star: Star, week: DataFrame) -> DataFrame:
    """Count requests for articles and their feeds."""
    article_and_feed_paths = star.paths.filter(star.site.is_article_or_feed())
    counts = star.count_clean(week, "path_id").join(
        article_and_feed_paths, "path_id", "semi"
    )
    return counts.agg(total("count").alias("article_views"))


def top_articles(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the most requested articles."""
    return _rank_dimension_values(star, week, star.articles, "top_articles", limit)


def top_articles_by_date(
    star: Star, week: DataFrame, limit: int = TOP_ROWS_PER_DATE
) -> DataFrame:
    """Return the most requested articles for each date."""
    counts = star.count_clean_by_text(week, star.articles, "date")
    top_rows = top_k_per_group(counts, ["date"], limit, [desc("count"), "url_path"])
    return top_rows.select(
        "date", "rank", label("url_path").alias("top_articles"), "count"
    )


def top_pages(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the most requested pages of any type."""
    return _rank_dimension_values(
        star, week, star.paths.filter(is_page()), "top_page", limit
    )


def top_referers(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the external referers with the most requests."""
    external_referers = star.referers.filter(star.site.is_outside())
    return _rank_dimension_values(star, week, external_referers, "top_referer", limit)


def top_user_agents(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the most common user agents, including the empty string."""
    return _rank_dimension_values(star, week, star.agents, "top_agents", limit)


def top_errors(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the most common errors by status and path, excluding paths targeted by scanners."""
    paths = star.paths.filter(~star.site.is_ignored_error())
    return _rank_dimension_values(
        star, week.filter("status >= 400"), paths, "top_errors", limit, "status"
    )


def top_scanning_asns(star: Star, week: DataFrame, limit: int = TOP_ROWS) -> DataFrame:
    """Return the networks with the most vulnerability scans, grouping unknown ASNs together."""
    counts = star.count_clean(week, "asn", "path_id").join(
        star.scan_targets, "path_id", "semi"
    )
    scans_by_asn = counts.groupBy("asn").agg(F.sum("count").alias("count"))
    top_rows = top_k(
        scans_by_asn.join(star.networks, "asn", "left"), limit, [desc("count"), "asn"]
    )
    return top_rows.selectExpr("rank", "asn AS client_asn", "asn_name", "count")
