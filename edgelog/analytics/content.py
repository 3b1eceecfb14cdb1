"""Content analytics: trending and related articles, broken links and referral traffic."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    regexp_extract,
    size,
    try_divide,
)

from edgelog.functions.clock import as_utc
from edgelog.functions.text import ascii_lower
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.ranking import number_rows, top_k_per_group
from edgelog.reports.views import WEEK, filter_by_start_time
from edgelog.site import NOT_FOUND
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star


def trending_articles(star: Star, as_of: datetime) -> DataFrame:
    """Rank articles by their week-over-week increase in clean request count."""
    week_start = as_utc(as_of) - WEEK
    facts = filter_by_start_time(star.facts, week_start - WEEK, as_of)
    facts = facts.withColumn("current", col("time") > week_start)
    weekly_counts = (
        star.count_clean_by_text(facts, star.articles, "current")
        .groupBy("url_path")
        .agg(
            expr("sum(IF(current, count, 0)) AS this_week"),
            expr("sum(IF(current, 0, count)) AS last_week"),
        )
        .withColumn("growth", try_divide("this_week", "last_week"))
    )
    return number_rows(weekly_counts, [expr("last_week - this_week"), "url_path"])


def related_articles(
    star: Star, limit: int = 5, min_readers: int = 2, max_articles: int = 100
) -> DataFrame:
    """Return the top related articles for each article, ranked by shared readers.

    Clients that read more than ``max_articles`` are excluded as crawlers or gateways, which carry
    no preference signal. Detecting them needs only ``max_articles + 1`` articles, so the collected
    lists are capped at that size.
    """
    article_id = F.min("path_id").over(Window.partitionBy("url_path"))
    articles = materialize(star.articles.withColumn("article", article_id))
    article_lookup = Lookup(articles.drop("url_path"), "path_id", "inner")
    reads = star.clean(star.facts.filter("client_ip IS NOT NULL"), article_lookup)
    reads = reads.select("client_ip", "article").distinct()
    cooccurrences = materialize(
        top_k_per_group(reads, ["client_ip"], max_articles + 1, ["article"])
        .groupBy("client_ip")
        .agg(collect_list("article").alias("articles"))
        .filter(size("articles").between(2, max_articles))
        .selectExpr("articles", "explode(articles) AS article")
        .selectExpr("article", "explode(articles) AS related")
        .filter("article != related")
        .groupBy("article", "related")
        .agg(count("*").alias("shared_readers"))
        .filter(col("shared_readers") >= min_readers)
    )
    paths = articles.select("path_id", "url_path")
    pairs = join_lookups(
        cooccurrences,
        Lookup(paths.toDF("article", "url_path"), "article"),
        Lookup(paths.toDF("related", "related_path"), "related"),
        spread_by=["article", "related"],
    )
    ranked = top_k_per_group(
        pairs, ["url_path"], limit, [desc("shared_readers"), "related_path"]
    )
    return ranked.select("url_path", "rank", "related_path", "shared_readers")


def broken_links(star: Star) -> DataFrame:
    """Aggregate 404s by referer and path, including when each path last returned a 200."""
    served = (
        star.facts.filter("status = 200")
        .groupBy("path_id")
        .agg(F.max("time").alias("time"))
    )
    last_served = (
        F.max("time").over(Window.partitionBy("url_path")).alias("last_served")
    )
    paths = star.paths.join(served, "path_id", "left").select(
        "path_id", "url_path", last_served
    )
    not_found_requests = star.join(
        star.facts.filter(col("status") == NOT_FOUND),
        Lookup(star.referers.filter("referer != ''"), "referer_id", "inner"),
        Lookup(materialize(paths), "path_id", "inner"),
    )
    return not_found_requests.groupBy("referer", "url_path").agg(
        count("*").alias("requests"),
        count_distinct("client_ip").alias("clients"),
        F.max("time").alias("last_seen"),
        star.site.is_own().alias("internal"),
        F.max("last_served").alias("last_served"),
    )


def referer_hosts(star: Star) -> DataFrame:
    """Aggregate clean requests by external referer host, including each host's top path."""
    host = ascii_lower(
        regexp_extract("referer", r"(?i)\Ahttps?://([^/?#:]*)", 1)
    ).alias("host")
    hosts = (
        star.referers.filter(~star.site.is_own())
        .select("referer_id", host)
        .filter("host != ''")
    )
    referrals = star.clean(
        star.facts, Lookup(hosts, "referer_id", "inner"), Lookup(star.paths, "path_id")
    )
    request_counts = referrals.groupBy("host", "url_path", "client_ip").count()
    totals = request_counts.groupBy("host").agg(
        F.sum("count").alias("requests"), count_distinct("client_ip").alias("clients")
    )
    # A null path gets a count of zero, so it ranks first only if the host has no known paths.
    by_path = request_counts.groupBy("host", col("url_path").alias("top_path")).agg(
        expr("sum(IF(url_path IS NULL, 0, count)) AS top_path_requests")
    )
    top_paths = top_k_per_group(
        by_path, ["host"], 1, [desc("top_path_requests"), "top_path"]
    )
    return totals.join(top_paths.drop("rank"), "host")
