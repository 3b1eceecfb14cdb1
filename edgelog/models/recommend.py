"""Recommend articles, scored as a client's topic affinity times in-topic article popularity.

Topics are clusters of articles that co-occur in client histories more often than expected by
chance. All reads are used, and the cost is linear in their number, even for a gateway IP that
has read every article.
"""

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, greatest, lit

from edgelog.functions.clock import as_utc
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.ranking import number_rows, top_k_per_group
from edgelog.storage.scratch import Scratch, materialize
from edgelog.warehouse.star import Star

# Pseudo-count, in reads, that smooths a client's topic distribution towards the global one.
PRIOR_READS = 10
# Only this fraction of articles may be reassigned per iteration, or pairs would oscillate forever.
UPDATE_FRACTION = 0.7
# Convergence threshold: stop once an iteration improves modularity by less than this.
MIN_GAIN = 0.002


def recommend_articles(
    star: Star, cutoff: datetime, limit: int = 5, num_topics: int = 16
) -> DataFrame:
    """Return the top ``limit`` unread articles for each client with reads before ``cutoff``."""
    reads = star.article_reads(star.timed_visits.filter(col("time") < as_utc(cutoff)))
    with Scratch(reads.sparkSession) as scratch:
        reads = reads.select("client_ip", "url_path").distinct()
        reads, metrics = scratch.save_and_measure(
            reads, total=greatest(F.count("*"), lit(1))
        )
        # Use the popularity rank as the article ID.
        ranked = number_rows(
            reads.groupBy("url_path").count(), [desc("count"), "url_path"]
        )
        article_dim = materialize(
            ranked.selectExpr("rank AS article", "url_path", "count AS readers")
        )
        history = join_lookups(
            reads, Lookup(article_dim, "url_path", "inner"), spread_by=["client_ip"]
        )
        history = materialize(history.select("client_ip", "article"))
        articles = article_dim.selectExpr(
            "article", "readers", f"article % {num_topics} AS topic"
        )
        articles = _learn_topics(history, articles, metrics["total"], scratch)
        articles = materialize(number_rows(articles, ["article"], keys=["topic"]))
    candidates = _score_candidates(history, articles, limit, metrics["total"])
    candidates = candidates.join(history, ["client_ip", "article"], "anti")
    top_articles = top_k_per_group(
        candidates, ["client_ip"], limit, [desc("score"), "article"]
    )
    with_paths = join_lookups(
        top_articles, Lookup(article_dim, "article", "inner"), spread_by=["client_ip"]
    )
    return with_paths.select("client_ip", "rank", "url_path")


def _count_reads_by_client_topic(history: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the ``count`` of reads per client and ``topic``."""
    topic_lookup = Lookup(articles.select("article", "topic"), "article", "inner")
    return (
        join_lookups(history, topic_lookup, spread_by=["client_ip"])
        .groupBy("client_ip", "topic")
        .count()
    )


def _learn_topics(
    history: DataFrame, articles: DataFrame, total_reads: int, scratch: Scratch
) -> DataFrame:
    """Iteratively reassign each article to the ``topic`` most overrepresented among its readers.

    Each read contributes one vote, split across the topics of the client's other reads. This
    accounts for every pair of reads without a self-join.
    """
    modularity = -1.0
    for iteration in count():
        client_topics = _count_reads_by_client_topic(history, articles).groupBy(
            "client_ip"
        )
        client_topics = client_topics.agg(
            expr("collect_list(struct(topic, count)) mix"), expr("sum(count) n")
        )
        topic_lookup = Lookup(
            articles.selectExpr("article", "readers", "topic AS own"), "article"
        )
        client_lookup = Lookup(scratch.save(client_topics), "client_ip")
        should_update = (
            f"pmod(xxhash64(article, {iteration}), 1000) < {UPDATE_FRACTION * 1000}"
        )
        expected_votes = (
            f"readers / {total_reads} * (topic_reads - IF(topic = own, readers, 0))"
        )
        articles, metrics = scratch.save_and_measure(
            join_lookups(
                history, client_lookup, topic_lookup, spread_by=history.columns
            )
            .selectExpr("article", "readers", "own", "n", "inline(mix)")
            .groupBy("article", "readers", "own", "topic")
            .agg(expr("sum((count - IF(topic = own, 1, 0)) / n) AS votes"))
            .join(_count_reads_by_topic(articles), "topic")
            .withColumn("excess", expr(f"votes - {expected_votes}"))
            .groupBy("article", "readers", "own")
            .agg(
                expr(
                    f"IF({should_update}, max_by(topic, struct(excess, topic)), own) AS topic"
                ),
                expr(f"sum(IF(topic = own, excess, 0)) / {total_reads} AS modularity"),
            ),
            modularity=expr("coalesce(sum(modularity), 0)"),
        )
        if metrics["modularity"] < modularity + MIN_GAIN:
            return articles.select("article", "readers", "topic")
        modularity = metrics["modularity"]


def _count_reads_by_topic(articles: DataFrame) -> DataFrame:
    return broadcast(
        articles.groupBy("topic").agg(F.sum("readers").alias("topic_reads"))
    )


def _score_candidates(
    history: DataFrame, articles: DataFrame, limit: int, total_reads: int
) -> DataFrame:
    """Compute a ``score`` for every article that could rank among a client's top unread ones.

    Within a topic the score is proportional to popularity, so a client with n reads in that topic
    only needs its top n + ``limit`` articles as candidates. The same bound applies across all
    topics in which the client has no reads.
    """
    client_topics = materialize(
        _count_reads_by_client_topic(history, articles).join(
            _count_reads_by_topic(articles), "topic"
        )
    )
    prior = f"{PRIOR_READS}D / {total_reads}"
    topic_candidates = client_topics.selectExpr(
        "client_ip",
        f"count / topic_reads + {prior} AS weight",
        f"explode(transform(sequence(1, count + {limit}), rank -> struct(topic, rank))) AS place",
    )
    global_candidates = client_topics.groupBy("client_ip").agg(
        F.sum("count").alias("count")
    )
    global_candidates = global_candidates.selectExpr(
        "client_ip",
        f"{prior} AS weight",
        f"explode(sequence(1, count + {limit})) AS article",
    )
    topic_ranks = articles.selectExpr(
        "struct(topic, rank) AS place", "article", "readers"
    )
    rank_lookup = Lookup(topic_ranks, "place", "inner")
    id_lookup = Lookup(articles, "article", "inner")
    return (
        join_lookups(topic_candidates, rank_lookup, spread_by=["client_ip"])
        .unionByName(
            join_lookups(global_candidates, id_lookup, spread_by=["client_ip"]),
            allowMissingColumns=True,
        )
        .groupBy("client_ip", "article")
        .agg(expr("max(weight * readers) AS score"))
    )
