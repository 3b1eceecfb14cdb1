"""Analytics on the site's link graph, built from clicks on internal links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from edgelog.functions.http import is_page
from edgelog.operators import graphs
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star

HOME_PAGE = "/"


def build_link_graph(star: Star) -> DataFrame:
    """Return ``src`` to ``dst`` page edges weighted by successful clicks, without self-loops."""
    origin = star.site.origin
    sources = star.referers.filter(
        col("referer").startswith(f"{origin}/") & is_page("referer")
    )
    sources = sources.selectExpr(
        "referer_id", f"substring(referer, {len(origin) + 1}) AS src"
    )
    targets = star.paths.filter(is_page()).withColumnRenamed("url_path", "dst")
    clicks = star.join(
        star.facts.filter("status IN (200, 304)"),
        Lookup(sources, "referer_id", "inner"),
        Lookup(targets, "path_id", "inner"),
    )
    edges = (
        clicks.filter("src != dst")
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    return materialize(edges)


def compute_pagerank(star: Star) -> DataFrame:
    """Return each page's incoming click count and click-weighted PageRank."""
    edges = build_link_graph(star)
    clicks = edges.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("clicks")
    )
    scores = graphs.pagerank(edges).join(clicks, "node", "left")
    return scores.selectExpr(
        "node AS url_path", "coalesce(clicks, 0) AS clicks_in", "score"
    )


def compute_click_depth(star: Star, start: str = HOME_PAGE) -> DataFrame:
    """Return each page's click depth from ``start`` and its parent on a shortest path.

    Ties between parents are broken by the smallest URL path.
    """
    edges = build_link_graph(star)
    depths = graphs.compute_hop_distances(edges, start)
    parents = (
        graphs.join_node_attribute(edges, depths, "depth")
        .filter("src_depth + 1 = dst_depth")
        .groupBy(col("dst").alias("node"))
        .agg(F.min("src").alias("via"))
    )
    return depths.join(parents, "node", "left").withColumnRenamed("node", "url_path")


def detect_article_communities(star: Star) -> DataFrame:
    """Detect communities of densely linked articles using label propagation.

    Returns one row per article with a click to or from another article: its ``community``, named
    after the member with the most such clicks; the ``community_size``; the article's ``clicks``;
    and ``inside_share``, the fraction of those clicks within the community, which is low for
    articles that bridge topics.
    """
    edges = build_link_graph(star).filter(
        star.site.is_article("src") & star.site.is_article("dst")
    )
    labels = graphs.label_propagation(edges)
    articles = materialize(
        graphs.join_node_attribute(graphs.symmetrize_edges(edges), labels, "label")
        .groupBy(col("src").alias("url_path"), col("src_label").alias("label"))
        .agg(
            F.sum("weight").alias("clicks"),
            expr(
                "sum(IF(src_label = dst_label, weight, 0)) / sum(weight) AS inside_share"
            ),
        )
    )
    communities = articles.groupBy("label").agg(
        expr("min_by(url_path, struct(-clicks, url_path)) AS community"),
        count("*").alias("community_size"),
    )
    return join_lookups(
        articles, Lookup(communities, "label"), spread_by=["url_path"]
    ).select("url_path", "community", "community_size", "clicks", "inside_share")
