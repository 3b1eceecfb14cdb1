"""Classify user agents into families that identify the same software across versions and platforms.

A user-agent string lists several products. Versions, comments, and engine and platform tokens are
stripped, and agents are grouped by the remaining products. Each group is named after its most
specific product: non-compatibility tokens take priority, and among those the one that appears in
the fewest groups is chosen.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    transform,
)

from edgelog.functions.text import ascii_lower
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star

UNKNOWN_FAMILY = "(unknown)"
# Engine, platform and generic tokens that do not identify the client software.
IGNORED_PRODUCTS = (
    """applewebkit build debian fedora gecko khtml mobile mozilla presto trident ubuntu
                 version""".split()
)
# Maps platform-specific browser tokens to canonical names.
ALIASES = {
    "crios": "chrome",
    "edg": "edge",
    "edga": "edge",
    "edgios": "edge",
    "fxios": "firefox",
    "opr": "opera",
    "opios": "opera",
}
# Browser tokens that other clients include for compatibility, from least to most common.
COMPATIBILITY_PRODUCTS = ("firefox", "chrome", "safari")

_URL_PATTERN = r"\+?https?://[^\s;)]*"
# Matches a product name and version. Multi-word names are allowed only at the start of the string.
_PRODUCT_PATTERN = (
    r"(\A\s*\p{L}[\p{L}\d ._-]*+|(?<![\p{L}\d._-])\p{L}[\p{L}\d._-]*+)/v?\d"
)
_COMMENT_OR_VERSION_PATTERN = r"\([^)]*\)?|/?\bv?\d\S*"


def classify_user_agents(star: Star) -> DataFrame:
    """Return one row per user-agent string with its ``family``, request count and family totals."""
    agents = star.agents.withColumn(
        "text", regexp_replace(ascii_lower("user_agent"), _URL_PATTERN, "")
    )
    agents = agents.selectExpr(
        "agent_id",
        "user_agent",
        f"transform(regexp_extract_all(text, r'{_PRODUCT_PATTERN}'), name -> trim(name)) AS products",
        rf"trim(regexp_replace(text, r'(?:{_COMMENT_OR_VERSION_PATTERN}|\s)++', ' ')) AS bare_name",
    )
    aliases = map_from_arrays(lit(list(ALIASES)), lit(list(ALIASES.values())))
    products = transform("products", lambda name: coalesce(aliases[name], name))
    agents = agents.withColumn(
        "products", array_except(products, lit(IGNORED_PRODUCTS))
    )
    request_counts = star.facts.groupBy("agent_id").agg(count("*").alias("requests"))
    agents = materialize(
        agents.join(request_counts, "agent_id", "left").fillna({"requests": 0})
    )

    product_lookup = Lookup(
        materialize(_select_most_specific_products(agents)), "products"
    )
    family_expr = (
        f"coalesce(product, nullif(bare_name, ''), '{UNKNOWN_FAMILY}') AS family"
    )
    classified = join_lookups(agents, product_lookup, spread_by=["agent_id"])
    classified = materialize(
        classified.selectExpr("agent_id", "user_agent", family_expr, "requests")
    )
    family_totals = classified.groupBy("family").agg(
        count("*").alias("family_agents"), F.sum("requests").alias("family_requests")
    )
    return join_lookups(
        classified, Lookup(family_totals, "family"), spread_by=["agent_id"]
    ).select(*classified.columns, "family_agents", "family_requests")


def _select_most_specific_products(agents: DataFrame) -> DataFrame:
    """Select the most specific ``product`` per ``products`` array, taking the last on a tie."""
    combinations = agents.select("products").distinct()
    exploded = combinations.selectExpr(
        "products", "posexplode(products) AS (position, product)"
    )
    product_counts = Lookup(exploded.groupBy("product").count(), "product")
    return (
        join_lookups(exploded, product_counts, spread_by=["products"])
        .withColumn(
            "borrowed",
            array_position(lit(list(COMPATIBILITY_PRODUCTS)), col("product")),
        )
        .groupBy("products")
        .agg(expr("min_by(product, struct(borrowed, count, -position)) AS product"))
    )
