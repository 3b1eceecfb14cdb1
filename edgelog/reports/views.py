"""Denormalized request views and the filters layered on them."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from edgelog.functions.clock import as_utc
from edgelog.operators.joins import Lookup, prepare_for_auto_broadcast
from edgelog.schema import STAR_TABLES
from edgelog.site import NOT_FOUND, Site
from edgelog.warehouse.star import Star

WEEK = timedelta(days=7)
TEXT_COLUMNS = ("url_path", "referer", "user_agent", "asn_name")

_VIEW_COLUMNS = (
    "status",
    "client_ip",
    "ipv6",
    "http2",
    "asn AS client_asn",
    "asn_name",
    "cache_state",
    "response_bytes AS size",
    "time",
    "response_duration_us / 1e6 AS duration",
    "url_path",
    "referer",
    "user_agent",
    "date",
)


def _build_dimension_lookups(star: Star, text_columns: Sequence[str]) -> list[Lookup]:
    dimension_by_column = dict(
        zip(TEXT_COLUMNS, ("paths", "referers", "agents", "networks"))
    )
    tables = [getattr(star, dimension_by_column[column]) for column in text_columns]
    return [Lookup(table, table.columns[0]) for table in tables]


def denormalize(
    star: Star, facts: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Join facts to their dimensions and return ``id`` and the view columns.

    A null or unmatched foreign key yields a null text value. Spark cannot prune joins to unused
    dimensions, so request only the ``text_columns`` you need.
    """
    columns = [
        column
        for column in _VIEW_COLUMNS
        if column in text_columns or column not in TEXT_COLUMNS
    ]
    return star.join(facts, *_build_dimension_lookups(star, text_columns)).selectExpr(
        "id", *columns
    )


def drop_probes(requests: DataFrame, site: Site) -> DataFrame:
    """Filter out the site's own monitoring and link checks, and requests with a null user agent."""
    return requests.filter(~site.is_probe())


def drop_spam(requests: DataFrame, site: Site) -> DataFrame:
    """Filter out 404s, spoofed user agents, and requests with a null status or user agent."""
    return requests.filter(_is_not_spam(site))


def denormalize_clean(
    star: Star, facts: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Denormalize facts, excluding probes and spam.

    404s are filtered out before the join. Otherwise, when a dimension is only partially broadcast,
    their dimension rows would displace those that the result needs.
    """
    requests = denormalize(star, facts.filter(col("status") != NOT_FOUND), text_columns)
    return drop_spam(drop_probes(requests, star.site), star.site)


def _is_not_spam(site: Site) -> Column:
    return (col("status") != NOT_FOUND) & ~site.is_spoofed()


def _is_after(cutoff: datetime) -> Column:
    return (col("time") > as_utc(cutoff)) & (col("date") >= as_utc(cutoff).date())


def filter_by_start_time(
    requests: DataFrame, start: datetime, end: datetime | None = None
) -> DataFrame:
    """Keep requests with a start time between ``start`` (exclusive) and ``end`` (inclusive).

    The ``date`` predicates are logically redundant but enable partition pruning.
    """
    requests = requests.filter(_is_after(start))
    if end is None:
        return requests
    end = as_utc(end)
    return requests.filter((col("time") <= end) & (col("date") <= end.date()))


def filter_recent(
    requests: DataFrame, as_of: datetime, lookback: timedelta = WEEK
) -> DataFrame:
    """Keep requests that started after ``as_of - lookback``, including any later than ``as_of``."""
    return filter_by_start_time(requests, as_utc(as_of) - lookback)


def _build_view_filters(site: Site, as_of: datetime) -> dict[str, Column]:
    """Map each view name to the predicate it applies on top of the previous view."""
    return {
        "reqs": lit(True),
        "alltime_allreq": ~site.is_probe(),
        "alltime": _is_not_spam(site),
        "r": _is_after(as_utc(as_of) - WEEK),
        "recent_articles": site.is_article(),
    }


def register_views(star: Star, as_of: datetime, salted: bool = False) -> list[str]:
    """Register the warehouse tables and request views as temp views; return the request view names.

    Besides the six tables there are five views with the same schema, each filtering the previous
    one. By default they use plain joins, so registering them scans no facts and adaptive query
    execution handles skew in the rows each query reads. For full-history queries, set ``salted``
    to sample the facts up front and salt their hot keys.
    """
    for name in STAR_TABLES:
        star.table(name).createOrReplaceTempView(name)
    if salted:
        view = star.join(star.facts, *_build_dimension_lookups(star, TEXT_COLUMNS))
    else:
        view = star.facts
        for lookup in _build_dimension_lookups(star, TEXT_COLUMNS):
            view = view.join(
                prepare_for_auto_broadcast(lookup.table), lookup.key, lookup.how
            )
    view = view.selectExpr(*_VIEW_COLUMNS)
    view_filters = _build_view_filters(star.site, as_of)
    for name, condition in view_filters.items():
        view = view.filter(condition)
        view.createOrReplaceTempView(name)
    return list(view_filters)


def run_sql(
    star: Star, as_of: datetime, statement: str, salted: bool = False
) -> DataFrame:
    """Run a Spark SQL statement against the tables and views from ``register_views``."""
    register_views(star, as_of, salted)
    return star.facts.sparkSession.sql(statement)


def profile_views(star: Star, as_of: datetime) -> DataFrame:
    """Count requests and distinct paths, referers and network names per view and date.

    The views are nested, so one scan of the base view is enough. Each row is tagged with its depth
    (the number of views that contain it), and counts are exploded per view only after aggregation.
    Each distinct value takes the maximum depth of its requests, so it is shuffled only once.
    """
    spark = star.facts.sparkSession
    view_names = register_views(star, as_of, salted=True)
    depth = lit(0)
    for condition in reversed(_build_view_filters(star.site, as_of).values()):
        depth = when(condition, depth + 1).otherwise(0)
    statement = """
        WITH texts AS (
            SELECT date, kind, text, max(depth) AS depth, count_if(kind = 3) AS requests
            FROM {tagged}
            LATERAL VIEW stack(4, 0, url_path, 1, referer, 2, asn_name, 3, string(depth))
                AS kind, text
            GROUP BY date, kind, text
        ), depths AS (
            SELECT date, depth, sum(requests) AS requests,
                   count(text) FILTER (WHERE kind = 0) AS paths,
                   count(text) FILTER (WHERE kind = 1) AS referers,
                   count(text) FILTER (WHERE kind = 2) AS asn_names
            FROM texts
            GROUP BY ALL
        )
        SELECT view_name, date, sum(requests) AS requests, sum(paths) AS paths,
               sum(referers) AS referers, sum(asn_names) AS asn_names
        FROM depths
        LATERAL VIEW explode(slice(split({names}, ' '), 1, depth)) AS view_name
        GROUP BY ALL"""
    tagged_requests = spark.table(view_names[0]).withColumn("depth", depth)
    return spark.sql(statement, tagged=tagged_requests, names=" ".join(view_names))
