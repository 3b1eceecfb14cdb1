"""Reporting interface to the star schema.

Facts hold foreign keys, and each string is stored once in a dimension. Reports therefore match
patterns against dimensions, filter and count facts by id, and join in strings as late as possible.
"""

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from edgelog.functions.clock import utc_date
from edgelog.functions.http import total
from edgelog.operators.joins import (
    Lookup,
    fits_broadcast,
    join_lookups,
    prepare_for_auto_broadcast,
    join_lookups_partial_broadcast,
)
from edgelog.site import NOT_FOUND, Site
from edgelog.sources.tables import read_table
from edgelog.storage.scratch import materialize


class Star:
    """A site's fact and dimension tables, with columns aliased so that join keys share a name.

    ``table(name)`` returns a table with its stored schema.
    """

    def __init__(self, table: Callable[[str], DataFrame], site: Site):
        self.table = cache(table)
        self.site = site

    @classmethod
    def from_export(cls, spark: SparkSession, export_dir: str, site: Site) -> "Star":
        """Read the star schema from a directory of exported tables."""
        return cls(partial(read_table, spark, export_dir), site)

    @cached_property
    def facts(self) -> DataFrame:
        """Request facts with ``status``, ``time``, UTC ``date`` and ``*_id`` foreign keys."""
        requests_df = self.table("requests")
        if "date" not in requests_df.columns:
            requests_df = requests_df.withColumn("date", utc_date("request_start_time"))
        return requests_df.withColumnsRenamed(
            {
                "response_status": "status",
                "request_start_time": "time",
                "url_path": "path_id",
                "referer": "referer_id",
                "user_agent": "agent_id",
            }
        )

    @cached_property
    def timed_visits(self) -> DataFrame:
        """Facts with non-null ``client_ip`` and ``time``, for building per-client timelines."""
        return self.facts.filter("client_ip IS NOT NULL AND time IS NOT NULL")

    @cached_property
    def addresses(self) -> DataFrame:
        """Client IP dimension: ``client_ip`` (the surrogate key) and ``address``."""
        return self.table("client_ips").selectExpr(
            "id AS client_ip", "coalesce(ipv4, ipv6) AS address"
        )

    @cached_property
    def paths(self) -> DataFrame:
        """URL path dimension: ``path_id`` and ``url_path``."""
        return self.table("paths").selectExpr("id AS path_id", "path AS url_path")

    @cached_property
    def referers(self) -> DataFrame:
        """Referer dimension: ``referer_id`` and ``referer``."""
        return self.table("referers").selectExpr("id AS referer_id", "referer")

    @cached_property
    def agents(self) -> DataFrame:
        """User agent dimension: ``agent_id`` and ``user_agent``."""
        return self.table("user_agents").selectExpr("id AS agent_id", "user_agent")

    @cached_property
    def networks(self) -> DataFrame:
        """Autonomous system dimension: ``asn`` and ``asn_name``."""
        return self.table("autonomous_systems").selectExpr("asn", "name AS asn_name")

    @cached_property
    def articles(self) -> DataFrame:
        """The rows of ``paths`` that are articles."""
        return self.paths.filter(self.site.is_article())

    @cached_property
    def scan_targets(self) -> DataFrame:
        """The rows of ``paths`` that only vulnerability scanners request."""
        return self.paths.filter(self.site.is_scan_target())

    def join(self, facts_df: DataFrame, *lookups: Lookup) -> DataFrame:
        """Join lookups to facts, avoiding a full shuffle of the facts and skew from hot keys."""
        return join_lookups_partial_broadcast(facts_df, *lookups, spread_by=["id"])

    def clean(self, facts_df: DataFrame, *lookups: Lookup) -> DataFrame:
        """Filter to facts with a non-404 status and a genuine user agent, then join lookups."""
        non_404_df = facts_df.filter(col("status") != NOT_FOUND)
        return self.join(
            non_404_df, Lookup(self._genuine_agents, "agent_id", "semi"), *lookups
        )

    def count_clean(self, facts_df: DataFrame, *keys: str) -> DataFrame:
        """Return the ``count`` of clean facts per ``keys`` without shuffling raw fact rows.

        If the user agents are too large to broadcast, facts are pre-aggregated by agent.
        """
        non_404_df = facts_df.filter(col("status") != NOT_FOUND)
        if self._few_agents:
            genuine_df = non_404_df.join(
                broadcast(self._genuine_agents), "agent_id", "semi"
            )
            return genuine_df.groupBy(*keys).count()
        agent_counts_df = materialize(
            non_404_df.groupBy(*dict.fromkeys([*keys, "agent_id"])).count()
        )
        agent_lookup = Lookup(self._genuine_agents, "agent_id", "semi")
        genuine_df = join_lookups(
            agent_counts_df, agent_lookup, spread_by=agent_counts_df.columns
        )
        return genuine_df.groupBy(*keys).agg(total("count").alias("count"))

    def count_clean_by_text(
        self, facts_df: DataFrame, dimension_df: DataFrame, *keys: str
    ) -> DataFrame:
        """Count clean facts by ``keys`` and the text column of an (id, text) dimension.

        Facts with no matching dimension row are dropped. Pre-aggregating by id gives the join one
        row per id and key, so hot keys cause no skew.
        """
        id_column, text_column = dimension_df.columns
        counts_df = self.count_clean(facts_df, *keys, id_column)
        counts_df = counts_df.join(prepare_for_auto_broadcast(dimension_df), id_column)
        return counts_df.groupBy(*keys, text_column).agg(F.sum("count").alias("count"))

    @cached_property
    def _genuine_agents(self) -> DataFrame:
        return self.agents.filter(self.site.is_genuine()).select("agent_id")

    @cached_property
    def _few_agents(self) -> bool:
        return fits_broadcast(self._genuine_agents)

    def article_reads(self, facts_df: DataFrame) -> DataFrame:
        """Filter to clean article requests and add their ``url_path``."""
        return self.clean(facts_df, Lookup(self.articles, "path_id", "inner"))
