"""Streaming audience analytics: top articles, visitor sessions and new referers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_from_unix_date,
    desc,
    struct,
    unix_date,
)

from edgelog.analytics.audience import SESSION_GAP
from edgelog.functions.clock import utc_date
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.operators.ranking import top_k_per_group
from edgelog.operators.sequences import merge_spans, aggregate_to_spans
from edgelog.reports.weekly import TOP_ROWS_PER_DATE
from edgelog.site import Site
from edgelog.storage.merge import rewrite_partitions, make_sum_combiner
from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import Table
from edgelog.streaming.deltas import DeltaTableSpec, DeltaTables
from edgelog.streaming.entries import clean, select_timestamped_entries

_VISITOR_KEYS = ("client_ip", "user_agent")
_SESSION_MEASURES = {"requests": F.sum, "response_bytes": F.sum}


class TopArticles(DeltaTables):
    """The most requested articles per date, re-ranked whenever that date's counts change."""

    TABLES = {
        "ranking": Table("date date, rank int, url_path string, count bigint", "date")
    }
    DELTAS = {
        "counts": DeltaTableSpec(
            "day int, url_path string, count bigint",
            make_sum_combiner(["day", "url_path"], "count"),
            "day",
        )
    }

    def __init__(
        self, spark: SparkSession, root: str, site: Site, limit: int = TOP_ROWS_PER_DATE
    ):
        super().__init__(spark, root)
        self.site, self.limit = site, limit

    def prepare(self, stream: DataFrame) -> DataFrame:
        article_views = clean(stream, self.site).filter(self.site.is_article())
        return article_views.select(
            unix_date(utc_date("time")).alias("day"), "url_path"
        )

    def apply(self, batch: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            counts, metrics = scratch.save_and_measure(
                batch.groupBy("day", "url_path").count(),
                days=collect_set("day"),
                dates=collect_set(date_from_unix_date("day").cast("string")),
            )
            self.add("counts", counts)
        daily_totals = self.current("counts", col("day").isin(list(metrics["days"])))
        ranking = top_k_per_group(
            daily_totals, ["day"], self.limit, [desc("count"), "url_path"]
        )
        ranking = ranking.withColumn("date", date_from_unix_date("day"))
        rewrite_partitions(self, "ranking", ranking, metrics["dates"])

    def result(self) -> DataFrame:
        return self.read("ranking")


def _merge_sessions(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, _VISITOR_KEYS, SESSION_GAP, _SESSION_MEASURES)


class Sessions(DeltaTables):
    """Sessions per client IP and user agent. A late entry that bridges two sessions merges them."""

    DELTAS = {
        "sessions": DeltaTableSpec(
            """client_ip string, user_agent string, started_at timestamp, ended_at timestamp,
            requests bigint, response_bytes bigint""",
            _merge_sessions,
            "ended_at",
        )
    }

    def __init__(self, spark: SparkSession, root: str, site: Site):
        super().__init__(spark, root)
        self.site = site

    def prepare(self, stream: DataFrame) -> DataFrame:
        entries = clean(stream, self.site)
        return entries.selectExpr(
            *_VISITOR_KEYS, "time", "1L AS requests", "response_bytes"
        )

    def apply(self, batch: DataFrame) -> None:
        spans = aggregate_to_spans(batch, _VISITOR_KEYS, SESSION_GAP, _SESSION_MEASURES)
        self.add("sessions", _merge_sessions(spans))

    def result(self) -> DataFrame:
        return self.current("sessions")


def _aggregate_first_seen(referers: DataFrame) -> DataFrame:
    first_request = F.min(struct("first_seen", "first_path")).alias("first")
    aggregated = referers.groupBy("referer").agg(
        first_request, F.sum("requests").alias("requests")
    )
    return aggregated.select("referer", "first.*", "requests")


class NewReferers(DeltaTables):
    """External referers that are not in ``known``, with the first request from each."""

    DELTAS = {
        "referers": DeltaTableSpec(
            "referer string, first_seen timestamp, first_path string, requests bigint",
            _aggregate_first_seen,
            "referer",
        )
    }

    def __init__(self, spark: SparkSession, root: str, site: Site, known: DataFrame):
        super().__init__(spark, root)
        self.site, self.known = site, known

    def prepare(self, stream: DataFrame) -> DataFrame:
        external_referrals = select_timestamped_entries(stream).filter(
            self.site.is_outside()
        )
        return external_referrals.selectExpr(
            "referer", "time AS first_seen", "url_path AS first_path", "1L AS requests"
        )

    def apply(self, batch: DataFrame) -> None:
        with Scratch(self.spark) as scratch:
            batch_referers = scratch.save(_aggregate_first_seen(batch))
            # Semi-join the dimension to the batch first to avoid shuffling all of it every batch.
            batch_lookup = Lookup(batch_referers.select("referer"), "referer", "semi")
            known_referers = join_lookups(
                self.known, batch_lookup, spread_by=["referer"]
            )
            self.add("referers", batch_referers.join(known_referers, "referer", "anti"))

    def result(self) -> DataFrame:
        return self.current("referers")
