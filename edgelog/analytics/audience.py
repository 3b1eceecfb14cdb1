"""Audience analytics: sessionization, page transitions and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    trunc,
)

from edgelog.functions.clock import seconds_between
from edgelog.functions.http import is_page
from edgelog.operators.joins import Lookup, fits_broadcast, join_lookups
from edgelog.operators.sequences import (
    pair_consecutive_events,
    merge_spans,
    aggregate_to_spans,
)
from edgelog.storage.scratch import materialize
from edgelog.warehouse.star import Star

SESSION_GAP = 1800


def sessionize_requests(star: Star, gap: int = SESSION_GAP) -> DataFrame:
    """Sessionize each client's clean requests, splitting on inactivity of over ``gap`` seconds."""
    request = struct("time", "id", "path_id")
    page_lookup = Lookup(
        star.paths.filter(is_page()).selectExpr("path_id", "1 AS page"), "path_id"
    )
    events = star.clean(star.timed_visits, page_lookup).select(
        "client_ip",
        "time",
        lit(1).alias("requests"),
        coalesce("page", lit(0)).alias("pages"),
        request.alias("entry"),
        request.alias("exit"),
    )
    measures = {"requests": F.sum, "pages": F.sum, "entry": F.min, "exit": F.max}
    spans = aggregate_to_spans(events, ["client_ip"], gap, measures)
    sessions = merge_spans(spans, ["client_ip"], gap, measures).selectExpr(
        "* EXCEPT (entry, exit)",
        "entry.path_id AS entry_path",
        "exit.path_id AS exit_path",
    )
    return _resolve_path_ids(sessions, star, "entry_path", "exit_path")


def _resolve_path_ids(df: DataFrame, star: Star, *columns: str) -> DataFrame:
    """Replace the path ids in ``columns`` with their URL paths."""
    if fits_broadcast(star.paths):
        joined = df
        for column in columns:
            joined = joined.join(
                broadcast(star.paths.toDF(column, f"_{column}")), column, "left"
            )
    else:
        path_lookups = (
            Lookup(star.paths.toDF(column, f"_{column}"), column) for column in columns
        )
        joined = join_lookups(materialize(df), *path_lookups, spread_by=df.columns)
    return joined.selectExpr(
        *(f"_{c} AS {c}" if c in columns else c for c in df.columns)
    )


def reader_retention(star: Star) -> DataFrame:
    """Compute weekly retention for each cohort of first-time article readers."""
    cohort_size = F.max("readers").over(Window.partitionBy("cohort_week"))
    return (
        star.article_reads(star.timed_visits)
        .select("client_ip", trunc("date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("client_ip")))
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_later")
        )
        .agg(count("*").alias("readers"))
        .withColumn("retention", col("readers") / cohort_size)
    )


def page_transitions(star: Star, gap: int = SESSION_GAP) -> DataFrame:
    """Return the count, share and mean duration of each direct page-to-page transition."""
    page_lookup = Lookup(
        star.paths.filter(is_page()).select("path_id"), "path_id", "semi"
    )
    transitions_by_id = (
        pair_consecutive_events(
            star.clean(star.timed_visits, page_lookup), "client_ip", "id", "path_id"
        )
        .select(
            col("first.path_id").alias("from_path"),
            col("second.path_id").alias("to_path"),
            seconds_between("first.time", "second.time").alias("seconds"),
        )
        .filter(f"seconds <= {gap}")
        .groupBy("from_path", "to_path")
        .agg(count("*").alias("count"), F.sum("seconds").alias("seconds"))
    )
    transitions = materialize(
        _resolve_path_ids(transitions_by_id, star, "from_path", "to_path")
        .filter("from_path != to_path")
        .groupBy("from_path", "to_path")
        .agg(
            expr("sum(count) AS transitions"),
            expr("sum(seconds) / sum(count) mean_seconds"),
        )
    )
    outgoing = transitions.groupBy("from_path").agg(
        F.sum("transitions").alias("leaving")
    )
    return join_lookups(
        transitions, Lookup(outgoing, "from_path"), spread_by=["to_path"]
    ).selectExpr(
        "from_path",
        "to_path",
        "transitions",
        "transitions / leaving AS share",
        "mean_seconds",
    )
