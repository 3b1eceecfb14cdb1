"""Write, read and backfill the weekly summary."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, date_add, desc, explode, sequence

from edgelog.functions.clock import DAY, utc_date
from edgelog.operators.ranking import top_k_per_group
from edgelog.reports import weekly
from edgelog.reports.views import WEEK, filter_by_start_time
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.tableset import Table, TableSet
from edgelog.warehouse.star import Star


@dataclass(frozen=True)
class Report:
    """A report's builder, table schema, and SQL expressions mapping its rows to the overview."""

    build: Callable[[Star, DataFrame], DataFrame]
    schema: str
    label: str = "CAST(NULL AS string)"
    row_no: str = "rank"
    count: str = "count"

    @property
    def name(self) -> str:
        """The report name, also used as its table name."""
        return self.build.__name__

    def in_reading_order(self, summary: TableSet) -> DataFrame:
        """Read the saved report, sorted by date descending and rank ascending where present."""
        df = summary.read(self.name)
        sort_exprs = {"date": desc("date"), "rank": asc("rank")}
        order_by = [expr for column, expr in sort_exprs.items() if column in df.columns]
        return df.orderBy(*order_by) if order_by else df


REPORTS = (
    Report(
        weekly.non_404_traffic,
        "non_404_traffic bigint",
        row_no="1",
        count="non_404_traffic",
    ),
    Report(
        weekly.article_views, "article_views bigint", row_no="1", count="article_views"
    ),
    Report(
        weekly.top_articles,
        "rank int, top_articles string, count bigint",
        "top_articles",
    ),
    Report(
        weekly.top_articles_by_date,
        "date date, rank int, top_articles string, count bigint",
        "top_articles",
        row_no="row_number() OVER (ORDER BY date DESC, rank)",
    ),
    Report(weekly.top_pages, "rank int, top_page string, count bigint", "top_page"),
    Report(
        weekly.top_referers, "rank int, top_referer string, count bigint", "top_referer"
    ),
    Report(
        weekly.top_user_agents,
        "rank int, top_agents string, count bigint",
        "top_agents",
    ),
    Report(
        weekly.top_errors,
        "rank int, status bigint, top_errors string, count bigint",
        "top_errors",
    ),
    Report(
        weekly.top_scanning_asns,
        "rank int, client_asn bigint, asn_name string, count bigint",
        "asn_name",
    ),
)

_DETAIL_COLUMN_TYPES = {"date": "date", "status": "bigint", "client_asn": "bigint"}


def open_summary(spark: SparkSession, folder: str) -> TableSet:
    """Open the saved summary, which has one table per report."""
    return TableSet(
        spark, folder, {report.name: Table(report.schema) for report in REPORTS}
    )


def write_summary(star: Star, as_of: datetime, folder: str) -> TableSet:
    """Compute all reports from one scan of the week's facts and atomically replace the summary."""
    week = weekly.get_last_week_facts(star, as_of).persist()
    summary = open_summary(week.sparkSession, folder)

    def write_report(report: Report) -> None:
        summary.replace(report.name, report.build(star, week))

    try:
        week.count()
        with summary.transaction():
            run_concurrently(
                summary.spark, *(partial(write_report, report) for report in REPORTS)
            )
            summary.properties.update(as_of=as_of.isoformat(), site=star.site.domain)
    finally:
        week.unpersist()
    return summary


def build_overview(summary: TableSet) -> DataFrame:
    """Union all saved reports, numbering each report's rows in display order."""
    report_dfs = []
    for report in REPORTS:
        df = summary.read(report.name)
        detail_exprs = [
            name if name in df.columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in _DETAIL_COLUMN_TYPES.items()
        ]
        report_dfs.append(
            df.selectExpr(
                f"'{report.name}' AS report",
                f"{report.row_no} AS row_no",
                f"{report.label} AS label",
                *detail_exprs,
                f"{report.count} AS count",
            )
        )
    return reduce(DataFrame.union, report_dfs)


def backfill_top_articles(
    star: Star, start_date: date, end_date: date, limit: int = weekly.TOP_ROWS
) -> DataFrame:
    """Compute weekly top articles as of each UTC midnight from ``start_date`` to ``end_date``.

    Facts are scanned once and aggregated by day. Each day's counts are then exploded into the
    seven rolling weekly windows that contain that day.
    """
    start = datetime.combine(start_date, time()) - WEEK
    end = datetime.combine(end_date, time())
    facts = filter_by_start_time(star.facts, start, end)
    # Windows are end-inclusive: a request at exactly midnight belongs to the week that ends then.
    facts = facts.withColumn("next_midnight", utc_date("time", shift_seconds=DAY - 1))
    window_ends = explode(
        sequence("next_midnight", date_add("next_midnight", WEEK.days - 1))
    )
    counts = (
        star.count_clean_by_text(facts, star.articles, "next_midnight")
        .withColumn("as_of", window_ends)
        .filter(col("as_of").between(start_date, end_date))
        .groupBy("as_of", "url_path")
        .agg(F.sum("count").alias("count"))
    )
    totals = counts.groupBy("as_of").agg(F.sum("count").alias("week_total"))
    top_rows = top_k_per_group(counts, ["as_of"], limit, [desc("count"), "url_path"])
    return top_rows.join(totals, "as_of").select(
        "as_of", "rank", "url_path", "count", "week_total"
    )
