"""Approximate analytics using fixed-size sketches, which merge map-side regardless of skew."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
)

from edgelog.operators.joins import Lookup
from edgelog.storage.scratch import materialize
from edgelog.storage.tableset import Table, TableSet
from edgelog.warehouse.star import Star

# 2^14 buckets give a standard error of 0.8%, in 16 KB for HyperLogLog and 256 KB for theta.
SKETCH_LOG_SIZE = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

_DAILY_VISITORS = Table("date date, requests bigint, visitors binary")


class VisitorSketches(TableSet):
    """Daily HyperLogLog sketches for estimating distinct visitors over any date range."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, {"daily": _DAILY_VISITORS})

    def rebuild(self, star: Star, since: date | None = None) -> None:
        """Rebuild the daily sketches from clean requests; dates before ``since`` are unchanged."""
        needs_rebuild = lit(True) if since is None else col("date") >= since
        sketch = hll_sketch_agg("client_ip", SKETCH_LOG_SIZE).alias("visitors")
        by_date = star.clean(star.timed_visits.filter(needs_rebuild)).groupBy("date")
        new_sketches = by_date.agg(count("*").alias("requests"), sketch)
        self.replace(
            "daily", self.read("daily").filter(~needs_rebuild).union(new_sketches)
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return one row of requests and estimated distinct visitors for an inclusive range."""
        return (
            self.read("daily")
            .filter(col("date").between(start_date, end_date))
            .selectExpr(
                "coalesce(sum(requests), 0) AS requests",
                "hll_sketch_estimate(hll_union_agg(visitors)) AS visitors",
            )
        )

    def rolling(self, days: int = 7) -> DataFrame:
        """Estimate distinct visitors for each date and its trailing window of ``days`` days."""
        daily = self.read("daily")
        rolling_estimates = (
            daily.withColumn(
                "date", explode(sequence("date", date_add("date", days - 1)))
            )
            .groupBy("date")
            .agg(
                hll_sketch_estimate(hll_union_agg("visitors")).alias(
                    f"visitors_{days}d"
                )
            )
        )
        daily_estimates = daily.withColumn("visitors", hll_sketch_estimate("visitors"))
        return daily_estimates.join(rolling_estimates, "date")


def latency_quantiles(star: Star) -> DataFrame:
    """Compute approximate latency quantiles per ASN; each value is an observed duration."""
    quantiles = percentile_approx(
        "response_duration_us", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    return (
        star.facts.filter("response_duration_us IS NOT NULL")
        .groupBy("asn")
        .agg(count("*").alias("requests"), quantiles.alias("at"))
        .selectExpr(
            "asn", "requests", "at[0] AS p50_us", "at[1] AS p90_us", "at[2] AS p99_us"
        )
    )


def find_heavy_hitters(
    entries: DataFrame,
    fields: Sequence[str] = ("client_ip", "url_path", "referer", "user_agent"),
    inverse_support: int = 200,
) -> DataFrame:
    """Find the values of each field that occur in at least ``1 / inverse_support`` of entries.

    A Misra-Gries pass keeps a fixed number of counters per field and has no false negatives. A
    second pass counts only its candidates, so the long tail is never shuffled and the returned
    estimates are exact counts.
    """
    summary = entries.freqItems(list(fields), support=1 / (inverse_support + 1)).toDF(
        *fields
    )
    candidates = summary.unpivot([], None, "field", "values").selectExpr(
        "field", "explode(values) AS value"
    )
    return (
        entries.select(*fields)
        .unpivot([], None, "field", "value")
        # Safe to broadcast: there are at most ``inverse_support + 1`` candidates per field.
        .join(broadcast(candidates), ["field", "value"], "semi")
        .groupBy("field", "value")
        .agg(count("*").alias("estimate"))
        .withColumn("total", entries.agg(count("*")).scalar())
        .filter(f"estimate * {inverse_support} >= total")
    )


def estimate_audience_overlap(star: Star, top_n: int = 20) -> DataFrame:
    """Estimate reader union and intersection sizes for each pair of the most requested articles."""
    facts = star.facts.filter("client_ip IS NOT NULL")
    counts = star.count_clean_by_text(facts, star.articles)
    top_paths = counts.orderBy(desc("count"), "url_path").limit(top_n)
    top_articles = materialize(star.articles.join(top_paths, "url_path", "semi"))
    reader_sketch = theta_sketch_agg("client_ip", SKETCH_LOG_SIZE).alias("readers")
    reads = star.clean(facts, Lookup(top_articles, "path_id", "inner"))
    audiences = reads.groupBy("url_path").agg(reader_sketch)
    # The collected list is bounded: one fixed-size sketch for each of the ``top_n`` articles.
    return (
        audiences.selectExpr(
            "sort_array(collect_list(struct(url_path, readers))) AS list"
        )
        .selectExpr("list", "posexplode(list) AS (position, a)")
        .selectExpr("a", "explode(slice(list, position + 2, size(list))) AS b")
        .selectExpr(
            "a.url_path AS path_a",
            "b.url_path AS path_b",
            f"""theta_sketch_estimate(theta_union(a.readers, b.readers, {SKETCH_LOG_SIZE}))
                AS either_readers""",
            "theta_sketch_estimate(theta_intersection(a.readers, b.readers)) AS both_readers",
        )
    )
