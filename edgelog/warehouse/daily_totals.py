"""Requests and bytes per date and path, updated incrementally without rescanning the facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from edgelog.functions.clock import utc_date
from edgelog.functions.http import total
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.merge import merge_into, make_sum_combiner
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.tableset import Table, TableSet
from edgelog.warehouse.star import Star

_KEY = ["date", "url_path"]
_TABLES = {
    "totals": Table(
        """date date, url_path string, requests bigint, response_bytes bigint,
        first_version int, last_version int""",
        "date",
    ),
    "counted_objects": Table("object_name string"),
}


class DailyTotals(TableSet):
    """Daily totals stored under ``root``, with the names of the log objects they include."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, _TABLES)

    def rebuild(self, star: Star) -> None:
        """Recompute the totals from all facts that have a timestamp and a known path."""
        totals_by_path_id = _aggregate_requests(
            star.facts.filter("time IS NOT NULL"), "path_id"
        )
        totals = make_sum_combiner(_KEY, "requests", "response_bytes")(
            totals_by_path_id.join(star.paths, "path_id")
        )
        counted_objects = self.read("counted_objects").limit(0)
        if "object_name" in star.facts.columns:
            counted_objects = star.facts.select("object_name").dropna().distinct()
        with self.transaction():
            run_concurrently(
                self.spark,
                lambda: self.replace(
                    "totals", self._stamped(totals).hint("rebalance", "date")
                ),
                lambda: self.replace("counted_objects", counted_objects),
            )

    def merge(self, entries: DataFrame) -> None:
        """Merge entries from objects not yet counted, rewriting only the affected date partitions."""
        counted_lookup = Lookup(self.read("counted_objects"), "object_name", "anti")
        new_entries = join_lookups(entries, counted_lookup, spread_by=["entry_no"])
        timestamped = new_entries.filter("request_start_time IS NOT NULL")
        increments = _aggregate_requests(
            timestamped.withColumn("date", utc_date("request_start_time")), "url_path"
        )
        with self.transaction():
            run_concurrently(
                self.spark,
                lambda: merge_into(
                    self, "totals", self._stamped(increments), _merge_totals
                ),
                lambda: self.append(
                    "counted_objects", new_entries.select("object_name").distinct()
                ),
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return all totals, each marked ``kept``, ``updated`` or ``inserted`` since ``version``."""
        change_type_sql = f"""
            CASE WHEN first_version > {version} THEN 'inserted'
                 WHEN last_version > {version} THEN 'updated' ELSE 'kept' END AS change"""
        return self.read("totals").selectExpr(
            *_KEY, "requests", "response_bytes", change_type_sql
        )

    def _stamped(self, totals: DataFrame) -> DataFrame:
        version = lit(self.version)
        return totals.withColumns({"first_version": version, "last_version": version})


def _aggregate_requests(requests: DataFrame, path_col: str) -> DataFrame:
    return requests.groupBy("date", path_col).agg(
        count("*").alias("requests"), total("response_bytes").alias("response_bytes")
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_KEY).agg(
        F.sum("requests").alias("requests"),
        F.sum("response_bytes").alias("response_bytes"),
        F.min("first_version").alias("first_version"),
        F.max("last_version").alias("last_version"),
    )
