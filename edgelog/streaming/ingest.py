"""Incremental ingestion of landing folders into the warehouse, and of raw log line streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    expr,
    floor,
    isnull,
    unix_seconds,
)

from edgelog.functions.clock import HOUR
from edgelog.functions.http import total
from edgelog.ingest.cleanup import Retire
from edgelog.ingest.decode import parse_lines
from edgelog.ingest.load import load_objects
from edgelog.ingest.run import RunReport, finish_run
from edgelog.ingest.screening import Outcome
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.schema import ENTRY_SCHEMA, SCHEMAS
from edgelog.sources.landing import stream_landing
from edgelog.sources.objects import UNAVAILABLE
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import Table
from edgelog.streaming.deltas import DeltaTableSpec, DeltaTables
from edgelog.streaming.sink import start_stream
from edgelog.warehouse.tables import Warehouse


def ingest_available(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    checkpoint: str,
    feeds: str | None = None,
    retire: Retire | None = None,
    commits: int = 1,
) -> RunReport:
    """Load the objects that have arrived in a landing folder since the last run, then stop.

    The checkpoint tracks batches and the warehouse tracks processed objects, so neither a replayed
    batch nor a lost checkpoint creates duplicate facts. An object with invalid content is retried
    only if it is redelivered. See ``ingest`` for the other arguments.
    """
    warehouse = Warehouse.create(spark, warehouse_root)
    outcomes = []

    def load_batch(listing: DataFrame, batch_id: int) -> None:
        # One batch is enough: even a batch replayed after a crash lists the folder's current contents.
        if outcomes:
            return
        invalid_objects = warehouse.read("rejected_objects").filter(
            col("reason") != UNAVAILABLE
        )
        candidate_objects = listing.join(
            invalid_objects, ["object_name", "delivered_at"], "anti"
        )
        with Scratch(spark) as scratch:
            outcomes.append(
                load_objects(warehouse, scratch.save(candidate_objects), commits)
            )

    start_stream(
        stream_landing(spark, landing), load_batch, checkpoint
    ).awaitTermination()
    return finish_run(warehouse, sum(outcomes, Outcome()), landing, feeds, retire)


def _merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.groupBy("object_name", "block").agg(bit_or("bits").alias("bits"))


class DecodedLines(DeltaTables):
    """Parse a stream of raw lines into typed ``entries``, routing invalid lines to ``quarantine``.

    Redelivered lines are deduplicated with no time limit: ``handled`` is a bitmap of processed
    lines, in which each batch looks up only its own files. Both output tables are partitioned by
    delivery period, whose length is fixed on the first run. A partition is compacted once batches
    stop writing to it.
    """

    TABLES = {
        "entries": Table(
            f"object_name string, line_no bigint, delivered_at timestamp, {ENTRY_SCHEMA}, period bigint",
            "period",
        ),
        "quarantine": Table(
            f"{SCHEMAS['log_lines']}, error string, period bigint", "period"
        ),
    }
    DELTAS = {
        "handled": DeltaTableSpec(
            "object_name string, block bigint, bits bigint",
            _merge_bitmaps,
            "object_name",
        )
    }
    _BLOCK, _BIT = "shiftright(line_no, 6) AS block", "shiftleft(1L, int(line_no & 63))"

    def __init__(self, spark: SparkSession, root: str, period_seconds: int = HOUR):
        super().__init__(spark, root)
        self.period_seconds = self.properties.setdefault(
            "period_seconds", period_seconds
        )

    def apply(self, batch: DataFrame) -> None:
        period = floor(unix_seconds("delivered_at") / self.period_seconds)
        decoded = parse_lines(self._unseen(batch), "delivered_at", "line").withColumns(
            {"line": expr("IF(error IS NULL, NULL, line)"), "period": period}
        )

        def append_and_compact(table: str, df: DataFrame) -> None:
            self.append(table, df.hint("rebalance", "period"))
            if metrics["periods"]:
                self.compact(table, spare=metrics["periods"])

        with Scratch(self.spark) as scratch:
            decoded, metrics = scratch.save_and_measure(
                decoded, periods=collect_set("period")
            )
            bitmaps = decoded.selectExpr(
                "object_name", self._BLOCK, f"{self._BIT} AS bits"
            )
            run_concurrently(
                self.spark,
                lambda: append_and_compact("entries", decoded.filter("error IS NULL")),
                lambda: append_and_compact(
                    "quarantine", decoded.filter("error IS NOT NULL")
                ),
                lambda: self.add("handled", _merge_bitmaps(bitmaps)),
            )

    def _unseen(self, lines: DataFrame) -> DataFrame:
        if not self.run_sizes("handled"):
            return lines
        min_name, max_name = lines.agg(
            F.min("object_name"), F.max("object_name")
        ).first()
        stored_bitmaps = self.read("handled").filter(
            col("object_name").between(min_name, max_name)
        )
        object_lookup = Lookup(
            lines.select("object_name").distinct(), "object_name", "semi"
        )
        bitmaps = _merge_bitmaps(
            join_lookups(stored_bitmaps, object_lookup, spread_by=["block"])
        )
        joined = lines.selectExpr("*", self._BLOCK).join(
            bitmaps, ["object_name", "block"], "left"
        )
        return joined.filter(f"coalesce(bits, 0) & {self._BIT} = 0").select(
            *lines.columns
        )

    def result(self) -> DataFrame:
        """Return entry and quarantine counts, total bytes and the latest start time per file."""
        lines = self.read("entries").unionByName(
            self.read("quarantine"), allowMissingColumns=True
        )
        return lines.groupBy("object_name").agg(
            count_if(isnull("error")).alias("entries"),
            count("error").alias("quarantined"),
            total("response_bytes").alias("response_bytes"),
            F.max("request_start_time").alias("latest_start"),
        )
