"""Scheduled jobs that load pending objects and optionally report on the result."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgelog.ingest.cleanup import Retire, retire_loaded_objects
from edgelog.ingest.load import load_objects
from edgelog.ingest.screening import Outcome
from edgelog.networks.naming import NamingResult, try_resolve_network_names
from edgelog.reports.summary import write_summary
from edgelog.site import Site
from edgelog.sources.landing import read_landing
from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import TableSet
from edgelog.warehouse.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Results of one run. ``naming`` is None if no feeds were given or name resolution failed."""

    outcome: Outcome
    failed_removals: int
    naming: NamingResult | None


def ingest(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    feeds: str | None = None,
    retire: Retire | None = None,
    commits: int = 1,
) -> RunReport:
    """Load all pending objects from a landing area, then resolve network names.

    An invalid or unreadable object does not fail the run: it is left in place and the reason is
    recorded in ``rejected_objects``. ``feeds`` is the directory of saved registry responses and
    drop lists. Loaded objects stay in the landing area unless ``retire`` is given, and are never
    reloaded. ``commits`` splits a large backlog into that many loads.
    """
    warehouse = Warehouse.create(spark, warehouse_root)
    with Scratch(spark) as scratch:
        outcome = load_objects(
            warehouse, read_landing(spark, landing, scratch), commits
        )
    return finish_run(warehouse, outcome, landing, feeds, retire)


def finish_run(
    warehouse: Warehouse,
    outcome: Outcome,
    landing: str,
    feeds: str | None,
    retire: Retire | None,
) -> RunReport:
    """Run the post-commit steps. Object removal and name resolution failures are non-fatal."""
    counts = outcome.ok, outcome.errors, outcome.redelivered
    log.info("objects: %d loaded, %d rejected, %d delivered again", *counts)
    failed_removals = 0
    if retire is not None:
        with Scratch(warehouse.spark) as scratch:
            landing_objects = read_landing(warehouse.spark, landing, scratch)
            failed_removals = retire_loaded_objects(warehouse, landing_objects, retire)
    naming = None if feeds is None else try_resolve_network_names(warehouse, feeds)
    return RunReport(outcome, failed_removals, naming)


def refresh(
    spark: SparkSession,
    landing: str,
    warehouse_root: str,
    feeds: str | None,
    site: Site,
    as_of: datetime,
    summary_dir: str,
    retire: Retire | None = None,
    commits: int = 1,
) -> tuple[RunReport, TableSet]:
    """Run ``ingest``, then write the weekly summary from the committed warehouse state."""
    report = ingest(spark, landing, warehouse_root, feeds, retire, commits)
    return report, write_summary(
        Warehouse(spark, warehouse_root).star(site), as_of, summary_dir
    )


def build_run_metrics(
    report: RunReport, summary: TableSet, landing: str, warehouse_root: str
) -> DataFrame:
    """Build a single row of monitoring metrics for a refresh that has just finished.

    Includes object and network lookup counts, the summary's two totals, and ``still_waiting``:
    the number of landing objects whose names have never been loaded.
    """
    spark = summary.spark
    outcome = report.outcome
    naming = report.naming or NamingResult()
    loaded = Warehouse(spark, warehouse_root).read("loaded_objects")
    with Scratch(spark) as scratch:
        pending_count = (
            read_landing(spark, landing, scratch)
            .join(loaded, "object_name", "anti")
            .count()
        )
    counts = {
        "loaded": outcome.ok,
        "rejected": outcome.errors,
        "redelivered": outcome.redelivered,
        "still_waiting": pending_count,
        "facts_added": outcome.entries,
        "looked_up": naming.looked_up,
        "named": naming.named,
    }
    return summary.read("non_404_traffic").select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        "non_404_traffic",
        summary.read("article_views").scalar().alias("article_views"),
    )
