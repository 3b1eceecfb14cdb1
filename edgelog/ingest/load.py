"""Load objects, line-delimited files or decoded entries into the warehouse.

Loads are atomic and idempotent: each is a single commit, and each object name is loaded only once.
Rerunning a load or restarting a failed one adds only what is still missing.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    count,
    lit,
    percentile_approx,
    unix_micros,
)

from edgelog.functions.http import total
from edgelog.ingest.decode import decode_line_files, decode_objects
from edgelog.ingest.screening import (
    Outcome,
    ValidationResult,
    get_quarantined_lines,
    validate_objects,
)
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.facts import store_entries
from edgelog.warehouse.tables import Warehouse


def load_objects(warehouse: Warehouse, objects: DataFrame, commits: int = 1) -> Outcome:
    """Load gzipped objects. Rejected objects are recorded, and retried if submitted again.

    An object redelivered under an already loaded name is recorded but not reloaded. A large
    backlog can be split into several ``commits``, oldest first, to limit both scratch space usage
    and the work lost on failure.
    """
    run_no = _next_run_number(warehouse)
    outcome = _record_redeliveries(warehouse, objects, run_no)
    for batch in _batch_by_delivery_time(
        _filter_unloaded(warehouse, objects, "object_name"), commits
    ):
        with Scratch(warehouse.spark) as scratch:
            outcome += _commit(
                warehouse, validate_objects(decode_objects(batch), scratch), run_no
            )
    return outcome


def load_lines(warehouse: Warehouse, lines: DataFrame) -> Outcome:
    """Load line-delimited files and quarantine the lines of rejected files."""
    pending = _filter_unloaded(warehouse, lines, "line_no")
    with Scratch(warehouse.spark) as scratch:
        validation = validate_objects(decode_line_files(pending), scratch)
        quarantined = get_quarantined_lines(pending, validation)
        return _commit(
            warehouse,
            validation,
            _next_run_number(warehouse),
            quarantined_lines=quarantined,
        )


def load_entries(warehouse: Warehouse, entries: DataFrame) -> Outcome:
    """Load already decoded entries. The input must contain all entries of each object."""
    pending = _filter_unloaded(warehouse, entries, "entry_no")
    objects = pending.groupBy("object_name", lit(True).alias("accepted")).agg(
        F.min("delivered_at").alias("delivered_at"), count("*").alias("entries")
    )
    with Scratch(warehouse.spark) as scratch:
        objects, counts = scratch.save_and_measure(
            objects, total=count("*"), ok=count("*"), entries=total("entries")
        )
        validation = ValidationResult(objects, pending, Outcome(**counts))
        return _commit(warehouse, validation, _next_run_number(warehouse))


def _next_run_number(warehouse: Warehouse) -> int:
    """Return the next run number, starting at 1. Runs with no objects to process are not counted."""
    return warehouse.properties.get("runs", 0) + 1


def _record_redeliveries(
    warehouse: Warehouse, objects: DataFrame, run_no: int
) -> Outcome:
    if not warehouse.paths("loaded_objects"):
        return Outcome()
    loaded = warehouse.read("loaded_objects").selectExpr(
        "object_name", "delivered_at AS first_at"
    )
    redeliveries = objects.select("object_name", "delivered_at").join(
        loaded, "object_name"
    )
    with Scratch(warehouse.spark) as scratch:
        redeliveries, counts = scratch.save_and_measure(
            redeliveries.filter("delivered_at != first_at"), redelivered=count("*")
        )
        if counts["redelivered"]:
            with warehouse.transaction():
                warehouse.properties["runs"] = run_no
                warehouse.append(
                    "redelivered_objects",
                    redeliveries.withColumn("run_no", lit(run_no)),
                )
    return Outcome(**counts)


def _filter_unloaded(warehouse: Warehouse, df: DataFrame, row_key: str) -> DataFrame:
    if not warehouse.paths("loaded_objects"):
        return df
    loaded = warehouse.read("loaded_objects").select("object_name")
    return join_lookups(df, Lookup(loaded, "object_name", "anti"), spread_by=[row_key])


def _batch_by_delivery_time(
    objects: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Yield batches with roughly equal object counts, covering consecutive delivery time ranges."""
    if num_batches > 1:
        delivered_us = unix_micros("delivered_at")
        cutoffs = percentile_approx(
            delivered_us, [i / num_batches for i in range(1, num_batches)]
        )
        for cutoff in objects.agg(array_distinct(cutoffs)).first()[0] or []:
            yield objects.filter(delivered_us <= cutoff)
            objects = objects.filter(delivered_us > cutoff)
    yield objects


def _commit(
    warehouse: Warehouse,
    validation: ValidationResult,
    run_no: int,
    **quarantine_tables: DataFrame
) -> Outcome:
    """Write the entries and their source object metadata in a single transaction."""
    outcome = validation.outcome
    if not outcome.total:
        return outcome
    with warehouse.transaction():
        load_no = warehouse.properties["loads"] = (
            warehouse.properties.get("loads", 0) + 1
        )
        warehouse.properties["runs"] = run_no
        audit_cols = {"load_no": lit(load_no), "run_no": lit(run_no)}

        def make_writer(table: str, df: DataFrame):
            return lambda: warehouse.append(table, df.withColumns(audit_cols))

        writers = []
        if outcome.ok:
            writers.append(lambda: store_entries(warehouse, validation.entries))
            writers.append(
                make_writer("loaded_objects", validation.objects.filter("accepted"))
            )
        if outcome.errors:
            writers.append(make_writer("rejected_objects", validation.rejected))
            writers.extend(
                make_writer(table, df) for table, df in quarantine_tables.items()
            )
        run_concurrently(warehouse.spark, *writers)
    return outcome
