"""Clean up landing area objects that have been loaded into the warehouse.

This library never deletes anything it did not create. It identifies objects that are safe to
delete or archive and passes their names to a callback supplied by the landing area's owner.
"""

import logging
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, now

from edgelog.operators.partitioning import repartition_by_size
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.tables import Warehouse

log = logging.getLogger(__name__)

# Callback that deletes or archives the named object. Runs on executors, possibly more than once.
Retire = Callable[[str], None]


def retire_loaded_objects(
    warehouse: Warehouse, objects: DataFrame, retire: Retire
) -> int:
    """Call ``retire`` on each listed object whose facts are committed; return the failure count.

    Failures are recorded in ``failed_removals`` and retried on the next call. Objects overwritten
    after loading are skipped because their new content was never stored.
    """

    def try_retire(name: str) -> str | None:
        try:
            retire(name)
        except FileNotFoundError:
            return None
        except Exception as error:
            return repr(error)
        return None

    def retire_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = [try_retire(name) for name in batch["object_name"].to_pylist()]
            yield batch.append_column("error", pa.array(errors, pa.string()))

    loaded = objects.join(
        warehouse.read("loaded_objects"), ["object_name", "delivered_at"], "semi"
    )
    names = repartition_by_size(loaded.select("object_name"), "object_name")
    results = names.mapInArrow(retire_batches, "object_name string, error string")
    with Scratch(warehouse.spark) as scratch:
        failures, counts = scratch.save_and_measure(
            results.filter("error IS NOT NULL"), failed=count("*")
        )
        if counts["failed"]:
            log.warning("%d loaded objects could not be retired", counts["failed"])
            warehouse.append("failed_removals", failures.withColumn("failed_at", now()))
    return counts["failed"]
