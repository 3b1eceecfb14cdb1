"""Log-structured live tables: each batch is appended, so its write cost scales with its size.

A table consists of a few *runs* that are merged on read, e.g. by summing counts or merging spans.
Once newer runs outgrow an older one, they are compacted into it. Both the number of runs and the
number of times a row is rewritten are therefore logarithmic in the table size.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from edgelog.storage.merge import Combiner
from edgelog.storage.tableset import Table
from edgelog.streaming.sink import LiveTables

# Compact a run with all newer runs once their combined size reaches this multiple of its size.
GROWTH_FACTOR = 4
SLOT_SECONDS = 300
# Maximum number of time ranges in a filter. Beyond this, the closest ranges are coalesced.
MAX_TIME_RANGES = 32


@dataclass(frozen=True)
class DeltaTableSpec:
    """A table's schema, combiner, and the sort column that batches use for lookups."""

    schema: str
    combine: Combiner
    sort_by: str


class DeltaTables(LiveTables):
    """Live tables with merge-on-read storage for those in ``DELTAS``, which grow with traffic."""

    TABLES: Mapping[str, Table] = {}
    DELTAS: Mapping[str, DeltaTableSpec]

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            name: Table(f"{d.schema}, run int", "run")
            for name, d in self.DELTAS.items()
        }
        super().__init__(spark, root, tables)

    def current(self, name: str, where: Column | None = None) -> DataFrame:
        """Read a table and merge its runs. A filter on the sort column skips most Parquet pages."""
        df = self.read(name).drop("run")
        df = df if where is None else df.filter(where)
        return self.DELTAS[name].combine(df) if len(self.run_sizes(name)) > 1 else df

    def run_sizes(self, name: str) -> list[int]:
        """Return the row count of each run in a table, oldest first."""
        return self.properties.get(f"{name}_runs", [])

    def add(self, name: str, df: DataFrame) -> None:
        """Append ``df`` as a new run and compact if needed. Its rows must already be combined."""
        sizes = list(self.run_sizes(name))
        if row_count := self._write_run(name, df, [len(sizes)]):
            sizes.append(row_count)
        for first_run, size in enumerate(sizes):
            if sum(sizes[first_run:]) >= GROWTH_FACTOR * size:
                runs = range(first_run, len(sizes))
                merged = self.DELTAS[name].combine(self.read(name, runs).drop("run"))
                sizes[first_run:] = [self._write_run(name, merged, runs)]
                break
        self.properties[f"{name}_runs"] = sizes

    def _write_run(
        self, name: str, df: DataFrame, runs_to_replace: Collection[int]
    ) -> int:
        df = df.withColumn("run", lit(min(runs_to_replace)))
        df = df.sortWithinPartitions("run", self.DELTAS[name].sort_by)
        observation = Observation()
        self.replace(
            name, df.observe(observation, count("*").alias("rows")), runs_to_replace
        )
        return observation.get["rows"]


def collect_time_slots(epoch_seconds: str) -> Column:
    """Return an aggregate that collects the distinct five-minute slots of ``epoch_seconds``."""
    return expr(f"collect_set(floor({epoch_seconds} / {SLOT_SECONDS}))")


def build_time_slot_filter(slots: Collection[int], margin: int = 0) -> Column:
    """Build a predicate on ``second`` covering at least the slots, padded by ``margin`` seconds.

    Unlike timestamps, integers allow page skipping regardless of file encoding or calendar.
    """
    if not slots:
        return lit(False)
    gaps = sorted(pairwise(sorted(slots)), key=lambda gap: gap[0] - gap[1])[
        : MAX_TIME_RANGES - 1
    ]
    bounds = [
        min(slots),
        *(slot for gap in sorted(gaps) if gap[1] > gap[0] + 1 for slot in gap),
    ]
    range_predicates = (
        col("second").between(
            first * SLOT_SECONDS - margin, (last + 1) * SLOT_SECONDS + margin
        )
        for first, last in zip(bounds[::2], [*bounds[1::2], max(slots)])
    )
    return reduce(lambda acc, predicate: acc | predicate, range_predicates)
