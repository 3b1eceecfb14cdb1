"""Conversion between log entries and fact rows."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from edgelog.operators.joins import Lookup, join_lookups
from edgelog.schema import ENTRY_COLUMNS
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.dimensions import (
    DIMENSIONS,
    Dimension,
    StoredDimensions,
    assign_ids,
    distinct_values,
    new_networks,
)
from edgelog.warehouse.tables import Warehouse, rebalance_by_date

ENTRY_KEY = ["object_name", "entry_no"]
LAST_FACT_ID = "last_fact_id"
LAST_DIMENSION_ID = "last_dimension_id"


def build_facts(dimensions: StoredDimensions, entries: DataFrame) -> DataFrame:
    """Replace the entries' dimension values with their existing ids, or null if unmatched."""
    ids = {
        dimension: dimension.values(df).groupBy("value").agg(F.min("id").alias("id"))
        for dimension, df in dimensions.items()
    }
    return _map_dimension_columns(entries, ids, "value", "id")


def store_entries(warehouse: Warehouse, entries: DataFrame) -> None:
    """Insert new values into the five dimensions and append one fact per entry, in one commit."""
    spark = warehouse.spark
    dimensions = {
        dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS
    }
    expr_by_table = {d.table: d.column for d in DIMENSIONS} | {
        "networks": "string(asn)"
    }
    is_network = col("table_name") == "networks"
    with Scratch(spark) as scratch, warehouse.transaction():
        incoming_values = scratch.save(distinct_values(entries, expr_by_table))
        asns = incoming_values.filter(is_network).selectExpr(
            "try_cast(value AS bigint) AS asn"
        )
        networks = new_networks(warehouse.read("autonomous_systems"), asns)
        last_dimension_id = warehouse.properties.get(LAST_DIMENSION_ID)
        (ids, metrics), last_id, _ = run_concurrently(
            spark,
            lambda: scratch.save_and_measure(
                assign_ids(
                    dimensions, incoming_values.filter(~is_network), last_dimension_id
                ),
                grown=expr("collect_set(IF(is_new, table_name, NULL))"),
                last_id=expr("max(greatest(id, last_id))"),
            ),
            lambda: last_fact_id(warehouse),
            lambda: warehouse.append("autonomous_systems", networks),
        )
        warehouse.properties[LAST_DIMENSION_ID] = (
            metrics["last_id"] or last_dimension_id
        )
        facts = _map_dimension_columns(
            entries, {d: d.part_of(ids) for d in DIMENSIONS}, "value", "id"
        )
        # Generate ids in the write tasks, after the last shuffle, so they are unique
        # regardless of which task attempt succeeds.
        new_id = last_id + 1 + monotonically_increasing_id()
        facts = rebalance_by_date(facts).withColumn("id", new_id)
        dimension_writes = [
            partial(warehouse.append, dimension.table, dimension.new_rows(ids))
            for dimension in DIMENSIONS
            if dimension.table in metrics["grown"]
        ]
        run_concurrently(
            spark, partial(append_facts, warehouse, facts, last_id), *dimension_writes
        )


def last_fact_id(warehouse: Warehouse) -> int:
    """Return the maximum fact id, scanning the facts only if no commit has recorded it yet."""
    if LAST_FACT_ID in warehouse.properties:
        return warehouse.properties[LAST_FACT_ID]
    return warehouse.read("requests").agg(F.max("id")).first()[0] or 0


def append_facts(warehouse: Warehouse, facts: DataFrame, last_id: int) -> int:
    """Append facts that already have ids and are partitioned for writing; return the row count."""
    observation = Observation()
    facts = facts.observe(
        observation, count("*").alias("facts"), F.max("id").alias("last_id")
    )
    with warehouse.transaction():
        warehouse.append("requests", facts)
        warehouse.properties[LAST_FACT_ID] = max(
            last_id, observation.get["last_id"] or 0
        )
    return observation.get["facts"]


def read_stored_entries(
    warehouse: Warehouse, columns_to_resolve: Collection[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Read the loaded entries from the warehouse, with their network's name and droplist flag.

    Dimension columns not in ``columns_to_resolve`` are left as ids, which avoids their joins.
    """
    facts = warehouse.read("requests").filter("object_name IS NOT NULL")
    mappings = {
        d: d.values(warehouse.read(d.table))
        for d in DIMENSIONS
        if d.column in columns_to_resolve
    }
    networks = warehouse.read("autonomous_systems").selectExpr(
        "asn", "name AS asn_name", "droplist"
    )
    entries = _map_dimension_columns(
        facts, mappings, "id", "value", Lookup(networks, "asn")
    )
    return entries.select(*ENTRY_KEY, *ENTRY_COLUMNS, "asn_name", "droplist")


def _map_dimension_columns(
    df: DataFrame,
    mappings: Mapping[Dimension, DataFrame],
    source_col: str,
    target_col: str,
    *extra_lookups: Lookup,
) -> DataFrame:
    """Map each dimension's column from ``source_col`` to ``target_col`` of its mapping table."""
    lookups = [
        Lookup(
            mapping.selectExpr(
                f"{source_col} AS {d.column}", f"{target_col} AS _{d.column}"
            ),
            d.column,
        )
        for d, mapping in mappings.items()
    ]
    columns = [dimension.column for dimension in mappings]
    joined = join_lookups(df, *lookups, *extra_lookups, spread_by=ENTRY_KEY).drop(
        *columns
    )
    return joined.withColumnsRenamed({f"_{column}": column for column in columns})
