"""Warehouse data quality checks, since Parquet enforces neither primary nor foreign keys.

``read_table`` is a function that returns a table's DataFrame by name, such as ``Warehouse.read``.
"""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnull,
    lit,
)

from edgelog.functions.clock import utc_date
from edgelog.functions.http import total
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.schema import STAR_TABLES
from edgelog.warehouse.dimensions import DIMENSIONS
from edgelog.warehouse.facts import LAST_FACT_ID, read_stored_entries
from edgelog.warehouse.tables import Warehouse

TableReader = Callable[[str], DataFrame]

NETWORKS_TABLE = "autonomous_systems"
FOREIGN_KEY_BY_TABLE = {
    **{d.table: d.column for d in DIMENSIONS},
    NETWORKS_TABLE: "asn",
}


def _get_id_column(table_name: str) -> str:
    return "asn" if table_name == NETWORKS_TABLE else "id"


def _union_table_ids(
    read_table: TableReader, table_names: Collection[str]
) -> DataFrame:
    dfs = [
        read_table(name).selectExpr(
            f"'{name}' AS table_name", f"{_get_id_column(name)} AS id"
        )
        for name in table_names
    ]
    return reduce(DataFrame.union, dfs)


def _count_references(facts: DataFrame, table_names: Collection[str]) -> DataFrame:
    """Count ``facts`` per foreign key value, including null, for several dimensions in one scan."""
    foreign_keys = [col(FOREIGN_KEY_BY_TABLE[name]).alias(name) for name in table_names]
    ids = facts.select(*foreign_keys).unpivot([], None, "table_name", "id")
    return ids.groupBy("table_name", "id").agg(count("*").alias("facts"))


def _fill_missing_counts(table_names: Collection[str], counts: DataFrame) -> DataFrame:
    """Return counts per ``table_name``, with zeros for tables missing from ``counts``."""
    table_name_col = explode(lit(list(table_names))).alias("table_name")
    all_tables = counts.sparkSession.range(1, numPartitions=1).select(table_name_col)
    return all_tables.join(counts, "table_name", "left").fillna(0)


def count_rows(read_table: TableReader, table_names: Collection[str]) -> dict[str, int]:
    """Return the row count of each given star schema table."""
    counts = (
        _union_table_ids(read_table, table_names)
        .groupBy("table_name")
        .count()
        .collect()
    )
    return dict.fromkeys(table_names, 0) | dict(counts)


def check_referential_integrity(read_table: TableReader) -> DataFrame:
    """Count each dimension's unused rows and the facts with a null, dangling or matched foreign key."""
    dimension_ids = _union_table_ids(read_table, FOREIGN_KEY_BY_TABLE).withColumn(
        "stored", lit(True)
    )
    joined = _count_references(read_table("requests"), FOREIGN_KEY_BY_TABLE).join(
        dimension_ids, ["table_name", "id"], "full"
    )
    conditions = {
        "null_references": "id IS NULL",
        "dangling_references": "id IS NOT NULL AND stored IS NULL",
        "matched_references": "stored",
    }
    counts = joined.groupBy("table_name").agg(
        count("stored").alias("dimension_rows"),
        count_if(isnull("facts")).alias("unused_rows"),
        *(
            expr(f"sum(IF({condition}, facts, 0)) AS {name}")
            for name, condition in conditions.items()
        ),
    )
    return _fill_missing_counts(FOREIGN_KEY_BY_TABLE, counts)


def count_dimension_usage(
    read_table: TableReader, with_networks: bool = True
) -> DataFrame:
    """Return each dimension row with its ``natural_key`` and the number of facts referencing it."""
    natural_keys = {d.table: d.value_sql for d in DIMENSIONS} | {
        "client_ips": "coalesce(ipv4, ipv6)"
    }
    if with_networks:
        natural_keys[NETWORKS_TABLE] = "string(asn)"
    dfs = [
        read_table(name).selectExpr(
            f"'{name}' AS table_name",
            f"{_get_id_column(name)} AS id",
            f"{key_sql} AS natural_key",
        )
        for name, key_sql in natural_keys.items()
    ]
    reference_counts = _count_references(read_table("requests"), natural_keys)
    return (
        reduce(DataFrame.union, dfs)
        .join(reference_counts, ["table_name", "id"], "left")
        .fillna(0)
    )


def compute_table_growth(before: Warehouse, after: Warehouse) -> DataFrame:
    """Compare two versions per table: row counts, distinct ids, and rows referenced by new facts.

    For ``requests``, ``rows_used`` is the number of new facts whose five foreign keys all match.
    """
    tagged_ids = [
        _union_table_ids(before.read, STAR_TABLES).selectExpr(
            "table_name", "NULL AS id", "'before' AS tag"
        ),
        _union_table_ids(after.read, STAR_TABLES).selectExpr("*", "'after'"),
        _resolve_foreign_keys(_get_added_facts(before, after), after.read).selectExpr(
            "*", "'used'"
        ),
    ]
    counts_by_id = (
        reduce(DataFrame.union, tagged_ids).groupBy("table_name", "tag", "id").count()
    )
    counts = counts_by_id.groupBy("table_name").agg(
        expr("sum(IF(tag = 'before', count, 0)) AS rows_before"),
        expr("sum(IF(tag = 'after', count, 0)) AS rows_after"),
        expr("count(IF(tag = 'after', id, NULL)) AS distinct_ids"),
        expr("count(IF(tag = 'used', id, NULL)) AS rows_used"),
    )
    return _fill_missing_counts(STAR_TABLES, counts)


def _get_added_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    loaded_facts = after.read("requests").filter("object_name IS NOT NULL")
    last_id = before.properties.get(LAST_FACT_ID)
    return loaded_facts if last_id is None else loaded_facts.filter(col("id") > last_id)


def _resolve_foreign_keys(facts: DataFrame, read_table: TableReader) -> DataFrame:
    """Return one row per fact and table with the matched id, or null if unmatched.

    The ``requests`` row holds the fact's own id only if all five foreign keys match.
    """
    lookups = []
    for name, foreign_key in FOREIGN_KEY_BY_TABLE.items():
        ids = read_table(name).selectExpr(f"{_get_id_column(name)} AS {foreign_key}")
        lookups.append(
            Lookup(ids.selectExpr("*", f"{foreign_key} AS {name}"), foreign_key)
        )
    all_matched_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in FOREIGN_KEY_BY_TABLE
    )
    return (
        join_lookups(facts, *lookups, spread_by=["id"])
        .selectExpr(
            f"IF({all_matched_sql}, id, NULL) AS requests", *FOREIGN_KEY_BY_TABLE
        )
        .unpivot([], None, "table_name", "id")
    )


def summarize_loaded_objects(warehouse: Warehouse) -> DataFrame:
    """Return each loaded object with the load that committed it and aggregates of its facts."""
    object_totals = (
        read_stored_entries(warehouse, ["client_ip", "url_path"])
        .groupBy("object_name")
        .agg(
            count("*").alias("facts"),
            total("response_bytes").alias("response_bytes"),
            count_distinct("client_ip").alias("clients"),
            count_distinct("url_path").alias("paths"),
        )
    )
    loaded_objects = warehouse.read("loaded_objects")
    loaded_objects = loaded_objects.selectExpr(
        "object_name", "load_no AS committed_in_run"
    )
    return loaded_objects.join(object_totals, "object_name", "left").fillna(0)


def get_object_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome per run and object: ``loaded``, ``rejected`` or ``redelivered``."""
    dfs = [
        warehouse.read(f"{outcome}_objects").selectExpr(
            "run_no", "object_name", "delivered_at", f"'{outcome}' AS outcome"
        )
        for outcome in ("loaded", "rejected", "redelivered")
    ]
    return reduce(DataFrame.union, dfs)


def get_object_status(warehouse: Warehouse, pending_objects: DataFrame) -> DataFrame:
    """Return each attempted object's load status, fact and attempt counts, and pending flag."""
    attempts = [
        warehouse.read("loaded_objects").selectExpr("object_name", "true AS loaded"),
        warehouse.read("rejected_objects").selectExpr("object_name", "false AS loaded"),
    ]
    fact_counts = (
        warehouse.read("requests").groupBy("object_name").agg(count("*").alias("facts"))
    )
    return (
        reduce(DataFrame.union, attempts)
        .groupBy("object_name")
        .agg(
            bool_or("loaded").alias("loaded"), count("*").cast("int").alias("attempts")
        )
        .join(fact_counts, "object_name", "left")
        .join(
            pending_objects.selectExpr("object_name", "true AS still_waiting"),
            "object_name",
            "left",
        )
        .fillna({"facts": 0, "still_waiting": False})
        .select("object_name", "loaded", "facts", "attempts", "still_waiting")
    )


def aggregate_loaded_by_network(warehouse: Warehouse) -> DataFrame:
    """Aggregate the loaded entries by UTC start date and network."""
    totals = (
        read_stored_entries(warehouse, ["url_path"])
        .groupBy(
            utc_date("request_start_time").alias("date"), "asn", "asn_name", "droplist"
        )
        .agg(
            count("*").alias("requests"),
            total("response_bytes").alias("response_bytes"),
            count_distinct("url_path").alias("paths"),
        )
    )
    return totals.select(
        "date", "asn", "requests", "response_bytes", "paths", "asn_name", "droplist"
    )
