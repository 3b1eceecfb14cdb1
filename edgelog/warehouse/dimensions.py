"""Insert-if-absent dimension loading. Values are matched exactly, and existing rows never change.

Multiple dimensions are processed in one pass over the entries, unpivoted to rows of ``table_name``,
``value`` and ``id``.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, isnull, lit

from edgelog.functions.addresses import split_by_ip_version
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import materialize

# Number of independent, interleaved sequences used to allocate new ids.
ID_SEQUENCES = 8192


@dataclass(frozen=True)
class Dimension:
    """A table that maps each distinct value of the entry column ``column`` to a surrogate key.

    ``value_sql`` extracts the value from a stored row, and ``columns_sql`` converts ``value`` to
    the stored columns.
    """

    table: str
    column: str
    value_sql: str
    columns_sql: tuple[str, ...]

    def values(self, df: DataFrame) -> DataFrame:
        """Return the ``table_name``, ``value`` and ``id`` of stored rows, skipping null values."""
        value_ids = df.selectExpr(
            f"'{self.table}' AS table_name", f"{self.value_sql} AS value", "id"
        )
        return value_ids.filter("value IS NOT NULL")

    def part_of(self, ids: DataFrame) -> DataFrame:
        """Filter the output of ``assign_ids`` to this dimension."""
        return ids.filter(f"table_name = '{self.table}'")

    def new_rows(self, ids: DataFrame) -> DataFrame:
        """Return the rows to insert, given the output of ``assign_ids``."""
        return self.part_of(ids).filter("is_new").selectExpr("id", *self.columns_sql)

    def extend(self, existing_rows: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the dimension with the entries' new values added; new rows have a null ``kept_id``."""
        return _union_existing_and_new(
            existing_rows,
            self.new_rows(_resolve_dimension_ids({self: existing_rows}, entries)),
        )


CLIENT_IPS = Dimension(
    "client_ips",
    "client_ip",
    "explode(array(IF(contains(ipv4, ':'), NULL, ipv4), IF(contains(ipv6, ':'), ipv6, NULL)))",
    split_by_ip_version("value"),
)
PATHS = Dimension("paths", "url_path", "path", ("value AS path",))
REFERERS = Dimension("referers", "referer", "referer", ("value AS referer",))
USER_AGENTS = Dimension(
    "user_agents", "user_agent", "user_agent", ("value AS user_agent",)
)

TEXT_DIMENSIONS = (PATHS, REFERERS, USER_AGENTS)
DIMENSIONS = (CLIENT_IPS, *TEXT_DIMENSIONS)

StoredDimensions = Mapping[Dimension, DataFrame]


def distinct_values(entries: DataFrame, expr_by_table: Mapping[str, str]) -> DataFrame:
    """Return each distinct ``value`` of the SQL expression for each ``table_name``, in one pass."""
    aliased_exprs = [f"{expr} AS {table}" for table, expr in expr_by_table.items()]
    return (
        entries.selectExpr(*aliased_exprs)
        .unpivot([], None, "table_name", "value")
        .distinct()
    )


def assign_ids(
    dimensions: StoredDimensions, incoming_values: DataFrame, last_id: int | None = None
) -> DataFrame:
    """Assign each row from ``distinct_values`` its existing id, or an unused one if it ``is_new``.

    The dimensions are first filtered to the batch's values, so a small batch never shuffles a large
    dimension. If a stored value is duplicated, its smallest id is used. Unlike hashes, new ids
    cannot collide, and unlike a global counter they are not generated in a single task. New ids are
    greater than ``last_id``; if it is not given, the dimensions are scanned for their maximum id.
    """
    incoming_lookup = Lookup(incoming_values.select("value"), "value", "semi")
    existing_values = join_lookups(
        _values(dimensions), incoming_lookup, spread_by=["id"]
    )
    batch = (
        incoming_values.unionByName(existing_values, allowMissingColumns=True)
        .withColumn("sequence", F.expr(f"pmod(xxhash64(value), {ID_SEQUENCES})"))
        .repartition("sequence")
        .groupBy("table_name", "sequence", "value")
        .agg(F.min("id").alias("id"), bool_or(isnull("id")).alias("offered"))
        .filter("offered")
    )
    all_ids = reduce(DataFrame.union, (df.select("id") for df in dimensions.values()))
    max_id = all_ids.selectExpr("greatest(max(id), 0)").scalar()
    id_offset = max_id if last_id is None else lit(last_id).cast("bigint")
    row_number = F.row_number().over(
        Window.partitionBy("table_name", "sequence").orderBy("id", "value")
    )
    return batch.withColumns({"last_id": id_offset, "turn": row_number}).selectExpr(
        "table_name",
        "value",
        f"coalesce(id, last_id + 1 + (turn - 1L) * {ID_SEQUENCES} + sequence) AS id",
        "id IS NULL AS is_new",
        "last_id",
    )


def extend_dimensions(dimensions: StoredDimensions, entries: DataFrame) -> DataFrame:
    """Extend multiple dimensions as in ``Dimension.extend``, returning a single DataFrame."""
    new_rows = (
        _resolve_dimension_ids(dimensions, entries)
        .filter("is_new")
        .drop("is_new", "last_id")
    )
    return _union_existing_and_new(_values(dimensions), new_rows)


def _resolve_dimension_ids(
    dimensions: StoredDimensions, entries: DataFrame
) -> DataFrame:
    incoming_values = distinct_values(
        entries, {dimension.table: dimension.column for dimension in dimensions}
    )
    return assign_ids(dimensions, materialize(incoming_values))


def _values(dimensions: StoredDimensions) -> DataFrame:
    return reduce(
        DataFrame.union, (dimension.values(df) for dimension, df in dimensions.items())
    )


def _union_existing_and_new(existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return existing_rows.selectExpr("*", "id AS kept_id").unionByName(
        new_rows, allowMissingColumns=True
    )


def new_networks(networks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each ``asn`` in the entries that is not yet stored. The ASN itself is the primary key."""
    return entries.select("asn").distinct().join(networks, "asn", "anti")


def extend_networks(networks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the network table plus the entries' new networks, flagging all rows without a name."""
    new_rows = new_networks(networks, entries).withColumn("is_new", lit(True))
    all_networks = networks.withColumn("is_new", lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )
    return all_networks.withColumn("needs_lookup", isnull("name"))
