"""Export the warehouse as log objects that can be re-ingested.

Once the landing area is drained, the warehouse is the only copy of the logs. An archive is an
independent backup in the CDN's native format: gzipped, one entry per line, one folder per UTC date.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from edgelog.functions.addresses import with_address
from edgelog.functions.timestamps import STORABLE_EPOCHS
from edgelog.ingest.decode import decode_objects
from edgelog.ingest.entry import COLUMN_BY_KEY, NUMERIC_FIELD_EXPRS
from edgelog.ingest.screening import validate_objects
from edgelog.operators.joins import Lookup, find_hot_keys, fits_broadcast, salted_join
from edgelog.schema import ENTRY_COLUMNS, MAX_ASN
from edgelog.sources.landing import read_landing
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.star import Star

# Gzip is not splittable, so objects are kept small enough to load in parallel.
ENTRIES_PER_OBJECT = 500_000
# Ingestion reads every file in a folder, so disable Hadoop's _SUCCESS markers and checksum files.
_NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class IncompleteArchiveError(RuntimeError):
    """The exported objects fail to load, or the row counts do not reconcile with the warehouse."""


@dataclass(frozen=True)
class Archive:
    """An exported landing folder, its entries, and each excluded request's ``id`` and ``reason``."""

    landing: str
    entries: DataFrame
    set_aside: DataFrame


def export_archive(star: Star, output_dir: str) -> Archive:
    """Export all requests to a new directory, then read them back to verify the export.

    A request is excluded if any value other than its country is null, unmatched or invalid in a
    log entry; ``reason`` names the first such column. Missing values are not imputed.
    """
    spark = star.facts.sparkSession
    landing = f"{output_dir}/objects"
    excluded_path = f"{output_dir}/set_aside.parquet"
    with Scratch(spark) as scratch:
        addresses = with_address(
            star.addresses.withColumnRenamed("address", "stored"), "stored"
        )
        dimensions = (
            scratch.save(addresses.drop("stored")),
            star.paths,
            star.referers,
            star.agents,
        )
        entries = _validate_entries(_denormalize_for_export(star, *dimensions)).filter(
            "reason IS NULL"
        )
        # Entries from the same client are similar, so sorting by client improves compression.
        lines = entries.sortWithinPartitions("date", "client_ip").select(
            "date", _format_json_line()
        )
        writer = lines.write.options(
            maxRecordsPerFile=ENTRIES_PER_OBJECT, **_NO_SIDECAR_FILE_OPTIONS
        )
        *_, request_count = run_concurrently(
            spark,
            lambda: writer.partitionBy("date").text(landing, compression="gzip"),
            lambda: _find_invalid_requests(star, dimensions, scratch).write.parquet(
                excluded_path
            ),
            star.facts.count,
        )
        exported_objects = read_landing(spark, landing, scratch).filter(
            "endswith(object_name, '.gz')"
        )
        reloaded = validate_objects(
            decode_objects(exported_objects, all_small=True),
            Scratch(spark),
            numbered=False,
        )
    excluded_requests = spark.read.schema("id bigint, reason string").parquet(
        excluded_path
    )
    excluded_count = excluded_requests.count()
    if (
        reloaded.outcome.errors
        or reloaded.outcome.entries + excluded_count != request_count
    ):
        details = f"{excluded_count} set aside and {reloaded.outcome}"
        raise IncompleteArchiveError(f"{request_count} requests, but {details}")
    return Archive(landing, reloaded.entries.select(*ENTRY_COLUMNS), excluded_requests)


def _denormalize_for_export(
    star: Star, addresses: DataFrame, *dimensions: DataFrame
) -> DataFrame:
    """Join facts to their dimension values and partition them for writing in one full shuffle.

    The shuffle is by date when possible. If the addresses are too large to broadcast, it is by
    client instead, and each task then writes its own objects for every date.
    """
    joined = star.join(
        star.facts,
        *(Lookup(dimension, dimension.columns[0]) for dimension in dimensions),
    )
    if fits_broadcast(addresses):
        return joined.join(broadcast(addresses), "client_ip", "left").hint(
            "rebalance", "date"
        )
    hot_keys = find_hot_keys(star.facts, ["client_ip"])["client_ip"]
    return salted_join(
        joined, Lookup(addresses.hint("merge"), "client_ip"), hot_keys, spread_by=["id"]
    )


def _find_invalid_requests(
    star: Star, dimensions: tuple[DataFrame, ...], scratch: Scratch
) -> DataFrame:
    """Return the ``id`` and ``reason`` of requests to exclude, without denormalizing the facts."""

    def build_unmatched_lookup(dimension: DataFrame) -> Lookup:
        key_col, value_col = dimension.columns
        valid_keys = (
            dimension.filter(isnotnull(value_col)).select(key_col).hint("merge")
        )
        unmatched_keys = scratch.save(
            star.facts.select(key_col).distinct().join(valid_keys, key_col, "anti")
        )
        return Lookup(unmatched_keys.withColumn(f"no_{value_col}", lit(True)), key_col)

    lookups = run_concurrently(
        scratch.spark,
        *(partial(build_unmatched_lookup, dimension) for dimension in dimensions),
    )
    # Any non-null string is valid, so a matched id can serve as a placeholder for its value.
    column_pairs = (dimension.columns for dimension in dimensions)
    placeholders = {
        value_col: when(isnull(f"no_{value_col}"), col(key_col))
        for key_col, value_col in column_pairs
    }
    validated = _validate_entries(
        star.join(star.facts, *lookups).withColumns(placeholders)
    )
    return validated.filter("reason IS NOT NULL").select("id", "reason")


def _validate_entries(denormalized: DataFrame) -> DataFrame:
    entries = denormalized.drop("client_ip").withColumnsRenamed(
        {
            "address": "client_ip",
            "status": "response_status",
            "time": "request_start_time",
        }
    )
    return entries.select(
        "id", "date", *ENTRY_COLUMNS, _get_first_validation_error().alias("reason")
    )


def _get_first_validation_error() -> Column:
    time_col = "request_start_time"
    rules = {column: f"{column} IS NOT NULL" for column in ENTRY_COLUMNS}
    rules |= {
        COLUMN_BY_KEY[key]: f"{COLUMN_BY_KEY[key]} >= 0" for key in NUMERIC_FIELD_EXPRS
    }
    rules |= {
        "asn": f"asn BETWEEN 0 AND {MAX_ASN}",
        "country_code": "true",
        time_col: f"""unix_micros({time_col}) % 1000000 = 0
                  AND unix_seconds({time_col}) BETWEEN {STORABLE_EPOCHS[0]} AND {STORABLE_EPOCHS[1]}""",
    }
    when_clauses = (
        f"WHEN ({condition}) IS NOT TRUE THEN '{column}'"
        for column, condition in rules.items()
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def _format_json_line() -> Column:
    fields = {key: col(column) for key, column in COLUMN_BY_KEY.items()}
    fields["reqStartTime"] = unix_seconds("request_start_time")
    return to_json(struct(*(value.alias(key) for key, value in fields.items()))).alias(
        "line"
    )
