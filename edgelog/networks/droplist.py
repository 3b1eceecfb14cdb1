"""Parse and store downloads of the drop list, the networks that should not be routed.

A response body is a sequence of JSON entries, ``{"asn":64514,"asname":"X"}``, and copyright
notices. Any other record invalidates the whole download.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lead, max_by, row_number

from edgelog.functions.json_values import (
    as_integer,
    as_string,
    split_objects,
    with_json,
)
from edgelog.functions.steps import with_derived_columns
from edgelog.schema import MAX_ASN, column_names
from edgelog.storage.tableset import Table, TableSet

log = logging.getLogger(__name__)

RECORD_SCHEMA = "fetched_at timestamp, problem string, pos int, asn bigint, asname string, notice string"


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into records holding either an ``asn`` and ``asname``, or a ``notice``.

    Every download yields at least one row. ``problem`` is null on all rows of a valid download;
    otherwise it is ``http_error``, ``no_body`` or ``bad_record``.
    """
    raw_records = downloads.selectExpr(
        "fetched_at",
        """CASE WHEN (http_status DIV 100 = 2) IS NOT TRUE THEN 'http_error'
                WHEN body IS NULL THEN 'no_body' END AS problem""",
        f"posexplode_outer({split_objects('body')}) AS (pos, text)",
    )
    records = with_derived_columns(
        with_json(raw_records, "text", ["asn", "asname", "copyright"]),
        _number=as_integer("asn"),
        asname=f"IF(_number >= 0 AND _number <= {MAX_ASN}, {as_string('asname')}, NULL)",
        asn="IF(asname IS NULL, NULL, _number)",
        notice=f"IF(asname IS NULL, {as_string('copyright')}, NULL)",
    )
    record_error = expr(
        "IF(pos IS NOT NULL AND asn IS NULL AND notice IS NULL, 'bad_record', NULL)"
    )
    problem = coalesce(
        "problem", F.max(record_error).over(Window.partitionBy("fetched_at"))
    )
    return records.withColumn("problem", problem).selectExpr(
        *column_names(RECORD_SCHEMA)
    )


def get_latest_download(df: DataFrame) -> DataFrame:
    """Return the rows of the most recent download. Accepts raw or parsed input."""
    return df.filter(col("fetched_at") == df.agg(F.max("fetched_at")).scalar())


def filter_valid_downloads(records: DataFrame) -> DataFrame:
    """Return the records of downloads whose ``problem`` is null."""
    return records.filter("problem IS NULL")


def get_listed_networks(records: DataFrame) -> DataFrame:
    """Deduplicate each valid download's entries by ``asn``, keeping the last ``asname``."""
    entries = filter_valid_downloads(records).filter("asn IS NOT NULL")
    return entries.groupBy("fetched_at", "asn").agg(
        max_by("asname", "pos").alias("asname")
    )


def build_download_report(records: DataFrame) -> DataFrame:
    """Summarize each download with its ``problem`` or, if valid, its entry count and notices."""
    notices = (
        "sort_array(collect_list(IF(notice IS NULL, NULL, struct(pos, notice)))).notice"
    )
    return records.groupBy("fetched_at", "problem").agg(
        expr("IF(problem IS NULL, count(asn), 0) AS entries"),
        expr(rf"IF(problem IS NULL, array_join({notices}, '\n'), NULL) AS notices"),
    )


def log_downloads(records: DataFrame) -> list[str]:
    """Log download errors and copyright notices (which must be shown), and return the notices."""
    notices = []
    for download in sorted(build_download_report(records).collect()):
        if download.problem:
            log.warning(
                "drop list of %s is unusable: %s", download.fetched_at, download.problem
            )
        elif download.notices:
            log.info("drop list of %s: %s", download.fetched_at, download.notices)
            notices.append(download.notices)
    return notices


def open_droplists(spark: SparkSession, path: str) -> TableSet:
    """Open the table set holding ``records``, which has the ``parse_downloads`` output schema."""
    return TableSet(spark, path, {"records": Table(RECORD_SCHEMA)})


def import_downloads(downloads: DataFrame, path: str) -> DataFrame:
    """Parse and save all downloads, log their notices and errors, and return their records."""
    tables = open_droplists(downloads.sparkSession, path)
    tables.replace("records", parse_downloads(downloads))
    records = tables.read("records")
    log_downloads(records)
    return records


def compute_listing_periods(records: DataFrame) -> DataFrame:
    """Return one row per network and run of consecutive valid downloads that list it.

    ``listed_until`` is the time of the next valid download, or null if the network is still
    listed. Each window partition holds at most one narrow row per download.
    """
    download_window = Window.orderBy("fetched_at")
    download_index = (
        filter_valid_downloads(records)
        .select("fetched_at")
        .distinct()
        .withColumn("download_no", row_number().over(download_window))
        .withColumn("next_fetched_at", lead("fetched_at").over(download_window))
    )
    listing_no = row_number().over(Window.partitionBy("asn").orderBy("fetched_at"))
    return (
        get_listed_networks(records)
        .join(download_index, "fetched_at")
        .withColumn("run", col("download_no") - listing_no)
        .groupBy("asn", "run")
        .agg(
            F.min("fetched_at").alias("listed_from"),
            max_by("next_fetched_at", "fetched_at").alias("listed_until"),
            count("*").alias("downloads"),
            max_by("asname", "fetched_at").alias("asname"),
        )
        .drop("run")
    )
