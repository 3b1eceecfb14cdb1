"""Object-level validation: a single invalid entry causes its entire object to be rejected.

Decoded rows contain ``object_name``, ``delivered_at``, a ``block`` of bounded size, the entry's
``position`` in that block, the entry columns and ``error``. Rows with a null position are
placeholders that allow empty and unreadable objects to be validated too. Results are computed from
per-block counts and joined back per block, so no task has to hold an entire large object.
"""

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    isnotnull,
    row_number,
    struct,
    when,
)

from edgelog.functions.http import total
from edgelog.ingest.decode import decode_line_files, deduplicate_lines
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.schema import ENTRY_COLUMNS, SCHEMAS
from edgelog.sources.objects import UNREADABLE
from edgelog.storage.parallel import run_concurrently
from edgelog.storage.scratch import Scratch
from edgelog.storage.tableset import Table, TableSet

VALIDATION_TABLES = {
    "files": Table("""
        object_name string, entries bigint, bad_entries bigint, first_bad_entry bigint,
        accepted boolean
    """),
    "entries": Table(SCHEMAS["log_entries"]),
    "quarantined_lines": Table(SCHEMAS["quarantined_lines"]),
}


@dataclass(frozen=True)
class Outcome:
    """Object counts by status, plus the number of entries in accepted objects.

    ``total`` counts attempted objects, which excludes ``redelivered`` ones.
    """

    total: int = 0
    ok: int = 0
    errors: int = 0
    unreadable: int = 0
    entries: int = 0
    redelivered: int = 0

    def __add__(self, other: "Outcome") -> "Outcome":
        return Outcome(*map(sum, zip(astuple(self), astuple(other))))


@dataclass(frozen=True)
class ValidationResult:
    """Per-object validation results, the entries of accepted objects, and summary counts."""

    objects: DataFrame
    entries: DataFrame
    outcome: Outcome

    @property
    def rejected(self) -> DataFrame:
        """The rejected objects, each with its first error as ``reason``."""
        return self.objects.filter("NOT accepted")


def validate_objects(
    decoded: DataFrame, scratch: Scratch, numbered: bool = True
) -> ValidationResult:
    """Validate every object, materializing the input so that it is decoded only once.

    ``entry_no`` is added only if ``numbered`` is set, because Spark runs the join that computes it
    even when the column is unused.
    """
    decoded = scratch.save(decoded)
    blocks, counts = scratch.save_and_measure(
        _validate_blocks(decoded),
        continued=expr("count_if(offset > 0)"),
        **_outcome_count_exprs(),
    )
    # Only rejected blocks and blocks with a nonzero offset need a lookup, often few or none.
    block_key = struct("object_name", "block").alias("block_key")
    lookups, entry_no_expr = [], "bigint(position)"
    if counts["errors"]:
        lookups.append(
            Lookup(blocks.filter("NOT accepted").select(block_key), "block_key", "anti")
        )
    if counts.pop("continued") and numbered:
        lookups.append(
            Lookup(blocks.filter("offset > 0").select(block_key, "offset"), "block_key")
        )
        entry_no_expr = "coalesce(offset, 0) + position"
    entries = decoded.filter("position IS NOT NULL").select("*", block_key)
    entries = join_lookups(entries, *lookups, spread_by=["position"]).selectExpr(
        "object_name", f"{entry_no_expr} AS entry_no", "delivered_at", *ENTRY_COLUMNS
    )
    if not numbered:
        entries = entries.drop("entry_no")
    return ValidationResult(
        _aggregate_object_results(blocks), entries, Outcome(**counts)
    )


def count_outcomes(decoded: DataFrame) -> DataFrame:
    """Return the ``Outcome`` counts as a single row. This is a dry run and writes nothing."""
    counts = [count.alias(name) for name, count in _outcome_count_exprs().items()]
    return _validate_blocks(decoded).agg(*counts)


def find_rejected_objects(decoded: DataFrame) -> DataFrame:
    """Return results for objects that would be rejected. This is a dry run and writes nothing."""
    return (
        _aggregate_object_results(_validate_blocks(decoded))
        .filter("NOT accepted")
        .drop("accepted")
    )


def get_quarantined_lines(lines: DataFrame, validation: ValidationResult) -> DataFrame:
    """Return all raw lines of rejected files, each annotated with its file's first error."""
    errors = validation.rejected.select("object_name", "reason", "first_bad_entry")
    rejected_lines = join_lookups(
        lines, Lookup(errors, "object_name", "inner"), spread_by=["line_no"]
    )
    return deduplicate_lines(rejected_lines)


def open_validation_tables(spark: SparkSession, output_dir: str) -> TableSet:
    """Open the tables written by ``validate_line_files``."""
    return TableSet(spark, output_dir, VALIDATION_TABLES)


def validate_line_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Save the entries of accepted files and quarantine the rest, without loading the warehouse.

    Returns each file's validation result with ``rows_passed``, counted from the saved entries.
    """
    output = open_validation_tables(lines.sparkSession, output_dir)
    with Scratch(output.spark) as scratch, output.transaction():
        validation = validate_objects(decode_line_files(lines), scratch)
        run_concurrently(
            output.spark,
            lambda: output.replace("files", validation.objects),
            lambda: output.replace("entries", validation.entries),
            lambda: output.replace(
                "quarantined_lines", get_quarantined_lines(lines, validation)
            ),
        )
    row_counts = (
        output.read("entries")
        .groupBy("object_name")
        .agg(F.count("*").alias("rows_passed"))
    )
    return (
        output.read("files")
        .join(row_counts, "object_name", "left")
        .fillna({"rows_passed": 0})
    )


def _validate_blocks(decoded: DataFrame) -> DataFrame:
    stats_by_error = decoded.groupBy("object_name", "block", "error").agg(
        F.count("position").alias("entries"),
        F.min("position").alias("position"),
        F.min("delivered_at").alias("delivered_at"),
    )
    has_error = isnotnull("error")
    blocks = (
        stats_by_error.repartition("object_name")
        .groupBy("object_name", "block")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.sum("entries").alias("entries"),
            total(when(has_error, col("entries"))).alias("bad_entries"),
            F.min(when(has_error, struct("position", "error"))).alias("fault"),
        )
    )
    object_window = Window.partitionBy("object_name")
    ordered_window = object_window.orderBy("block")
    return blocks.withColumns(
        {
            "is_first": row_number().over(ordered_window) == 1,
            "offset": F.sum("entries").over(ordered_window) - col("entries"),
            "accepted": F.count("fault").over(object_window) == 0,
        }
    )


def _outcome_count_exprs() -> dict[str, Column]:
    return {
        "total": count_if("is_first"),
        "ok": expr("count_if(is_first AND accepted)"),
        "errors": expr("count_if(is_first AND NOT accepted)"),
        "unreadable": expr(f"count_if(fault.error = '{UNREADABLE}')"),
        "entries": total(expr("IF(accepted, entries, 0)")),
    }


def _aggregate_object_results(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("object_name", "accepted").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.sum("entries").alias("entries"),
        F.sum("bad_entries").alias("bad_entries"),
        expr("min(offset + fault.position) AS first_bad_entry"),
        expr("min_by(fault.error, block) FILTER (WHERE fault IS NOT NULL) AS reason"),
    )
