"""Decode log entries from line-delimited files and gzipped objects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, regexp_replace, when

from edgelog.functions.json_values import split_objects
from edgelog.ingest.entry import decode_entries
from edgelog.operators.partitioning import repartition_by_size
from edgelog.sources.objects import (
    BLOCK_CHARS,
    entry_end,
    estimate_compressed_bytes,
    decompress_objects,
)

LINE_KEY = ["object_name", "line_no"]
BLOCK_LINES = 4096

# A misconfigured log format leaves a trailing comma before a line's closing brace.
_TRAILING_COMMA = r",\s*+\}\s*+\z"
_TRAILING_COMMA_ON_ANY_LINE = r",[ \t\x0B\f\r]*+\}[ \t\x0B\f\r]*+(?=\n)"


def is_blank(line_col: str = "line") -> Column:
    """Check whether a line is empty or contains only spaces, tabs and carriage returns."""
    return ~col(line_col).rlike(r"[^ \t\r]")


def strip_trailing_comma(line_col: str = "line") -> Column:
    """Remove the trailing comma before a line's final brace."""
    return regexp_replace(line_col, _TRAILING_COMMA, "}")


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Drop duplicate lines from repeated file reads and distribute large files across tasks."""
    return repartition_by_size(lines, *LINE_KEY).dropDuplicates(LINE_KEY)


def repair_trailing_commas(lines: DataFrame) -> DataFrame:
    """Deduplicate lines, strip trailing commas and flag the modified lines as ``repaired``."""
    needs_repair = col("line").rlike(_TRAILING_COMMA)
    return deduplicate_lines(lines).select(
        *LINE_KEY, strip_trailing_comma().alias("line"), needs_repair.alias("repaired")
    )


def parse_lines(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-blank line into a typed entry or ``error``, keeping ``passthrough_cols``."""
    non_blank = deduplicate_lines(lines.filter(~is_blank()))
    return decode_entries(
        non_blank.select(
            *LINE_KEY, *passthrough_cols, strip_trailing_comma().alias("text")
        )
    )


def decode_line_files(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Decode line-delimited files into the schema expected by the ``screening`` module."""
    block_key = ["object_name", "block"]
    block_window = Window.partitionBy(*block_key).orderBy("line_no")
    position = when(~is_blank(), count_if(~is_blank()).over(block_window) - 1)
    raw_entries = (
        repartition_by_size(
            lines.withColumn("block", expr(f"line_no DIV {block_lines}")), *block_key
        )
        .dropDuplicates([*block_key, "line_no"])
        .select(
            *block_key,
            "delivered_at",
            position.alias("position"),
            strip_trailing_comma().alias("text"),
        )
    )
    return decode_entries(raw_entries).withColumn(
        "error", expr("IF(position IS NULL, NULL, error)")
    )


def decode_objects(
    objects: DataFrame, block_chars: int = BLOCK_CHARS, all_small: bool = False
) -> DataFrame:
    """Decode gzipped objects, whose entries may share or span lines, for the ``screening`` module.

    Gzip is not splittable, so each object is decompressed by a single task. The blocks are then
    repartitioned because decoding is far more expensive than decompression. If ``all_small`` is
    set, objects are decoded in the task that decompresses them to avoid shuffling their text.
    """
    block_key = ["object_name", "block"]
    blocks = decompress_objects(objects, entry_end, block_chars)
    if not all_small:
        blocks = repartition_by_size(
            blocks, *block_key, size=estimate_compressed_bytes(objects)
        )
    blocks = blocks.withColumn(
        "text", regexp_replace("text", _TRAILING_COMMA_ON_ANY_LINE, "}")
    )
    raw_entries = blocks.selectExpr(
        *block_key,
        "delivered_at",
        "fault",
        f"posexplode_outer({split_objects('text')}) AS (position, text)",
    )
    error = expr("IF(position IS NULL, fault, error)")
    return decode_entries(raw_entries).withColumn("error", error).drop("fault")
