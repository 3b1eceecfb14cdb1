"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id key row node bucket score spans words digest label fingerprint component_id".split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ba ko mi tu re sol än ñi dra pe lu"
) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null, empty and very long texts, null and duplicate ids, and duplicate rows."""
    duplicate_row = (9005, generate_text("twice", 90))
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n"),
        (9003, "\x00😀 ١٢٣ K İ ▁"),
        (9004, generate_text("long", 60_000)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 90)),
        (9006, "x" * 40_000),
        (None, generate_text("no id", 90)),
        (None, None),
    ]


def document_table(rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT
    )


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, language]) rows, adding ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(spark, document_table(rows))


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)
