"""Detect benchmark items in training documents, even when their passages are reordered.

Documents and items are joined on *seeds*, n-grams of ``min_match`` tokens. Pairs whose seeds could
cover enough of the item are tiled, and the fraction of the item covered determines a match.

The benchmark's size selects the join strategy. Up to ``broadcast_bytes``, a broadcast hash join
runs inside the scan. Above that, seeds are shuffled (``seed_join``). Both return the same rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, size, struct

from edgelog.llm.seed_join import TILES_SCHEMA, find_contained_items
from edgelog.llm.seeds import SeedIndex
from edgelog.llm.texts import map_texts, text_digest, utf8
from edgelog.operators.joins import Lookup, join_lookups


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items and the thresholds for matching them against documents.

    Tokens are lower-cased runs of letters and digits. A document contains an item if tiles of at
    least ``min_match`` tokens cover ``min_coverage`` of the item's tokens. Items that are null or
    shorter than ``min_match`` tokens never match, and duplicate rows count once.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_column: str = "text"
    min_match: int = 4
    min_coverage: float = 0.6
    broadcast_bytes: int = 8 * 2**20

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError("need min_match >= 1 and 0 < min_coverage <= 1")


def find_contamination(
    docs: DataFrame,
    benchmark: Benchmark,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and a benchmark item.

    The output has the document's id, ``item_id``, ``item_tokens``, ``coverage`` and ``tiles``.
    Null and empty texts never match. Ids pass through unchanged, even if null or duplicated.
    Other columns are ignored.
    """
    if _fits_broadcast(benchmark):
        return docs.select(
            id_column, inline(_match_by_broadcast(benchmark, text_column))
        )
    rows = docs.select(
        col(id_column).alias("id"), text_digest(text_column).alias("digest")
    )
    matches = Lookup(_match_by_join(docs, benchmark, text_column), "digest", "inner")
    return join_lookups(rows, matches, spread_by=["id"]).select(
        col("id").alias(id_column), "item_id", "item_tokens", "coverage", "tiles"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: Benchmark, text_column: str = "text"
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null texts and duplicate clean rows are kept."""
    if _fits_broadcast(benchmark):
        return docs.filter(size(_match_by_broadcast(benchmark, text_column)) == 0)
    contaminated = (
        _match_by_join(docs, benchmark, text_column).select("digest").distinct()
    )
    rows = docs.select(
        text_digest(text_column).alias("digest"), struct("*").alias("row")
    )
    # Only evaluated for a salted join. Unlike the struct, the string is hashable for any schema.
    rows = rows.withColumn("spelled", col("row").cast("string"))
    return join_lookups(
        rows, Lookup(contaminated, "digest", "anti"), spread_by=["spelled"]
    ).select("row.*")


def _distinct_items(benchmark: Benchmark) -> DataFrame:
    columns = col(benchmark.id_column).alias("item_id"), utf8(
        benchmark.text_column
    ).alias("text")
    return benchmark.items.select(*columns).distinct()


def _fits_broadcast(benchmark: Benchmark) -> bool:
    size_bytes = (
        _distinct_items(benchmark).agg(F.sum(length("text") + 16)).first()[0] or 0
    )
    return size_bytes <= benchmark.broadcast_bytes


def _match_by_broadcast(benchmark: Benchmark, text_column: str) -> Column:
    """Return an array column of the items in each text. The benchmark must fit in a broadcast."""
    items = _distinct_items(benchmark)
    return_type = f"""array<struct<
        item_id: {items.schema["item_id"].dataType.simpleString()}, item_tokens: int,
        coverage: double, tiles: {TILES_SCHEMA}>>"""
    rows = items.collect()
    ids = [row["item_id"] for row in rows]
    texts = [bytes(row["text"]) for row in rows]
    index = SeedIndex(ids, texts, benchmark.min_match, benchmark.min_coverage)
    # Spark automatically broadcasts a closure of this size to the executors.
    return map_texts(text_column, index.search, return_type)


def _match_by_join(
    docs: DataFrame, benchmark: Benchmark, text_column: str
) -> DataFrame:
    texts = docs.select(
        text_digest(text_column).alias("digest"), utf8(text_column).alias("text")
    )
    return find_contained_items(
        texts, _distinct_items(benchmark), benchmark.min_match, benchmark.min_coverage
    )
