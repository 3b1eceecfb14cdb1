"""Shuffle-based seed join for benchmarks that are too large to broadcast.

The corpus is tokenized once, regardless of benchmark size. Seeds that pass a size-limited Bloom
filter are shuffled and joined with the items' seeds. Full texts are joined in only for candidate
pairs whose shared seeds could cover the item, and duplicate texts are tiled only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from edgelog.llm.hashing import RollingHash
from edgelog.llm.seeds import (
    TEMPLATE_OCCURRENCE_THRESHOLD,
    extract_text_seeds,
    tokenize,
)
from edgelog.llm.texts import map_texts
from edgelog.llm.tiling import greedy_string_tiling
from edgelog.operators.joins import Lookup, fits_broadcast, join_lookups
from edgelog.storage.scratch import Scratch, materialize

TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"
# Cap the Bloom filter at 2^22 64-bit words (32 MB). A fuller filter sends more false positives to
# the join, but never produces false negatives.
MAX_FILTER_ADDRESS_BITS = 22
SEEDS_PER_FILTER_WORD = 2
# Offsets of the 6-bit fields in a seed's hash that select which bits to set in its filter word.
_FILTER_SHIFTS = (24, 30, 36)


def find_contained_items(
    texts_df: DataFrame, items_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return one row for each pair of a distinct text and a benchmark item it contains.

    ``texts_df`` has a ``digest`` column, ``items_df`` has an ``item_id``, and both have a UTF-8
    ``text``. The result has ``digest``, ``item_id``, ``item_tokens``, ``coverage`` and ``tiles``.
    """
    with Scratch(texts_df.sparkSession) as scratch:
        items_df = items_df.withColumnRenamed("text", "item_text")
        items_df = scratch.save(
            items_df.withColumn("item", monotonically_increasing_id())
        )
        postings_df, metrics = scratch.save_and_measure(
            _build_postings(items_df, min_match, min_coverage, scratch), size=count("*")
        )
        candidate_seeds = _candidate_seeds(
            SeedBloomFilter(postings_df, metrics["size"]), min_match
        )
        seeds_df = scratch.save(
            texts_df.select("digest", explode(candidate_seeds).alias("seed")).distinct()
        )
        pairs_df = scratch.save(
            join_lookups(
                seeds_df, Lookup(postings_df, "seed", "inner"), spread_by=["digest"]
            )
            .groupBy("digest", "item", "item_tokens", "granted")
            .agg(_covered(min_match).alias("covered"))
            .where(expr("(covered + granted) / item_tokens") >= min_coverage)
            .select("digest", "item", "item_tokens")
        )
        text_lookup = Lookup(
            scratch.save(_get_candidate_texts(texts_df, pairs_df)), "digest", "inner"
        )
        pairs_df = join_lookups(
            pairs_df,
            Lookup(items_df, "item", "inner"),
            text_lookup,
            spread_by=pairs_df.columns,
        )
        tiled_df = pairs_df.select(
            "digest", "item_id", "item_tokens", _compute_tiles(min_match).alias("tiles")
        )
        coverage = expr(
            "aggregate(tiles, 0, (sum, tile) -> sum + tile.length) / item_tokens"
        )
        return materialize(
            tiled_df.withColumn("coverage", coverage).where(coverage >= min_coverage)
        )


class SeedBloomFilter:
    """A blocked Bloom filter over the ``seed`` column of a DataFrame with ``size`` rows."""

    def __init__(self, seeds_df: DataFrame, size: int):
        target_bits = max(size // SEEDS_PER_FILTER_WORD, 1).bit_length()
        address_bits = min(target_bits, MAX_FILTER_ADDRESS_BITS)
        self._shift = 64 - address_bits
        self._words = np.zeros(2**address_bits, np.uint64)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
        grouped_by_word = seeds_df.groupBy(
            shiftrightunsigned("seed", self._shift).alias("address")
        )
        words = grouped_by_word.agg(
            expr(f"bit_or({' | '.join(bit_exprs)}) AS word")
        ).toArrow()
        self._words[words["address"].to_numpy()] = (
            words["word"].to_numpy().view(np.uint64)
        )

    def passes(self, seeds: np.ndarray) -> np.ndarray:
        """Return a membership mask, with occasional false positives but no false negatives."""
        words = self._words[seeds >> self._shift]
        matches = np.ones(len(seeds), np.uint64)
        for shift in _FILTER_SHIFTS:
            matches &= words >> (seeds >> shift & 63)
        return matches.astype(bool)


def _build_postings(
    items_df: DataFrame, min_match: int, min_coverage: float, scratch: Scratch
) -> DataFrame:
    """Return each ``seed`` to join on, with its ``item``, position (``place``) and ``item_tokens``.

    Template seeds would match a document with every item that uses the template. If they alone
    cannot reach ``min_coverage`` for an item, they are dropped, and the tokens they cover are
    assumed to match and counted in ``granted``.
    """
    hasher = RollingHash()

    def extract_ordered_seeds(texts: list[bytes]) -> pa.Array:
        seeds, offsets = extract_text_seeds(texts, min_match, hasher)
        return pa.ListArray.from_arrays(offsets, seeds.view(np.int64))

    item_seeds_df = items_df.select(
        "item",
        map_texts("item_text", extract_ordered_seeds, "array<bigint>").alias("seeds"),
    )
    token_count_sql = f"size(seeds) + {min_match - 1} AS item_tokens"
    seeds_df = scratch.save(
        item_seeds_df.selectExpr(
            "item", token_count_sql, "posexplode(seeds) AS (place, seed)"
        )
    )
    frequent_df = (
        seeds_df.groupBy("seed")
        .count()
        .where(col("count") > TEMPLATE_OCCURRENCE_THRESHOLD)
    )
    template_seeds_df = scratch.save(frequent_df.selectExpr("seed", "true AS template"))
    template_coverage_df = scratch.save(
        join_lookups(
            seeds_df,
            Lookup(template_seeds_df, "seed", "semi"),
            spread_by=["item", "place"],
        )
        .groupBy("item", "item_tokens")
        .agg(_covered(min_match).alias("granted"))
        .where(expr("granted / item_tokens") < min_coverage)
        .drop("item_tokens")
    )
    lookups = Lookup(template_seeds_df, "seed"), Lookup(template_coverage_df, "item")
    flagged_df = join_lookups(seeds_df, *lookups, spread_by=["item", "place"])
    return (
        flagged_df.where("template IS NULL OR granted IS NULL")
        .drop("template")
        .fillna(0, "granted")
    )


def _covered(min_match: int) -> Column:
    """Return an aggregate that counts the distinct item tokens covered by a group's seeds."""
    positions_sql = f"transform(collect_set(place), start -> sequence(start, start + {min_match - 1}))"
    return expr(f"size(array_distinct(flatten({positions_sql})))")


def _candidate_seeds(bloom_filter: SeedBloomFilter, min_match: int) -> Column:
    """Return the distinct seeds of ``text`` that pass the Bloom filter."""
    hasher = RollingHash()

    def extract_matching_seeds(texts: list[bytes]) -> pa.Array:
        seeds, offsets = extract_text_seeds(texts, min_match, hasher)
        hits = np.flatnonzero(bloom_filter.passes(seeds))
        return pa.ListArray.from_arrays(
            np.searchsorted(hits, offsets), seeds[hits].view(np.int64)
        )

    return array_distinct(map_texts("text", extract_matching_seeds, "array<bigint>"))


def _get_candidate_texts(texts_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the deduplicated texts that appear in at least one candidate pair."""
    digests_df = pairs_df.select("digest")
    if fits_broadcast(digests_df):
        texts_df = texts_df.join(broadcast(digests_df), "digest", "semi")
    # Aggregate instead of joining, so each task shuffles a heavily duplicated text only once.
    combined_df = texts_df.unionByName(
        digests_df.withColumn("wanted", lit(True)), allowMissingColumns=True
    )
    merged_df = combined_df.groupBy("digest").agg(
        expr("first(text, true) AS text"), expr("bool_or(wanted) AS wanted")
    )
    return merged_df.where("wanted").drop("wanted")


def _compute_tiles(min_match: int) -> Column:
    """Return the matching tiles of ``item_text`` and ``text``, sorted by position in the item."""
    arrow_type = to_arrow_type(DataType.fromDDL(TILES_SCHEMA))

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        hasher = RollingHash()
        previous_text = None
        doc_tokens = None
        for batch in batches:
            results = []
            for item_text, text in zip(*batch):
                if text != previous_text:
                    previous_text, (doc_tokens, _) = text, tokenize(
                        [text.as_py()], hasher
                    )
                item_tokens, _ = tokenize([item_text.as_py()], hasher)
                results.append(
                    sorted(
                        greedy_string_tiling(item_tokens, doc_tokens, min_match, hasher)
                    )
                )
            yield pa.array(results, arrow_type)

    return arrow_udf(process_batches, TILES_SCHEMA)("item_text", "text")
