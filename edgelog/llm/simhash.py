"""Near-duplicate detection using SimHash and pigeonhole blocking (Manku et al., 2007).

If fingerprints are split into b blocks, any two within Hamming distance d match on at least b - d
blocks. Joining on every combination of b - d blocks therefore finds all near-duplicate pairs.
"""

import math
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct, xxhash64

from edgelog.llm.buckets import Pairs, assign_tiles, compare_tiles, union_sets
from edgelog.llm.texts import map_texts, row_key, split_text_chunks
from edgelog.operators.graphs import connected_components
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import Scratch, materialize

BITS = 64
SEED = 42
SHARD_ROWS = 512
# Extra join key bits beyond what the corpus size requires, to keep random collisions rare.
SPARE_KEY_BITS = 4
MAX_JOIN_KEYS = 100


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text.

    Each bit is set if it is set in the XXH64 hash of more than half of the text's shingles. Words
    are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. Null or blank text has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda texts: [_simhash(t, shingle_words) for t in texts], "bigint"
    )


def find_near_duplicate_groups(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. It is null only if every id in
    the component is null. Null and blank texts are grouped together. Duplicate rows are preserved
    in the output. Other columns are ignored.
    """
    fingerprints_df = materialize(
        _compute_fingerprints(docs_df, id_column, text_column, shingle_words)
    )
    component_lookup = Lookup(_assign_components(fingerprints_df, max_distance), "node")
    return join_lookups(fingerprints_df, component_lookup, spread_by=["key"]).select(
        col("key.id").alias(id_column),
        col("node").alias("fingerprint"),
        col("component.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties between rows with the same id and text are broken arbitrarily.
    """
    fingerprints_df = _compute_fingerprints(
        docs_df, id_column, text_column, shingle_words
    )
    canonical_keys_df = _assign_components(fingerprints_df, max_distance).selectExpr(
        "component AS key", "true AS kept"
    )
    keyed_df = docs_df.select(
        row_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )
    # A single aggregation both joins and deduplicates. Texts are shuffled once, and each task
    # emits a heavily duplicated row only once.
    grouped_by_key = keyed_df.unionByName(
        canonical_keys_df, allowMissingColumns=True
    ).groupBy("key")
    flagged_df = grouped_by_key.agg(
        expr("first(row, true) AS row"), expr("bool_or(kept) AS kept")
    )
    return flagged_df.filter("kept").select("row.*")


def find_near_duplicate_edges(
    nodes_df: DataFrame, size: int, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Return edges that connect all near-duplicate fingerprints, directly or transitively.

    ``nodes_df`` holds ``size`` distinct fingerprints in its ``node`` column.
    """
    join_keys = [
        xxhash64(lit(mask), col("node").bitwiseAND(lit(mask)))
        for mask in block_masks(size, max_distance)
    ]
    bucketed_df = nodes_df.select("node", explode(array(*join_keys)).alias("bucket"))
    bucketed_df = bucketed_df.selectExpr("*", "true AS home", "int(NULL) AS clique")

    def verify_pairs(rows: pa.RecordBatch, pairs: Pairs) -> dict:
        fingerprints = rows["node"].to_numpy()
        roots = np.arange(len(rows))
        bits = fingerprints.view(np.uint64)
        for left, right in pairs:
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_sets(roots, left[is_match], right[is_match])
        is_non_root = fingerprints != fingerprints[roots]
        return {
            "src": fingerprints[is_non_root],
            "dst": fingerprints[roots[is_non_root]],
        }

    tiles_df = assign_tiles(bucketed_df, scratch, SHARD_ROWS).drop("home", "clique")
    return compare_tiles(tiles_df, verify_pairs, "src bigint, dst bigint")


def block_masks(size: int, max_distance: int) -> list[int]:
    """Return bit masks such that fingerprints within ``max_distance`` match on at least one.

    A larger corpus uses more blocks and thus longer join keys. This affects performance only,
    never which fingerprints are connected.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    target_bits = math.log2(max(size, 1)) + SPARE_KEY_BITS
    num_blocks = next(
        num_blocks
        for num_blocks in count(max_distance + 1)
        if BITS * (num_blocks - max_distance) / num_blocks >= target_bits
        or math.comb(num_blocks + 1, max_distance) > MAX_JOIN_KEYS
    )
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(masks, num_blocks - max_distance)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(
    docs_df: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    """Return each row's ``key``, and its fingerprint as ``node``."""
    key = row_key(id_column, text_column)
    node = fingerprint(text_column, shingle_words)
    return docs_df.select(key.alias("key"), node.alias("node"))


def _assign_components(rows: DataFrame, max_distance: int) -> DataFrame:
    """Label each distinct ``node`` with the smallest key in its connected ``component``."""
    with Scratch(rows.sparkSession) as scratch:
        distinct_df = rows.groupBy("node").agg(F.min("key").alias("key"))
        nodes_df, metrics = scratch.save_and_measure(distinct_df, size=F.count("*"))
        edges_df = find_near_duplicate_edges(
            nodes_df, metrics["size"], max_distance, scratch
        )
        return connected_components(nodes_df, edges_df, named_by="key").drop("size")


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, num_shingles, words = np.zeros(BITS, np.int64), 0, []
    for chunk in split_text_chunks(text):
        words += chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    if words and not num_shingles:
        return _simhash(b" ".join(words), len(words))
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()
