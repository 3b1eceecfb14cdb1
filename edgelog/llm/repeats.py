"""Find and remove repeated substrings using a distributed suffix array.

The suffix array is partitioned by anchor. Suffixes that share their first ``min_length`` bytes
have the same anchor, so every relevant LCP interval falls within a single bucket.

1. Count anchor hashes across the corpus. No repeat starts at an anchor that occurs only once or
   always has the same left context, so those suffixes are never shuffled.
2. Extract the remaining suffixes as segments, each extending as far as the text's anchors are
   shared. Identical segments are aggregated into one row with a count, and skewed buckets are
   split at pivots.
3. Sort each bucket and scan it for maximal repeats, comparing the actual bytes.

Removal only needs the byte ranges that repeats cover, so its segments end with their sheet (text
chunk) or period. To report repeats at full length, those that reach the end of their segments are
searched again with longer segments.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count_distinct,
    expr,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgelog.llm.suffix_arrays import (
    Segment,
    scan_bucket,
    split_at_pivot,
    split_by_offset,
)
from edgelog.llm.texts import batch_texts, row_key, utf8
from edgelog.llm.winnowing import Runs, Winnower
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.storage.scratch import Scratch, materialize

SHEET_BYTES = 2**15
# A bucket with more distinct segments than this is split.
BUCKET_SEGMENTS = 1_000
ROW_BATCH_SIZE = 256
_REPEAT_COLUMNS = ("repeat_id", "length", "occurrences")
_SEGMENT_COLUMNS = ("after", "before", "nearest", "farthest")
_BUCKETED_SCHEMA = (
    "positions array<int>, bucket bigint, splitting string, "
    "after binary, before binary, nearest int, farthest int"
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_maximal_repeats(
    docs_df: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    sheet_bytes: int = SHEET_BYTES,
) -> DataFrame:
    """Return every occurrence of every maximal repeat of at least ``min_length`` UTF-8 bytes.

    Each row has the ``repeat_id``, its ``length`` and total ``occurrences``, plus the document id
    and ``start`` byte offset of one occurrence. Repeats never span documents, and the result does
    not depend on ``sheet_bytes``. All nested repeats are listed, so many near-duplicates produce a
    large result, and a periodic run of n periods has about n * n / 2 occurrences;
    ``remove_repeats`` represents them as intervals instead. Nulls and duplicate rows are handled
    as in ``remove_repeats``.
    """

    def find_occurrences(segments: list[Segment]) -> Iterator[tuple]:
        for offset, suffixes, repeats in scan_bucket(segments, min_length):
            for length, first, stop in repeats:
                members, first_suffix = set(suffixes[first:stop]), suffixes[first]
                substring = (
                    first_suffix.before[:offset][::-1]
                    + first_suffix.after[: length - offset]
                )
                repeat_id, total = xxhash.xxh128_hexdigest(substring), sum(
                    m.copies for m in members
                )
                yield from (
                    (member.digest, repeat_id, length, total, offset)
                    for member in members
                )

    columns_ddl = "repeat_id string, length bigint, occurrences bigint, offset bigint"
    start_col = expr(
        "explode(transform(positions, position -> position - offset)) AS start"
    )
    texts_df = _keyed_texts(docs_df, id_column, text_column)
    complete_dfs = []
    winnower = Winnower(min_length, sheet_bytes)
    reach = max(min_length, sheet_bytes)
    with _scratch_with_shuffle_cleanup(docs_df.sparkSession) as scratch:
        bucketed_df = _bucket_by_anchor(
            texts_df, winnower, partial(winnower.segments_up_to, reach), scratch
        )
        while True:
            repeats_df = _search_buckets(
                bucketed_df, min_length, find_occurrences, columns_ddl, scratch
            )
            is_complete = expr(f"length - offset < {reach} AS ended")
            repeats_df = materialize(
                repeats_df.select(*_REPEAT_COLUMNS, "key", start_col, is_complete)
            )
            complete_dfs.append(repeats_df.where("ended"))
            truncated_df = repeats_df.where("NOT ended")
            if truncated_df.isEmpty():
                break
            reach *= 2
            bucketed_df = _bucket_by_repeat(texts_df, truncated_df, reach, scratch)
    doc_id_col = col("key.id").alias(id_column)
    return reduce(DataFrame.unionByName, complete_dfs).select(
        *_REPEAT_COLUMNS, doc_id_col, "start"
    )


def remove_repeats(
    docs_df: DataFrame,
    min_length: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    sheet_bytes: int = SHEET_BYTES,
) -> DataFrame:
    """Remove repeats and return each row's id, ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    Every occurrence of every repeat of at least ``min_length`` UTF-8 bytes is removed, including
    repeats within a single text and overlapping occurrences. Spans are maximal, end-exclusive byte
    ranges and may split a multi-byte character. Null text is treated as empty. Each row is a
    separate document even if its id is null or duplicated, so duplicate rows count as repeats of
    each other. Other columns are ignored.
    """

    def find_covered_extents(segments: list[Segment]) -> Iterator[tuple]:
        # All repeats in a segment contain its anchor, so their union is one contiguous range.
        extents = defaultdict(lambda: (0, 0))
        for offset, suffixes, repeats in scan_bucket(segments, min_length):
            max_lengths = [0] * len(suffixes)
            for length, first, stop in reversed(repeats):
                max_lengths[first:stop] = [length] * (stop - first)
            for suffix, length in zip(suffixes, max_lengths):
                if length:
                    left, right = extents[suffix.digest]
                    extents[suffix.digest] = max(left, offset), max(
                        right, length - offset
                    )
        return ((digest, *extent) for digest, extent in extents.items())

    texts_df = _keyed_texts(docs_df, id_column, text_column)
    with _scratch_with_shuffle_cleanup(docs_df.sparkSession) as scratch:
        winnower = Winnower(min_length, sheet_bytes)
        bucketed_df = _bucket_by_anchor(
            texts_df, winnower, winnower.segments_by_sheet, scratch
        )
        extents_df = _search_buckets(
            bucketed_df,
            min_length,
            find_covered_extents,
            "back int, forth int",
            scratch,
        )
        ranges_col = collect_set(struct("positions", "back", "forth")).alias("ranges")
        ranges_df = materialize(extents_df.groupBy("key").agg(ranges_col))
    joined_df = texts_df.join(ranges_df.hint("merge"), "key", "left")
    joined_df = joined_df.select(col("key.id").alias(id_column), "text", "ranges")
    columns_ddl = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    return _map_partition_rows(
        joined_df, lambda rows: (_remove_ranges(*row) for row in rows), columns_ddl
    )


def _keyed_texts(docs_df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    key = row_key(id_column, text_column)
    return docs_df.select(key.alias("key"), utf8(text_column).alias("text"))


@contextmanager
def _scratch_with_shuffle_cleanup(spark: SparkSession) -> Iterator[Scratch]:
    """Yield a scratch directory with shuffle file cleanup temporarily enabled.

    Each step is saved to scratch, so Spark can safely delete its shuffle files immediately.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Scratch(spark) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def _bucket_by_anchor(
    texts_df: DataFrame,
    winnower: Winnower,
    segment_fn: Callable[
        [bytes, set[int], set[int]], Iterable[tuple[int, Segment, list[int]]]
    ],
    scratch: Scratch,
) -> DataFrame:
    """Apply ``segment_fn`` to each text with shared anchors and bucket the segments by anchor."""

    def extract_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, text, shared, diverse in rows:
            for anchor, segment, positions in segment_fn(
                text, set(shared), set(diverse)
            ):
                yield key, positions, anchor, "pivot", *segment[:4]

    texts_df = texts_df.where(F.length("text") >= winnower.window)
    candidates_df = texts_df.join(
        _find_shared_anchors(texts_df, winnower, scratch).hint("merge"), "key"
    )
    return scratch.save(
        _map_partition_rows(candidates_df, extract_segments, _BUCKETED_SCHEMA)
    )


def _bucket_by_repeat(
    texts_df: DataFrame, repeats_df: DataFrame, reach: int, scratch: Scratch
) -> DataFrame:
    """Extract up to ``reach`` bytes from the start of each occurrence, bucketed by repeat.

    A string prefixed by a repeat can only occur where that repeat does, so no occurrence is missed.
    """

    def extract_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, text, occurrences in rows:
            for bucket, start in (occurrence.values() for occurrence in occurrences):
                after = text[start : start + reach]
                before = text[max(start - 1, 0) : start]
                yield key, [start], bucket, "pivot", after, before, 0, 0

    occurrences_col = collect_set(
        struct(xxhash64("repeat_id").alias("bucket"), "start")
    )
    occurrences_df = repeats_df.groupBy("key").agg(occurrences_col.alias("places"))
    return scratch.save(
        _map_partition_rows(
            texts_df.join(occurrences_df.hint("merge"), "key"),
            extract_segments,
            _BUCKETED_SCHEMA,
        )
    )


def _search_buckets(
    bucketed_df: DataFrame,
    min_length: int,
    search_fn: Callable[[list[Segment]], Iterable[tuple]],
    columns_ddl: str,
    scratch: Scratch,
) -> DataFrame:
    """Run ``search_fn`` per bucket and join its results to ``key`` and ``positions`` by digest."""

    def scan_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for _, bucket_rows in groupby(rows, itemgetter(1)):
            yield from search_fn(
                [Segment(*fields, digest) for digest, _, *fields in bucket_rows]
            )

    bucketed_df = _split_skewed_buckets(bucketed_df, min_length, scratch)
    header_sql = "concat_ws(' ', bucket, nearest, farthest, length(before), '')"
    digest_col = unhex(
        sha2(concat(expr(header_sql).cast("binary"), "before", "after"), 256)
    )
    bucketed_df = bucketed_df.withColumn("digest", digest_col)
    distinct_df = bucketed_df.groupBy("digest", "bucket", *_SEGMENT_COLUMNS).agg(
        F.sum(size("positions"))
    )
    sorted_df = distinct_df.repartition("bucket").sortWithinPartitions("bucket")
    results_lookup = Lookup(
        scratch.save(_map_partition_rows(sorted_df, scan_partition, columns_ddl)),
        "digest",
        "inner",
    )
    return join_lookups(
        bucketed_df.select("digest", "key", "positions"),
        results_lookup,
        spread_by=["key"],
    )


def _find_shared_anchors(
    texts_df: DataFrame, winnower: Winnower, scratch: Scratch
) -> DataFrame:
    """Return the ``shared`` anchors per ``key``, and the subset with ``diverse`` left contexts."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for text_batch in batch_texts(text.as_py() for text in batch["text"]):
                indexed_texts = enumerate(text_batch, row_offset)
                sheets = [
                    (row, runs)
                    for row, text in indexed_texts
                    for runs in winnower.sheets(text)
                ]
                row_indices, sheet_runs = zip(*sheets)
                runs = Runs(*map(np.concatenate, zip(*sheet_runs)))
                keys = batch["key"].take(
                    np.repeat(row_indices, [len(part.anchor) for part in sheet_runs])
                )
                context = pa.array(runs.context, mask=runs.opens)
                yield pa.record_batch(
                    {"key": keys, "anchor": runs.anchor, "context": context}
                )
                row_offset += len(text_batch)

    with Scratch(texts_df.sparkSession) as temp_scratch:
        schema = _build_output_schema(texts_df, "anchor bigint, context bigint")
        anchors_df = temp_scratch.save(texts_df.mapInArrow(extract_anchors, schema))
        anchor_stats_df = anchors_df.groupBy("anchor").agg(
            expr("count(*) > 1 AS shared"),
            expr("count(context) < count(*) OR min(context) < max(context) AS diverse"),
        )
        shared_lookup = Lookup(
            temp_scratch.save(anchor_stats_df.where("shared").drop("shared")),
            "anchor",
            "inner",
        )
        grouped_by_key = join_lookups(
            anchors_df.drop("context"), shared_lookup, spread_by=["key"]
        ).groupBy("key")
        shared_anchors_df = grouped_by_key.agg(
            expr("collect_set(anchor) AS shared"),
            expr("collect_set(IF(diverse, anchor, NULL)) AS diverse"),
        )
        return scratch.save(shared_anchors_df)


def _split_skewed_buckets(
    bucketed_df: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """Split oversized buckets at random pivots, as in quicksort, until none needs splitting.

    Segments contained in a pivot can only be split by offset. After that, a bucket holds prefixes
    of a single string, and the number of those does not grow with the corpus.
    """

    def split_segments(rows: Iterable[tuple]) -> Iterator[tuple]:
        for key, positions, bucket, split_mode, *fields, pivot in rows:
            if split_mode == "offset":
                parts = [
                    (label, None, part)
                    for label, part in split_by_offset(Segment(*fields))
                ]
            else:
                pivot_parts = split_at_pivot(
                    Segment(*fields), *pivot.values(), min_length
                )
                parts = [
                    (label, "pivot" if label else "offset", part)
                    for label, part in pivot_parts
                ]
            for label, next_split_mode, part in parts:
                sub_bucket = (
                    xxhash.xxh64_intdigest(f"{bucket} {label}".encode()) - 2**63
                )
                yield key, positions, sub_bucket, next_split_mode, *part[:4]

    finished_df = bucketed_df.limit(0)
    while True:
        distinct_count = count_distinct(xxhash64(*_SEGMENT_COLUMNS)).alias("size")
        sizes_df = (
            bucketed_df.where("splitting IS NOT NULL")
            .groupBy("bucket")
            .agg(distinct_count)
        )
        skewed_buckets_df = scratch.save(
            sizes_df.where(col("size") > BUCKET_SEGMENTS).select("bucket")
        )
        if skewed_buckets_df.isEmpty():
            return finished_df.unionByName(bucketed_df)
        non_skewed_df, skewed_df = (
            join_lookups(
                bucketed_df, Lookup(skewed_buckets_df, "bucket", how), spread_by=["key"]
            )
            for how in ("anti", "semi")
        )
        pivot_col = expr(
            "min_by(struct(before, after), xxhash64(bucket, before, after)) AS pivot"
        )
        pivot_lookup = Lookup(
            scratch.save(skewed_df.groupBy("bucket").agg(pivot_col)), "bucket", "inner"
        )
        skewed_df = join_lookups(bucketed_df, pivot_lookup, spread_by=["key"]).select(
            *bucketed_df.columns, "pivot"
        )
        finished_df, bucketed_df = finished_df.unionByName(non_skewed_df), scratch.save(
            _map_partition_rows(skewed_df, split_segments, _BUCKETED_SCHEMA)
        )


def _remove_ranges(doc_id: object, text: bytes, ranges: list[dict] | None) -> tuple:
    """Merge ranges into spans and return the id, original length, spans and remaining bytes."""
    if not ranges:
        return doc_id, len(text), [], text
    starts = np.sort(
        np.concatenate([np.subtract(r["positions"], r["back"]) for r in ranges])
    )
    ends = np.sort(np.concatenate([np.add(r["positions"], r["forth"]) for r in ranges]))
    gaps = starts[1:] > ends[:-1]
    starts, ends = starts[np.r_[True, gaps]].tolist(), ends[np.r_[gaps, True]].tolist()
    remaining = b"".join(
        text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])
    )
    return doc_id, len(text), list(zip(starts, ends)), remaining


def _build_output_schema(rows: DataFrame, columns_ddl: str) -> StructType:
    return StructType([rows.schema[0], *StructType.fromDDL(columns_ddl)]).toNullable()


def _map_partition_rows(
    rows: DataFrame,
    transform: Callable[[Iterable[tuple]], Iterable[tuple]],
    columns_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``.

    The output schema is the first input column followed by the columns in ``columns_ddl``.
    """
    schema = _build_output_schema(rows, columns_ddl)
    row_type = pa.struct(to_arrow_schema(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(ROW_BATCH_SIZE)
        )
        input_rows = (
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        results = iter(transform(input_rows))
        while output_rows := list(islice(results, ROW_BATCH_SIZE)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return rows.mapInArrow(process_batches, schema)
