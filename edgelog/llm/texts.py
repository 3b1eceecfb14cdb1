"""Helpers for applying Python functions to a text column in size-limited batches."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**18
# Shorter texts count as this many bytes, which caps the number of texts per batch.
MIN_TEXT_BYTES = 2**10
_SPACE = re.compile(rb"\s")
_CHARACTER_START = re.compile(rb"[^\x80-\xbf]")


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = col(text) if isinstance(text, str) else text
    return coalesce(text.cast("binary"), lit(b""))


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of a text for use as a join key, treating null as empty."""
    text_bytes = utf8(text)
    return struct(
        xxhash64(text_bytes).alias("a"), xxhash64(lit(1), text_bytes).alias("b")
    )


def row_key(doc_id: Column | str, text: Column | str) -> Column:
    """Build a join key that distinguishes documents even when ids are duplicated or null.

    The key sorts by id, nulls last. Only rows with the same id and text share a key.
    """
    doc_id = col(doc_id) if isinstance(doc_id, str) else doc_id
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("id"),
        xxhash64(text).alias("checksum"),
    )


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[bytes]], object],
    return_type: str,
    batch_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``batch_fn`` to a text column as an Arrow UDF with the DDL type ``return_type``.

    ``batch_fn`` receives a batch of UTF-8 texts and returns a list or Arrow array with one value
    per text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_texts((value.as_py() for value in batch), batch_bytes):
                values = batch_fn(texts)
                yield (
                    values
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
        # The worker is reused by other jobs, and Arrow would otherwise retain its largest buffers.
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, spark_type)(utf8(text))


def batch_texts(
    texts: Iterable[bytes], batch_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches, sized by default to fit in the CPU cache."""
    batch, total_bytes = [], 0
    for text in texts:
        batch.append(text)
        total_bytes += max(len(text), MIN_TEXT_BYTES)
        if total_bytes >= batch_bytes:
            yield batch
            batch, total_bytes = [], 0
    if batch:
        yield batch


def split_text_chunks(text: bytes, split_words: bool = False) -> Iterator[bytes]:
    """Split a text at whitespace into chunks of about ``CHUNK_BYTES``.

    With ``split_words``, a word longer than a chunk is split at a character boundary.
    """
    start = 0
    while start < len(text):
        min_end = start + CHUNK_BYTES
        boundary = _SPACE.search(
            text, min_end, min_end + CHUNK_BYTES if split_words else len(text)
        )
        if split_words and not boundary:
            boundary = _CHARACTER_START.search(text, min_end + CHUNK_BYTES)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def iter_lowercase_code_points(
    texts: list[bytes], char_filter: Callable[[str], bool]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of lowercase code points, with the source text index of each code point.

    Characters rejected by ``char_filter`` become 0, and each text is padded with a 0 on both sides.
    """
    indexed_chunks = [
        (row, chunk)
        for row, text in enumerate(texts)
        for chunk in split_text_chunks(text, True)
    ]
    row_indices = iter(row for row, _ in indexed_chunks)
    for batch in batch_texts(chunk for _, chunk in indexed_chunks):
        decoded = [f" {chunk.decode(errors='replace')} " for chunk in batch]
        code_points = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        counts = np.bincount(code_points)
        lowercase_table = np.zeros(len(counts), np.uint32)
        for code_point in np.flatnonzero(counts).tolist():
            if char_filter(chr(code_point)):
                lowercase_table[code_point] = ord(chr(code_point).lower()[0])
        text_indices = np.repeat(
            [next(row_indices) for _ in decoded], [len(chunk) for chunk in decoded]
        )
        yield lowercase_table[code_points], text_indices
