"""Decompress gzipped log objects.

Spark picks codecs by file extension and either fails the job or returns partial data for a corrupt
file, so this step runs in Python. Objects are decompressed as streams and emitted in bounded-size
blocks, so a large object cannot exhaust task memory and can be split across downstream tasks.

An object is readable if it is one or more complete gzip members that decompress to valid UTF-8.
"""

import codecs
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgelog.operators.partitioning import estimate_size_bytes, repartition_by_size
from edgelog.sources.landing import locate

BLOCK_CHARS = 2**20
# Force a split past this length if no entry boundary is found. The object is then rejected.
MAX_ENTRY_CHARS = 2**26
# Failure reasons: the object is corrupt (unreadable), or missing or access-denied (unavailable).
UNREADABLE = "unreadable"
UNAVAILABLE = "unavailable"

_READ_BYTES = 2**16
_BATCH_CHARS = 2**23
_GZIP_FORMAT = zlib.MAX_WBITS | 16
_ADJACENT_OBJECTS_PATTERN = re.compile(r"\}[ \t\r\n]*(?=\{)")
_ESCAPE_PATTERN = re.compile(r"\\.")
# Arrow has no exception class for object store permission errors, so match on the message.
_ACCESS_DENIED_PATTERN = re.compile("ACCESS_DENIED|PERMISSION_DENIED")

Opener = Callable[[], BinaryIO]
# Returns the first valid split offset in a string, searching from a given position.
BoundaryFinder = Callable[[str, int], int | None]


def line_end(text: str, start: int) -> int | None:
    """Return the offset after the next line feed, or None if there is none."""
    return text.find("\n", start) + 1 or None


def entry_end(text: str, start: int) -> int | None:
    """Return the offset of the next entry boundary. ``text`` must begin outside a JSON string.

    Strings never span lines, so a brace is outside a string if an even number of unescaped quotes
    precede it on its line.
    """
    offset = quote_count = 0
    for match in _ADJACENT_OBJECTS_PATTERN.finditer(text, start):
        if line_start := text.rfind("\n", offset, match.end()) + 1:
            offset, quote_count = line_start, 0
        quote_count += _ESCAPE_PATTERN.sub("", text[offset : match.end()]).count('"')
        offset = match.end()
        if quote_count % 2 == 0:
            return offset
    return len(text) if len(text) > MAX_ENTRY_CHARS else None


def decompress_objects(
    objects: DataFrame, find_boundary: BoundaryFinder, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Decompress objects into numbered blocks, split at the first boundary past ``block_chars``.

    A readable object yields at least one block, possibly empty, and its last line always ends in a
    line feed. A failed object yields exactly one block, with null ``text`` and a ``fault`` reason.
    ``first_line`` is the number of line feeds before the block.
    """

    def decompress_object(opener: Opener) -> Iterator[tuple]:
        blocks = _read_blocks(opener, find_boundary, block_chars)
        first_line = 0
        try:
            # Validate multi-block objects in full first to avoid emitting partial output.
            if len(head := list(islice(blocks, 2))) > 1:
                deque(_read_text(opener), maxlen=0)
        except Exception as error:
            yield 0, 0, None, _classify_error(error)
            return
        for block_no, text in enumerate(chain(head, blocks)):
            yield block_no, first_line, text, None
            first_line += text.count("\n")

    columns = "block bigint, first_line bigint, text string, fault string"
    return _map_objects(objects, decompress_object, columns)


def scan_lines(objects: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return one row per line of each readable object, and one numbered -1 per failed object."""
    lines = r"split(left(text, length(text) - 1), '\n')"
    return (
        decompress_objects(objects, line_end, block_chars)
        .where("text IS DISTINCT FROM ''")
        .selectExpr(
            "object_name",
            "first_line",
            f"posexplode_outer({lines}) AS (position, line)",
        )
        .selectExpr(
            "object_name",
            "coalesce(first_line + position, -1) AS line_no",
            "line",
            "line IS NOT NULL AS readable",
        )
    )


def fingerprint_objects(objects: DataFrame) -> DataFrame:
    """Return each readable object's decompressed size and decompressed and raw SHA-256 digests."""

    def fingerprint_object(opener: Opener) -> Iterator[tuple]:
        compressed_hash = hashlib.sha256()
        decompressed_hash = hashlib.sha256()
        size = 0
        try:
            for data in map(str.encode, _read_text(opener)):
                decompressed_hash.update(data)
                size += len(data)
        except (zlib.error, UnicodeDecodeError):
            return
        for data in _read_chunks(opener):
            compressed_hash.update(data)
        yield size, decompressed_hash.digest(), compressed_hash.digest()

    schema = "unpacked_bytes bigint, unpacked_digest binary, packed_digest binary"
    return _map_objects(objects, fingerprint_object, schema)


def estimate_compressed_bytes(objects: DataFrame) -> int:
    """Estimate the total compressed size of the objects in bytes."""
    if "content" in objects.columns:
        return estimate_size_bytes(objects)
    return objects.selectExpr("coalesce(sum(size), 0)").first()[0]


def _map_objects(
    objects: DataFrame, map_fn: Callable[[Opener], Iterable[tuple]], columns: str
) -> DataFrame:
    """Apply ``map_fn`` to each object, read from its inline ``content`` or its ``landing`` path."""
    schema = StructType.fromDDL(
        f"object_name string, delivered_at timestamp, {columns}"
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_uri = cache(locate)
        rows, buffered_chars = [], 0
        for source in chain.from_iterable(batch.to_pylist() for batch in batches):
            for values in map_fn(partial(_open_object, source, resolve_uri)):
                rows.append((source["object_name"], source["delivered_at"], *values))
                buffered_chars += sum(
                    len(value) for value in rows[-1] if isinstance(value, str)
                )
                if buffered_chars >= _BATCH_CHARS:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                    rows, buffered_chars = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    if "content" not in objects.columns:
        objects = repartition_by_size(
            objects, "object_name", size=estimate_compressed_bytes(objects)
        )
    return objects.mapInArrow(map_partition, schema)


def _open_object(source: dict, resolve_uri: Callable) -> BinaryIO:
    if "content" in source:
        return io.BytesIO(source["content"])
    filesystem, folder = resolve_uri(source["landing"])
    return filesystem.open_input_stream(
        f"{folder}/{source['object_name']}", compression=None
    )


def _read_chunks(opener: Opener) -> Iterator[bytes]:
    with opener() as stream:
        yield from iter(partial(stream.read, _READ_BYTES), b"")


def _decompress_gzip(opener: Opener) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    for data in _read_chunks(opener):
        while data:
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_FORMAT)
            yield decompressor.decompress(data)
            data = decompressor.unused_data
    if not decompressor.eof:
        raise zlib.error("the object ends inside a gzip member")


def _read_text(opener: Opener) -> Iterator[str]:
    return codecs.iterdecode(_decompress_gzip(opener), "utf-8")


def _read_blocks(
    opener: Opener, find_boundary: BoundaryFinder, block_chars: int
) -> Iterator[str]:
    buffer = ""
    for text in _read_text(opener):
        search_start = len(buffer)
        buffer += text
        while split_offset := find_boundary(buffer, max(block_chars, search_start)):
            yield buffer[:split_offset]
            buffer, search_start = buffer[split_offset:], 0
    yield buffer.removesuffix("\n") + "\n" if buffer else ""


def _classify_error(error: Exception) -> str:
    """Map an error to a failure reason. Re-raise unknown errors so Spark retries the task."""
    if isinstance(error, (zlib.error, UnicodeDecodeError)):
        return UNREADABLE
    if isinstance(
        error, (FileNotFoundError, PermissionError)
    ) or _ACCESS_DENIED_PATTERN.search(str(error)):
        return UNAVAILABLE
    raise error
