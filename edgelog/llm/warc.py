"""Write web pages to ``.warc.zst`` archives and read archives into a DataFrame of records.

Tasks stream the files, so memory usage scales with the largest record, not the largest archive.
"""

import io
import math
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha2, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from edgelog.llm.texts import utf8
from edgelog.llm.warc_format import build_dictionary_frame, format_record, read_records
from edgelog.operators.joins import Lookup, join_lookups
from edgelog.sources.landing import locate
from edgelog.storage.files import Folder

# WARC extension field that stores the source page id.
PAGE_ID_FIELD = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "manifest.parquet"
# The compression dictionary is trained on a sample of page prefixes, where markup is most similar.
DICTIONARY_BYTES = 2**16
SAMPLE_PAGES = 1_000
SAMPLE_PAGE_BYTES = 2**13
BYTES_PER_TASK = 64 * 2**20
BATCH_BYTES = 4 * 2**20
_FILES_SCHEMA = "path string, length bigint"
_RECORDS_SCHEMA = """archive string, offset bigint, headers map<string, string>, http_headers string,
              payload binary, error string"""
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write one record per row to a new folder, and return each file's ``path`` and ``length``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id is
    written as a response and its duplicates as revisit records. Rows tied for that id are all
    responses, and null ids sort last. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and extra columns are ignored. Empty input produces no archives.

    Files roll over once they reach ``archive_bytes``. The manifest is committed last and lists
    only files from successful tasks, so task retries cannot duplicate records. A sidecar,
    ``originals.parquet``, stores the digest and smallest id of every deduplicated payload.
    """
    spark = pages.sparkSession
    payload = utf8(html_column)
    hashed_pages = pages.select(
        col(id_column).alias("id"),
        col(url_column).alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    target = Folder(spark, folder)
    duplicates.write.parquet(f"{target.path}/originals.parquet")
    originals = spark.read.schema(duplicates.schema).parquet(
        f"{target.path}/originals.parquet"
    )
    is_revisit = "first IS NOT NULL AND NOT id <=> first"
    records = join_lookups(
        hashed_pages, Lookup(originals, "digest"), spread_by=["id"]
    ).selectExpr(
        "string(id) AS id",
        "url",
        "digest",
        "size",
        f"IF({is_revisit}, string(first), NULL) AS original",
        f"IF({is_revisit}, X'', payload) AS payload",
    )
    dictionary = _train_dictionary(hashed_pages)
    location = target.resolved()
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = locate(location)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_checksum=True
        ).compress
        rows = (row for batch in batches for row in zip(*batch.columns))
        frames = (
            compress(_format_page_record(date, *(v.as_py() for v in row)))
            for row in rows
        )
        for file_index, first_frame in zip(count(), frames):
            name = (
                f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.zst"
            )
            temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                bytes_written = (
                    file.write(build_dictionary_frame(dictionary)) if dictionary else 0
                )
                for frame in chain([first_frame], frames):
                    bytes_written += file.write(frame)
                    if bytes_written >= archive_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"path": [f"{location}/{name}"], "length": [bytes_written]}
            )

    records.mapInArrow(write_partition, _FILES_SCHEMA).write.parquet(
        f"{target.path}/{MANIFEST}"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``length``, using the folder's manifest if present."""
    source = Folder(spark, folder)
    if source.names(f"{{{MANIFEST}}}"):
        return spark.read.schema(_FILES_SCHEMA).parquet(f"{source.path}/{MANIFEST}")
    reader = spark.read.options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
    return reader.load(source.resolved(), "binaryFile").select("path", "length")


def read_archives(files: DataFrame, max_record_bytes: int = 2**29) -> DataFrame:
    """Read the listed files into one row per record, reporting corrupt records as error rows.

    Each row has the ``archive`` path, frame ``offset``, ``headers`` keyed by lowercase name, any
    ``http_headers`` and the ``payload``. If a frame is corrupt or exceeds ``max_record_bytes``, or
    a header, length or digest is invalid, ``error`` is set in place of the record's contents and
    reading continues with the next record.
    """
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    row_type = to_arrow_type(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = locate(path)
            with io.BufferedReader(fs.open_input_file(fs_path), 2**20) as stream:
                for record in read_records(stream, max_record_bytes):
                    rows.append((path, *record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    n_files, total_bytes = files.agg(F.count("*"), F.sum("length")).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_files, max(parallelism, math.ceil((total_bytes or 0) / BYTES_PER_TASK))
    )
    return (
        files.select("path")
        .repartition(max(n_partitions, 1))
        .mapInArrow(read_partition, schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit refers to.

    The struct is null for unmatched revisits and all other records. Only the requested columns
    and the record ids are joined, so omit the payload unless it is needed.
    """
    headers = col("headers")
    responses = records.where(headers["warc-type"] == "response").select(
        headers["warc-record-id"].alias("_target"), struct(*columns).alias("original")
    )
    keyed_df = records.withColumn("_target", headers["warc-refers-to"])
    is_revisit = headers["warc-type"].eqNullSafe("revisit")
    originals = Lookup(responses.dropDuplicates(["_target"]), "_target")
    resolved = join_lookups(
        keyed_df.where(is_revisit), originals, spread_by=["archive", "offset"]
    )
    non_revisits = keyed_df.where(~is_revisit)
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("_target")


def _train_dictionary(pages: DataFrame) -> bytes | None:
    """Train one Zstandard dictionary for the run, or return None if there are too few samples."""
    prefixes = pages.selectExpr(
        "url", "size", f"substring(payload, 1, {SAMPLE_PAGE_BYTES})"
    )
    samples = [
        _format_page_record("", "", url, "", size, None, bytes(payload))
        for url, size, payload in prefixes.take(SAMPLE_PAGES)
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return None


def _format_page_record(
    date: str,
    page_id: str | None,
    url: str | None,
    digest: str,
    size: int,
    original_id: str | None,
    payload: bytes,
) -> bytes:
    def make_record_id(source_id: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {source_id}').urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_FIELD: page_id and quote(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is not None:
        headers["WARC-Type"] = "revisit"
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original_id),
        }
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return format_record(headers, f"{http}\r\n\r\n".encode() + payload)
