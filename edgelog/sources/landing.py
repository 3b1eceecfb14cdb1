"""List the log objects that the CDN delivers to the landing zone.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and fail on the
colons in timestamped names. Every object must be accounted for, so the landing directory is listed
and read on executors through Arrow file systems (local, ``s3://``, ``gs://``, ``hdfs://``).
Subdirectories at each level are distributed across tasks, which emit names in bounded batches.

A listing has ``object_name`` (the relative path), ``delivered_at``, ``size`` and ``landing`` (the
root directory). Content is fetched only on decompression, so previously loaded objects incur only
the listing cost. Listings are materialized before use: recomputing one after executor loss could
expose a new object to only some of the tasks that process its entries.
"""

import os
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgelog.schema import SCHEMAS
from edgelog.storage.files import Folder
from edgelog.storage.scratch import Scratch

LISTING_SCHEMA = (
    "object_name string, delivered_at timestamp, size bigint, landing string"
)
# Streaming plans are static, so listing is parallelized to a fixed depth (e.g. year/month/day).
STREAM_LEVELS = 3
_BATCH_ROWS = 10_000
_IS_FOLDER = "size IS NULL"


def read_landing(
    spark: SparkSession, landing: str, scratch: Scratch | None = None
) -> DataFrame:
    """List a landing directory's objects, or read a ``.parquet`` table with their ``content``.

    The listing is valid until ``scratch`` is cleaned up or, if omitted, the application stops.
    """
    if landing.endswith(".parquet"):
        return spark.read.schema(SCHEMAS["log_objects"]).parquet(landing)
    landing = Folder(spark, landing).resolved()
    scratch = scratch or Scratch(spark)
    folders = _build_root_listing(spark.range(1, numPartitions=1))
    objects = folders.limit(0)
    while True:
        listing = _expand_folders(folders, landing)
        listing, metrics = scratch.save_and_measure(
            listing, more=expr(f"bool_or({_IS_FOLDER})")
        )
        objects = objects.union(listing.filter(f"NOT {_IS_FOLDER}"))
        if not metrics["more"]:
            return objects
        folders = _repartition_listing(listing.filter(_IS_FOLDER))


def stream_landing(spark: SparkSession, landing: str) -> DataFrame:
    """Return a stream in which each micro-batch is a full listing of the landing directory.

    A slow upload can have an earlier timestamp than objects already seen, so there is no
    high-water mark. The offset only counts batches, and the consumer tracks which objects it has
    processed.
    """
    landing = Folder(spark, landing).resolved()
    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    listing = _build_root_listing(ticks)
    for _ in range(STREAM_LEVELS):
        listing = _repartition_listing(_expand_folders(listing, landing))
    return _expand_folders(listing, landing, recursive=True).filter(f"NOT {_IS_FOLDER}")


def locate(landing: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(landing, safe="/:@")))


def _build_root_listing(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "'' AS object_name",
        "timestamp(NULL) AS delivered_at",
        "bigint(NULL) AS size",
        "'' landing",
    )


def _repartition_listing(listing: DataFrame) -> DataFrame:
    return listing.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "object_name"
    )


def _expand_folders(
    listing: DataFrame, landing: str, recursive: bool = False
) -> DataFrame:
    """Replace each directory in a listing with its contents."""

    def expand_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = locate(landing)
        root = root.rstrip("/")
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            pending = batch["object_name"].filter(batch["size"].is_null()).to_pylist()
            while pending:
                entries = _list_folder(
                    filesystem, f"{root}/{pending.pop()}".rstrip("/")
                )
                row_iter = (
                    (e.path[len(root) + 1 :], e.mtime, e.size, landing) for e in entries
                )
                while rows := list(islice(row_iter, _BATCH_ROWS)):
                    yield pa.record_batch(list(zip(*rows)), batch.schema)
                    pending += [
                        name for name, _, size, _ in rows if recursive and size is None
                    ]

    return listing.mapInArrow(expand_partition, LISTING_SCHEMA)


def _list_folder(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's direct children. Arrow cannot paginate, so only local listings stream."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as children:
            entries = (filesystem.get_file_info(child.path) for child in children)
            yield from (
                entry for entry in entries if entry.type != fs.FileType.NotFound
            )
