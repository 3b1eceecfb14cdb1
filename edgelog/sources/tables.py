"""Read exported tables, each stored as a ``<table>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from edgelog.schema import SCHEMAS


def get_table_path(folder: str, name: str) -> str:
    """Return the path of a table in an export directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an exported table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read an exported table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # A streaming source path must be a directory or a glob. The braces turn the name into a glob.
    return reader.parquet(get_table_path(folder, f"{{{name}}}"))
