"""Materialize intermediate tables to shared storage so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from edgelog.storage.files import Folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="edgelog-"))
    return context.getCheckpointDir()


class Scratch(Folder):
    """A uniquely named temporary directory, created and owned exclusively by this instance.

    It is deleted on exit from a ``with`` block or, failing that, when the application stops.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/edgelog-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write rows to Parquet and read them back to truncate lineage and get size statistics."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``save``, but also return small aggregate metrics observed in the same pass."""
        observation = Observation()
        metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        return self.save(rows.observe(observation, *metric_exprs)), observation.get


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows that a lazy result depends on, keeping them until the application stops."""
    return Scratch(rows.sparkSession).save(rows)
