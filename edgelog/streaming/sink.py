"""Exactly-once delivery of micro-batches to tables.

Log files can arrive days late and must not be dropped, which rules out watermarks. Without them,
Spark's state store would grow unbounded. State that grows with traffic is therefore stored in the
output tables, to which each batch appends only its changes.
"""

import copy
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgelog.storage.tableset import Table, TableSet


class ForeignCheckpointError(RuntimeError):
    """The tables were written using a different checkpoint; continuing would double-count rows."""


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Trigger a micro-batch every ``interval``; if unset, process all available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()


class LiveTables(TableSet):
    """Tables under ``root`` maintained by a single streaming query.

    Each batch's changes are committed atomically with its batch id. If Spark replays the batch
    after a crash, it is detected and skipped.
    """

    TABLES: Mapping[str, Table]
    OUTPUT_MODE = "append"

    def __init__(
        self, spark: SparkSession, root: str, more: Mapping[str, Table] | None = None
    ):
        super().__init__(spark, root, {**self.TABLES, **(more or {})})
        self.checkpoint = f"{root}/_checkpoint"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to ``apply``."""
        return stream

    def apply(self, batch: DataFrame) -> None:
        """Update the tables with one micro-batch of prepared rows."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""
        raise NotImplementedError

    def follow(
        self, stream: DataFrame, interval: str | None = "1 minute"
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint."""
        prepared = self.prepare(stream)
        return start_stream(
            prepared, self._handle, self.checkpoint, interval, self.OUTPUT_MODE
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.follow(stream, interval=None).awaitTermination()
        return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if self.properties.get("query_id", query_id) != query_id:
            raise ForeignCheckpointError(self.checkpoint)
        if batch_id <= self.properties.get("batch_id", -1):
            # A replayed batch must still be executed so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
            return
        # Write through a copy so ``result`` never exposes a partially applied batch.
        writer = copy.copy(self)
        with writer.transaction():
            writer.apply(batch)
            writer.properties.update(query_id=query_id, batch_id=batch_id)
        self.refresh()
