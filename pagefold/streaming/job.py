"""Shared streaming infrastructure: the inbox file source and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagefold.session import configure, preferring
from pagefold.sinks.incremental import KeyedTable, LogTable, SteppedTable
from pagefold.sources.schemas import TABLE_SCHEMAS

FILES_PER_BATCH = 1000

# Without a watermark, state keeps one row per key indefinitely and would outgrow the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory using the declared schema of the given archive table."""
    reader = configure(spark).readStream.schema(TABLE_SCHEMAS[table_name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(inbox_dir)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint under ``output_dir``.

    On restart, Spark replays the interrupted micro-batch. Every write is tagged with a batch label
    and each table commits a label only once, so a replay neither loses nor duplicates data.
    The tables and the checkpoint must be kept or deleted together.
    """

    # Input table names, in the order ``changes`` takes their streams.
    inputs: Sequence[str] = ("meta_records",)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.folder = output_dir
        self._tables: list[SteppedTable] = []

    @abstractmethod
    def changes(self, *input_streams: DataFrame) -> DataFrame:
        """Transform the input streams into the change stream that ``apply`` consumes."""

    @abstractmethod
    def apply(self, changes: DataFrame, batch_label: str) -> None:
        """Write one micro-batch of changes. Spark commits the batch's state only if all its rows are consumed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(
        self, *input_streams: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering at interval ``every`` or, if unset, stopping after the available data.

        State is stored in RocksDB on the executors' disks, unless the session configures its own state store.
        """
        writer = (
            self.changes(*input_streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_batch)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with preferring(input_streams[0].sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.folder}/_progress")

    def catch_up(self, *input_streams: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(*input_streams).awaitTermination()
        return self.read()

    def _log_table(self, name: str, schema: str, **storage_options: Any) -> LogTable:
        self._tables.append(
            table := LogTable(
                self.spark, f"{self.folder}/{name}", schema, **storage_options
            )
        )
        return table

    def _keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str], **storage_options: Any
    ) -> KeyedTable:
        self._tables.append(
            table := KeyedTable(
                self.spark,
                f"{self.folder}/{name}",
                schema,
                key_columns,
                **storage_options,
            )
        )
        return table

    def _in_own_session(self, batch: DataFrame) -> DataFrame:
        """Rebind a micro-batch to the job's SparkSession, using a union, which inherits its left side's session.

        Stateful streams disable adaptive query execution (AQE). In the stream's session, skewed keys are not
        split and every task writes a small file to every partition directory of a table.
        """
        return self.spark.createDataFrame([], batch.schema).limit(0).union(batch)

    def _apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        batch_label = f"batch-{batch_id}"
        if any(table.has(batch_label) for table in self._tables):
            # A replay skips committed writes, so use a no-op write to ensure the batch is still consumed.
            changes.write.format("noop").mode("append").save()
        self.apply(changes, batch_label)
