"""Helpers for starting streaming queries and publishing their results per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructType

from rollbook.sources import files
from rollbook.sources.stores import ReportFileStore
from rollbook.sources.tables import table_path
from rollbook.streaming.changes import ChangeLog, keep_latest_by_key

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a callable that reads the output published so far."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. "30 seconds"), or ``availableNow``."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        with _use_rocksdb_state(self.spark):
            return self.writer.trigger(**trigger).start()

    def run(self, interval: str | None = None) -> None:
        """Start the query and block until it terminates. Failures propagate to the caller."""
        self.start(interval).awaitTermination()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.run()
        return self.result()


def create_checkpointed_writer(
    df: DataFrame, folder: str, output_mode: str = "append"
) -> DataStreamWriter:
    """Create a stream writer that checkpoints its progress and state in the job's folder."""
    checkpoint_dir = files.child(folder, "checkpoint")
    return df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )


def get_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across retries and unique across checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def has_state(spark: SparkSession, checkpoint_dir: str) -> bool:
    """Return whether the checkpoint contains operator state, e.g. from deduplication."""
    filesystem, state_path = files.get_filesystem_and_path(
        spark, files.child(checkpoint_dir, "state")
    )
    return filesystem.exists(state_path)


def with_batch_number(df: DataFrame) -> DataFrame:
    """Add ``batch_number``, which increases with each batch and is stable across retries.

    The batch id is only exposed to tasks. SQL exposes the batch timestamp, but that can go
    backwards if the clock does.
    """

    @F.arrow_udf(LongType())
    def get_batch_id(placeholder: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(batch_id, len(placeholder))

    return df.withColumn("batch_number", get_batch_id(F.lit(True)))


def is_new_group() -> Column:
    """Return an aggregate that is true for groups first seen in the current batch.

    Requires the column added by ``with_batch_number``.
    """
    return F.min("batch_number") == F.max("batch_number")


def publish_report(aggregated_df: DataFrame, folder: str) -> StreamJob:
    """Write a small streaming aggregate in full after every batch."""
    spark = aggregated_df.sparkSession
    report_store = open_report_store(spark, folder, aggregated_df.schema)
    writer = create_checkpointed_writer(aggregated_df, folder, "complete").foreachBatch(
        lambda batch_df, batch_id: report_store.write(batch_df, str(batch_id))
    )
    return StreamJob(spark, writer, lambda: report_store.read(spark))


def publish_changes(
    aggregated_df: DataFrame, keys: list[str], folder: str
) -> StreamJob:
    """Write only the updated rows of a large streaming aggregate after every batch."""
    spark = aggregated_df.sparkSession
    change_log = ChangeLog(
        spark,
        files.child(folder, "changes"),
        aggregated_df.schema,
        keep_latest_by_key(keys),
    )
    writer = create_checkpointed_writer(aggregated_df, folder, "update").foreachBatch(
        change_log.write
    )
    return StreamJob(spark, writer, change_log.read)


def publish_rows(df: DataFrame, folder: str, table: str) -> StreamJob:
    """Append each row of a stream, exactly once, to a table in the job's folder."""
    spark = df.sparkSession
    path = table_path(folder, table)
    files.make_folder(spark, path)
    writer = (
        create_checkpointed_writer(df, folder).format("parquet").option("path", path)
    )
    return StreamJob(spark, writer, lambda: spark.read.schema(df.schema).parquet(path))


def open_report_store(
    spark: SparkSession, folder: str, schema: StructType
) -> ReportFileStore:
    """Open or create the job's report store, where each write overwrites the whole report."""
    report_store = ReportFileStore(files.child(folder, "report"), schema)
    report_store.create(spark)
    return report_store


@contextmanager
def _use_rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable the RocksDB state store, unless the session already sets a provider.

    State without a watermark outgrows the heap. A query copies the config when it starts, so the
    session config is restored on exit.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_CONFIG if spark.conf.get(key, None) is None
    ]
    override_keys = unset_keys if _STATE_PROVIDER in unset_keys else []
    for key in override_keys:
        spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
    try:
        yield
    finally:
        for key in override_keys:
            spark.conf.unset(key)
