"""File-based and Kafka topics. Both read and write rows matching ``schemas.MESSAGE_SCHEMA``."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.partitions import target_parallelism
from rollbook.schemas import MESSAGE_SCHEMA
from rollbook.sources.tables import stream_parquet, table_path

# Maps the column names of Spark's Kafka source to those of the message schema.
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
    "key": "msg_key",
    "value": "msg_value",
}

# Without a limit, a backlog would run as one micro-batch, with no progress committed until it ends.
_MESSAGES_PER_TASK = 100_000


class Topic(Protocol):
    """An append-only message log."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages to the topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, such as an archive; ``options`` are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, **self.options)

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.select(*MESSAGE_SCHEMA.names).write.mode("append").parquet(
            self.path
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read)

    def stream(self, spark: SparkSession) -> DataFrame:
        max_offsets = target_parallelism(spark) * _MESSAGES_PER_TASK
        return self._load(
            spark, spark.readStream.option("maxOffsetsPerTrigger", str(max_offsets))
        )

    def publish(self, messages_df: DataFrame) -> None:
        records_df = messages_df.select("msg_key", "msg_value").toDF("key", "value")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records_df.write.format("kafka").options(**options).mode("append").save()

    def _load(self, spark: SparkSession, reader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Without this, each Kafka partition is read by a single task regardless of its volume.
            "minPartitions": str(target_parallelism(spark)),
            **self.options,
        }
        records_df = reader.format("kafka").options(**options).load()
        return records_df.withColumnsRenamed(_KAFKA_COLUMNS).select(
            *MESSAGE_SCHEMA.names
        )


def open_archived_topic(base_dir: str) -> FolderTopic:
    """Open the ``profile_messages`` table under ``base_dir`` as a topic."""
    return FolderTopic(table_path(base_dir, "profile_messages"))
