"""Snapshot the live topic and stores to a folder of tables for the batch jobs to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.stores import DocumentStore, Store
from rollbook.sources.tables import table_path
from rollbook.sources.topics import Topic


def take_snapshot(
    spark: SparkSession,
    folder: str,
    topic: Topic | None = None,
    profiles: Store | None = None,
    documents: DocumentStore | None = None,
) -> None:
    """Write ``profile_messages``, ``stored_profiles`` and ``analytics_docs`` for the given sources.

    Existing tables are never overwritten, because the target could be the store being copied.
    """

    def write_snapshot(df: DataFrame, table_name: str) -> None:
        df.write.mode("errorifexists").parquet(table_path(folder, table_name))

    if topic:
        write_snapshot(topic.read(spark), "profile_messages")
    if profiles:
        write_snapshot(profiles.read(spark), "stored_profiles")
    if documents:
        write_snapshot(documents.export(spark), "analytics_docs")
