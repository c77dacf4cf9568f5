"""File-based stores that are written one batch at a time.

A stream replays a batch after a failure, so batch writes must be idempotent. Files that exist in a
store's directory before its first batch remain part of the store.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.fields import object_id
from rollbook.functions.payloads import encode_envelope
from rollbook.operators.aggregates import get_latest_records
from rollbook.schemas import DOCUMENT_SCHEMA, PROFILE_SCHEMA, VERSION_SCHEMA
from rollbook.sources import files

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Store(Protocol):
    """A table or collection used as a streaming sink."""

    def create(self, spark: SparkSession) -> None:
        """Create the store if it does not exist, preserving any existing data."""

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch, keeping only the columns in the store's schema."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the store."""


class DocumentStore(Store, Protocol):
    """A store of analytics documents."""

    def export(self, spark: SparkSession) -> DataFrame:
        """Return all documents, each with a unique ``object_id`` prefixed by its insert time."""

    def dump(self, spark: SparkSession) -> DataFrame:
        """Return each document with all of its fields as ``doc_json``, plus a unique ``line_id``."""


@dataclass(frozen=True)
class AppendOnlyFileStore:
    """An append-only store with one subdirectory per batch."""

    path: str
    schema: StructType
    file_format: str = "parquet"

    def create(self, spark: SparkSession) -> None:
        files.make_folder(spark, self.path)

    def write(self, df: DataFrame, batch_name: str) -> None:
        writer = df.select(*self.schema.names).write.format(self.file_format)
        writer.option(_SUCCESS_MARKER_OPTION, "true").mode("overwrite").save(
            self.batch_folder(batch_name)
        )

    def read(self, spark: SparkSession, paths: Sequence[str] = ()) -> DataFrame:
        """Read the whole store, or only the given files and batch directories."""
        reader = spark.read.format(self.file_format).schema(self.schema)
        return reader.option("recursiveFileLookup", "true").load(
            list(paths) or self.path
        )

    def read_batches(
        self, spark: SparkSession, batch_names: Iterable[str]
    ) -> DataFrame:
        """Read the named batches."""
        return self.read(
            spark, [self.batch_folder(batch_name) for batch_name in batch_names]
        )

    def complete_batches(self, spark: SparkSession, pattern: str = "*") -> list[str]:
        """Return the names of committed batches that match a glob pattern."""
        success_markers = files.glob_paths(
            spark, files.child(self.batch_folder(pattern), _SUCCESS_MARKER)
        )
        return [
            posixpath.dirname(marker).rpartition("=")[2] for marker in success_markers
        ]

    def batch_folder(self, batch_name: str) -> str:
        """Return the directory of a batch."""
        return files.child(self.path, f"batch={batch_name}")


class DocumentFileStore(AppendOnlyFileStore):
    """File-based analytics document store. Documents are assigned a key only on export."""

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch unless it is already committed, which avoids reparsing on retry."""
        if not self.complete_batches(df.sparkSession, batch_name):
            super().write(df, batch_name)

    def export(self, spark: SparkSession) -> DataFrame:
        document_id = object_id(
            "_metadata.file_modification_time", F.monotonically_increasing_id()
        )
        return self.read(spark).select(
            document_id.alias("object_id"), *self.schema.names
        )

    def dump(self, spark: SparkSession) -> DataFrame:
        if self.file_format == "json":
            json_df = spark.read.text(self.path, recursiveFileLookup=True)
        else:
            json_df = self.read(spark).select(encode_envelope(F.struct("*")))
        return to_export_lines(json_df)


@dataclass(frozen=True)
class KeyedFileStore:
    """A merge-on-read store of the latest row per key, ordered by the ``version`` columns.

    Writes append versions and reads select the latest, so upsert cost depends on the batch size
    rather than the table size, and a late-arriving row never overwrites a newer one. Keys must be
    unique within a batch.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    version: StructType
    _own_folders: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @property
    def versions(self) -> AppendOnlyFileStore:
        """The underlying store of all written rows, including their version columns."""
        return AppendOnlyFileStore(self.path, StructType([*self.schema, *self.version]))

    def create(self, spark: SparkSession) -> None:
        self.versions.create(spark)

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch unless it is already committed, which avoids rehashing on retry."""
        if not self.versions.complete_batches(df.sparkSession, batch_name):
            self.versions.write(df, batch_name)
            self._own_folders.add(self.versions.batch_folder(batch_name))

    def read(self, spark: SparkSession, columns: Sequence[str] = ()) -> DataFrame:
        """Read the latest row per key, optionally pruned to the given columns.

        Deduplication shuffles whole rows, and a later ``select`` cannot prune that shuffle.
        """
        columns = columns or self.schema.names
        required_fields = [f for f in self.schema if f.name in (*self.keys, *columns)]
        return (
            replace(self, schema=StructType(required_fields))
            .read_versioned(spark)
            .select(*columns)
        )

    def read_versioned(self, spark: SparkSession) -> DataFrame:
        """Read the latest row per key, including the version columns."""
        return self._newest(
            spark, files.glob_paths(spark, files.child(self.path, "[^_.]*"))
        )

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact the committed batches into one and return the superseded directories.

        Reads give the same result with or without those directories, so this is safe while a
        stream is running, and they can be deleted later.
        """
        batch_dirs = list(
            map(self.versions.batch_folder, self.versions.complete_batches(spark))
        )
        if len(batch_dirs) < 2:
            return []
        self.write(self._newest(spark, batch_dirs), new_batch_name("compacted"))
        return batch_dirs

    def retire(self, spark: SparkSession, superseded_dirs: Sequence[str]) -> list[str]:
        """Delete the directories returned by ``compact`` that this instance wrote.

        Returns the remaining directories, which belong to other runs and are left for their owner
        to delete.
        """
        unowned_dirs = [
            batch_dir
            for batch_dir in superseded_dirs
            if batch_dir not in self._own_folders
        ]
        for batch_dir in self._own_folders.intersection(superseded_dirs):
            fs, hadoop_path = files.get_filesystem_and_path(spark, batch_dir)
            fs.delete(hadoop_path, True)
            self._own_folders.remove(batch_dir)
        return unowned_dirs

    def _newest(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read the latest row per key. A single batch, e.g. a compacted table, needs no shuffle."""
        df = self.versions.read(spark, paths)
        return (
            get_latest_records(df, self.keys, self.version.names)
            if len(paths) > 1
            else df
        )


@dataclass(frozen=True)
class ReportFileStore:
    """A store of the last non-empty batch. The previous batch remains until the new one commits."""

    path: str
    schema: StructType

    def create(self, spark: SparkSession) -> None:
        files.make_folder(spark, self.path)

    def write(self, df: DataFrame, batch_name: str) -> None:
        report_df = df.select(*self.schema.names, F.lit("current").alias("edition"))
        writer = report_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("edition").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema).parquet(self.path).select(*self.schema.names)
        )


def to_export_lines(json_df: DataFrame) -> DataFrame:
    """Convert a column of JSON strings to the export format: ``line_id`` and ``doc_json``."""
    return json_df.select(F.monotonically_increasing_id(), "*").toDF(
        "line_id", "doc_json"
    )


def new_batch_name(prefix: str) -> str:
    """Generate a unique name for a batch written outside a stream."""
    return f"{prefix}-{uuid.uuid4().hex}"


def open_profile_file_store(path: str) -> KeyedFileStore:
    """Open a file-based profile store, keyed by id."""
    return KeyedFileStore(str(path), PROFILE_SCHEMA, ("id",), VERSION_SCHEMA)


def open_document_file_store(
    path: str, file_format: str = "parquet"
) -> DocumentFileStore:
    """Open a file-based analytics document store."""
    return DocumentFileStore(str(path), DOCUMENT_SCHEMA, file_format)
