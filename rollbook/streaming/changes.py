"""Incremental output for results that are too large to rewrite after every batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.operators.aggregates import get_latest_records
from rollbook.sources.stores import AppendOnlyFileStore

# Readers use this interval to locate the latest snapshot, so changing it breaks existing logs.
FOLD_EVERY = 100

_BATCH_NUMBER_COLUMN = "batch_number"


@dataclass(frozen=True)
class ChangeLog:
    """A file-based log of the changes made by each batch of a single stream.

    Every ``FOLD_EVERY``-th batch is merged with all earlier ones into a snapshot. Readers therefore
    open at most that many batches, however long the stream has run, and older ones may be deleted.

    Attributes:
        fold: Merges the entries of several batches into one entry per key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch containing one row per changed key. A retry overwrites it."""
        entries_df = df.select(
            *self.schema.names, F.lit(batch_id).cast("long").alias(_BATCH_NUMBER_COLUMN)
        )
        if batch_id > 0 and batch_id % FOLD_EVERY == 0:
            entries_df = self.fold(entries_df.unionByName(self.entries(batch_id - 1)))
        self._batches.write(entries_df, str(batch_id))

    def entries(self, last_batch_id: int) -> DataFrame:
        """Return the unmerged entries needed to rebuild the result as of ``last_batch_id``."""
        batch_ids = range(last_batch_id - last_batch_id % FOLD_EVERY, last_batch_id + 1)
        return self._batches.read_batches(self.spark, map(str, batch_ids))

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        last_batch_id = max(
            map(int, self._batches.complete_batches(self.spark)), default=None
        )
        if last_batch_id is None:
            return self.spark.createDataFrame([], self.schema)
        entries_df = self.entries(last_batch_id)
        return (
            self.fold(entries_df) if last_batch_id % FOLD_EVERY else entries_df
        ).select(self.schema.names)

    @property
    def _batches(self) -> AppendOnlyFileStore:
        return AppendOnlyFileStore(
            self.path,
            StructType([*self.schema, StructField(_BATCH_NUMBER_COLUMN, LongType())]),
        )


def keep_latest_by_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest entry per key."""
    return lambda df: get_latest_records(df, keys, [_BATCH_NUMBER_COLUMN])


def sum_by_key(
    keys: Sequence[str], *agg_exprs: Column
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that aggregates entries per key using ``agg_exprs``."""
    return lambda df: df.groupBy(*keys).agg(
        *agg_exprs, F.max(_BATCH_NUMBER_COLUMN).alias(_BATCH_NUMBER_COLUMN)
    )
