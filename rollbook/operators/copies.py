"""Deduplication and duplicate numbering that scale to heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import fits_broadcast
from rollbook.sources.scratch import materialize

_COPIES_PER_RUN = 100_000


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on non-null key columns. Optimized for large rows with few duplicates.

    Duplicate keys are found from the key columns alone, and only their rows are shuffled. If those
    keys are too large to broadcast, all rows are shuffled.
    """
    keys = list(keys)
    duplicate_keys = materialize(
        df.groupBy(keys).count().filter(F.col("count") > 1).select(keys)
    )
    if not fits_broadcast(duplicate_keys):
        return df.dropDuplicates(keys)
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_keys), keys, how) for how in ("anti", "semi")
    )
    return unique_df.unionByName(duplicates_df.dropDuplicates(keys)).select(df.columns)


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Number identical rows from 0 in ``copy``. The result does not depend on input order."""
    count, start = F.col("_count"), F.col("_first")
    counts = df.groupBy(df.columns).agg(F.count("*").alias("_count"))
    chunk_starts = F.sequence(F.lit(0), count - 1, F.lit(_COPIES_PER_RUN))
    chunks = counts.withColumn("_first", F.explode(chunk_starts))
    indices = F.sequence(start, F.least(start + _COPIES_PER_RUN, count) - 1)
    return chunks.repartition(*chunks.columns).select(
        *df.columns, F.explode(indices).alias("copy")
    )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key within each Arrow batch, without a shuffle.

    Stateful joins and streaming ``dropDuplicates`` do no partial aggregation before their shuffle,
    so all duplicates of a hot key would go to one task. This step removes most of them beforehand.
    """

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(np.sort(first_rows["row_min"].to_numpy()))

    return df.mapInArrow(keep_first, df.schema)
