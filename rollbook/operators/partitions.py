"""Even repartitioning for expensive work, and range partitioning for order-dependent work."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import literal_array
from rollbook.sources.scratch import materialize

# Spark's default minimum split size for a file scan.
_MIN_SCAN_BYTES = 4 * 2**20


def target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to keep the cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def repartition_evenly(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows evenly across all cores.

    Spark sizes tasks by bytes, which leaves most cores idle when each row takes milliseconds.
    """
    # Hash the key: after a groupBy on it, Spark would optimize away a shuffle on the raw key and
    # lose the requested partition count.
    return df.repartition(target_parallelism(df.sparkSession), F.xxhash64(*unique_key))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small for its scan to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _MIN_SCAN_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a table, this is the compressed file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def partition_by_range(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition id as ``slice``.

    ``place`` increases by one per row within a partition. Range boundaries are sampled and vary
    between evaluations, so materialize the result, or a DataFrame derived from it, before reuse.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def with_global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based ``position`` without a single-partition sort. ``order`` must have no ties."""
    partitioned = materialize(partition_by_range(df, order))
    # Collects one row per shuffle partition, regardless of input size.
    partition_stats = (
        partitioned.groupBy("slice").agg(F.min("place"), F.count("*")).collect()
    )
    offsets = [0] * max((stats.slice + 1 for stats in partition_stats), default=0)
    position = 1
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = position - first_row_id
        position += row_count
    offset = F.get(literal_array(offsets, "long"), F.col("slice"))
    return partitioned.withColumn("position", F.col("place") + offset).drop(
        "slice", "place"
    )


def with_preceding_max(
    df: DataFrame, group_key: str, order: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add running maxima over each group's preceding rows, without moving a group to one task.

    A window over per-partition aggregates computes the maximum of all preceding partitions, which
    is then combined with the running maximum within each partition.

    Args:
        group_key: The grouping column. Must not contain nulls.
        order: The sort column. Must be unique within a group.
        columns: A mapping from each output column to the source column to take the maximum of.
    """
    partitioned = materialize(partition_by_range(df, [group_key, order]).drop("place"))
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(group_key).orderBy("slice").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(group_key, "slice").orderBy(order).rowsBetween(*frame)
    )
    prefix_maxima = partitioned.groupBy(group_key, "slice").agg(
        *(
            F.max(F.max(source)).over(preceding_partitions).alias(name)
            for name, source in columns.items()
        )
    )
    maxima = {
        name: F.greatest(F.max(source).over(preceding_rows), name)
        for name, source in columns.items()
    }
    return (
        partitioned.join(prefix_maxima, [group_key, "slice"])
        .withColumns(maxima)
        .drop("slice")
    )
