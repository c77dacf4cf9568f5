"""SCD Type 2 history of each profile, including the versions that the upsert overwrites.

A single id may have more messages than one task can sort, so messages are range-partitioned evenly
and runs of identical values are found within each partition. For the few ids that span a partition
boundary, only the first and last run of each partition are shuffled together and merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.partitions import partition_by_range
from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

TRACKED_COLUMNS = ("gender", "username", "nationality", "email_domaine")


def build_version_history(
    messages: DataFrame,
    settings: Settings,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Return one row per id and run of unchanged tracked values, with its validity period."""
    profiles = accepted_profiles(messages, settings, tracked_columns)
    states = profiles.select(
        "id", *VERSION_ORDER, F.struct(*tracked_columns).alias("state")
    ).distinct()
    runs = materialize(
        _find_runs_within_slices(partition_by_range(states, ["id", *VERSION_ORDER]))
    )

    # Only a partition's minimum id can continue from an earlier one, so each has one candidate.
    boundary_ids = (
        runs.filter(F.col("slice") > 0).groupBy("slice").agg(F.min("id").alias("id"))
    )
    unsplit_runs = runs.join(
        F.broadcast(boundary_ids), "id", "left_anti"
    ).withColumnRenamed("run", "version")
    merged_runs = _merge_runs_across_slices(
        runs.join(F.broadcast(boundary_ids), "id", "left_semi")
    )

    versions = merged_runs.unionByName(unsplit_runs.drop("slice"))
    version = F.col("version").cast("int").alias("version")
    return versions.select(
        "id", version, "state.*", "valid_from", "valid_to", "messages"
    )


def profile_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write every version of each profile with its validity period.

    Reads the accepted ``profile_messages``, and writes and returns ``profile_history``. A new
    ``version`` begins whenever one of the ``TRACKED_COLUMNS`` changes. The current version has a
    null ``valid_to``.
    """
    history = build_version_history(
        read_table(spark, data_dir, "profile_messages"), settings
    )
    return write_table(
        history, resolve_output_folder(spark, data_dir, output_dir), "profile_history"
    )


def _find_runs_within_slices(partitioned: DataFrame) -> DataFrame:
    """Find each id's runs per partition, numbered from 1. The last run has a null ``valid_to``."""
    partition_window = Window.partitionBy("id", "slice")
    ordered_window = partition_window.orderBy("place")
    run_starts = partitioned.withColumns(
        {
            "is_start": ~F.col("state").eqNullSafe(F.lag("state").over(ordered_window)),
            "end": F.max("place").over(partition_window) + 1,
        }
    ).filter("is_start")
    return run_starts.select(
        "id",
        "slice",
        F.row_number().over(ordered_window).alias("run"),
        "state",
        F.col("msg_time").alias("valid_from"),
        F.lead("msg_time").over(ordered_window).alias("valid_to"),
        (
            F.coalesce(F.lead("place").over(ordered_window), "end") - F.col("place")
        ).alias("messages"),
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge runs into versions for ids that span partitions (at most two ids per partition)."""
    is_boundary = (F.col("run") == 1) | F.col("valid_to").isNull()
    boundary_runs = _number_boundary_runs(runs.filter(is_boundary))
    merged_runs = boundary_runs.groupBy("id", "version", "state").agg(
        F.min("valid_from").alias("valid_from"),
        F.max_by("valid_to", "slice").alias("valid_to"),
        F.sum("messages").alias("messages"),
    )
    first_runs = boundary_runs.filter((F.col("run") == 1) & F.col("has_more"))
    offsets = F.broadcast(first_runs.select("id", "slice", "version"))
    interior_runs = runs.filter(~is_boundary).join(offsets, ["id", "slice"])
    interior_runs = interior_runs.withColumn(
        "version", F.col("version") + F.col("run") - 1
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns))


def _number_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Add ``version``, assigning the same number to runs that continue across a boundary."""
    ordered_window = Window.partitionBy("id").orderBy("slice", "run")
    is_continuation = F.col("state").eqNullSafe(F.lag("state").over(ordered_window))
    increment = (
        F.when(F.col("run") > 1, F.col("run") - 1).when(is_continuation, 0).otherwise(1)
    )
    with_increments = boundary_runs.withColumns(
        {
            "step": increment,
            "has_more": F.col("valid_to").isNotNull(),
            "valid_to": F.coalesce(
                "valid_to", F.lead("valid_from").over(ordered_window)
            ),
        }
    )
    return with_increments.withColumn("version", F.sum("step").over(ordered_window))
