"""Batch backfill that applies the ingest transform to the archived topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.operators.copies import deduplicate_within_batches
from rollbook.operators.joins import lookup
from rollbook.operators.partitions import target_parallelism
from rollbook.operators.profiles import accepted_profiles, filter_by_date_range
from rollbook.operators.protect import hash_sensitive_columns
from rollbook.schemas import MESSAGE_KEY, PROFILE_COLUMNS
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_partitions

_SAMPLING_BUCKETS = 2**20


def build_clean_records(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return one hashed record per accepted message, with its message key and UTC ``msg_date``."""
    profiles = accepted_profiles(messages, settings)
    msg_date = utc_date("msg_time").alias("msg_date")
    # Spread each day over a proportional number of partitions, co-locating duplicates. A single
    # shuffle then deduplicates, balances the hashing load and caps the file count at days + partitions.
    num_partitions = target_parallelism(messages.sparkSession)
    records = profiles.select(*MESSAGE_KEY, msg_date, *PROFILE_COLUMNS)
    records = deduplicate_within_batches(records, records.columns)
    with_shares = lookup(
        records,
        _estimate_daily_shares(messages.select(*MESSAGE_KEY, msg_date)),
        ["msg_date"],
    )
    hash_fraction = (
        F.pmod(F.hash(*MESSAGE_KEY), F.lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    )
    partition_id = (
        ((F.col("earlier") + F.col("share") * hash_fraction) * num_partitions)
        .cast("int")
        .alias("task")
    )
    repartitioned = with_shares.select(*records.columns, partition_id).repartitionById(
        num_partitions, "task"
    )
    deduplicated = repartitioned.distinct().drop("task")
    return hash_sensitive_columns(deduplicated, settings.hashing)


def backfill_days(
    messages: DataFrame,
    folder: str,
    settings: Settings,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Write one hashed record per accepted message to ``clean_profiles``, and return that table.

    Only the UTC date partitions that have records in this run are overwritten.
    """
    hashed = build_clean_records(
        filter_by_date_range(messages, start_date, end_date), settings
    )
    return write_partitions(hashed, folder, "clean_profiles", ["msg_date"])


def backfill_clean_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write a clean, hashed record for every accepted message in the archive, partitioned by date.

    Reads ``profile_messages``, and writes and returns ``clean_profiles``. Unlike the profile table,
    it retains every version of a profile. Redelivered messages are deduplicated.
    """
    messages = read_table(spark, data_dir, "profile_messages")
    return backfill_days(
        messages, resolve_output_folder(spark, data_dir, output_dir), settings
    )


def _estimate_daily_shares(message_keys: DataFrame) -> DataFrame:
    """Estimate each day's ``share`` of distinct messages and the total share of ``earlier`` days."""
    approx_count = F.approx_count_distinct(F.xxhash64(*MESSAGE_KEY))
    daily_counts = message_keys.groupBy("msg_date").agg(approx_count.alias("size"))
    size = F.col("size")
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    total = F.sum(size).over(Window.partitionBy())
    preceding_share = (F.sum(size).over(Window.orderBy("msg_date")) - size) / total
    return materialize(
        daily_counts.withColumns(
            {"share": size / total, "earlier": preceding_share}
        ).drop("size")
    )
