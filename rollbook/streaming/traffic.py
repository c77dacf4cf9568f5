"""Message traffic metrics over time. Late messages are counted by their event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_hour
from rollbook.operators.profiles import accepted_profiles, with_rejection_reason
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources import files
from rollbook.sources.tables import resolve_output_folder
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.changes import ChangeLog, sum_by_key
from rollbook.streaming.runner import (
    StreamJob,
    create_checkpointed_writer,
    is_new_group,
    publish_changes,
    with_batch_number,
)

_HOUR_KEYS = ["hour_start", "nationality"]


def hourly_arrivals_job(
    messages: DataFrame, folder: str, settings: Settings
) -> StreamJob:
    """Count accepted messages and exact distinct users per UTC hour and nationality.

    Structured Streaming has no exact distinct count, so a single aggregation uses grouping sets to
    keep one row per hour and one per user in that hour. A user row first seen in the current batch
    is new to that hour. Each batch publishes the running message count and the number of new users
    for the hours it updates.
    """
    spark = messages.sparkSession
    events = with_batch_number(accepted_profiles(messages, settings, ["nationality"]))
    user_keys = [*_HOUR_KEYS, "id"]
    counts = (
        events.withColumn("hour_start", utc_hour("msg_time"))
        .groupingSets([_HOUR_KEYS, user_keys], *user_keys)
        .agg(F.count("*").alias("messages"), is_new_group().alias("is_new"))
    )
    merge_counts = sum_by_key(
        _HOUR_KEYS, F.max("messages").alias("messages"), F.sum("people").alias("people")
    )
    change_log = ChangeLog(
        spark,
        files.child(folder, "changes"),
        _aggregate_hourly_counts(counts).schema,
        merge_counts,
    )
    writer = create_checkpointed_writer(counts, folder, "update").foreachBatch(
        lambda batch_df, batch_id: change_log.write(
            _aggregate_hourly_counts(batch_df), batch_id
        )
    )
    return StreamJob(spark, writer, change_log.read)


def reject_rate_job(
    messages: DataFrame,
    folder: str,
    settings: Settings,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamJob:
    """Compute the fraction of messages rejected by ingestion over sliding windows."""
    rejected_count = F.count("reason")
    rates = (
        with_rejection_reason(messages, settings)
        .groupBy(F.window("msg_time", length, slide)["start"].alias("window_start"))
        .agg(
            F.count("*").alias("messages"),
            rejected_count.alias("rejected"),
            (rejected_count / F.count("*")).alias("reject_rate"),
        )
    )
    return publish_changes(rates, ["window_start"], folder)


def stream_hourly_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and count accepted messages and distinct users per hour and nationality.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``changes``.
    ``people`` is an exact distinct count of ids, and a null nationality gets its own row.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return hourly_arrivals_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()


def stream_sliding_reject_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and compute the rejection rate over a one-hour sliding window.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``changes``.
    Windows slide every 15 minutes. Returns one row per non-empty window, with its ``messages`` and
    ``rejected`` counts and their ratio.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return reject_rate_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()


def _aggregate_hourly_counts(counts: DataFrame) -> DataFrame:
    is_user_row = F.col("id").isNotNull()
    return counts.groupBy(*_HOUR_KEYS).agg(
        F.max(F.when(~is_user_row, F.col("messages"))).alias("messages"),
        F.count_if(is_user_row & F.col("is_new")).alias("people"),
    )
