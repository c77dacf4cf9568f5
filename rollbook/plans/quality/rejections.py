"""Quarantine and funnel metrics for messages that are silently dropped during ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.operators.profiles import REJECTION_REASONS, with_rejection_reason
from rollbook.schemas import MESSAGE_KEY
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

# Maps each funnel stage to the last validation rule a message must pass to reach it.
_FUNNEL_STAGES = {
    "non_empty": "empty",
    "with_profile": "no_profile",
    "with_id": "no_id",
    "with_birthday": "bad_birthday",
    "accepted": "under_age",
}


def get_rejected_messages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return the partition, offset, timestamp, reason and size of each rejected message.

    The payload is omitted because it may contain a minor's data.
    """
    byte_count = (
        F.coalesce(F.length("msg_value"), F.lit(0)).cast("long").alias("byte_count")
    )
    rejected = with_rejection_reason(messages, settings).filter(
        F.col("reason").isNotNull()
    )
    return rejected.select(*MESSAGE_KEY, "msg_time", "reason", byte_count).distinct()


def build_ingest_funnel(messages: DataFrame, settings: Settings) -> DataFrame:
    """Count the messages reaching each stage, accepted users and new users per UTC day."""
    reason, count = F.col("reason"), F.col("count")
    accepted_id = F.when(reason.isNull(), F.col("id")).alias("person")
    msg_date = utc_date("msg_time").alias("msg_date")
    # Pre-aggregate to at most one row per user per day, regardless of their message volume.
    counts = (
        with_rejection_reason(messages, settings)
        .groupBy(msg_date, "reason", accepted_id)
        .count()
    )
    counts = counts.withColumn(
        "first_date", F.min("msg_date").over(Window.partitionBy("person"))
    )
    stage_counts = [
        F.sum(F.when(reason.isin(*_rules_up_to(rule)), 0).otherwise(count)).alias(stage)
        for stage, rule in _FUNNEL_STAGES.items()
    ]
    is_first_day = F.col("first_date") == F.col("msg_date")
    return counts.groupBy("msg_date").agg(
        F.sum(count).alias("messages"),
        *stage_counts,
        F.count("person").alias("people"),
        F.count(F.when(is_first_day, F.col("person"))).alias("new_people"),
    )


def quarantine_rejected_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write the metadata of every rejected message, partitioned by rejection reason.

    Reads ``profile_messages``, and writes and returns ``quarantine``. The ``reason`` is the first
    of ``REJECTION_REASONS`` that applies.
    """
    rejected = get_rejected_messages(
        read_table(spark, data_dir, "profile_messages"), settings
    )
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return write_table(rejected, folder, "quarantine", ["reason"])


def daily_ingest_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report daily counts of messages passing each validation rule, and of accepted users.

    Reads ``profile_messages``. Returns one row per UTC day, where each stage is a subset of the
    previous one. ``new_people`` counts the ids first accepted on that day.
    """
    return build_ingest_funnel(
        read_table(spark, data_dir, "profile_messages"), settings
    )


def _rules_up_to(rule: str) -> tuple[str, ...]:
    return REJECTION_REASONS[: REJECTION_REASONS.index(rule) + 1]
