"""Topic health checks. Neither check reads message payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import MICROS_PER_SECOND, micros_between, period_number
from rollbook.operators.partitions import with_preceding_max, with_global_row_number
from rollbook.schemas import MESSAGE_KEY
from rollbook.sources.tables import read_table


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Summarize row counts, distinct messages, offset gaps and late messages per partition.

    A message is late if one at a lower offset has a later timestamp.
    """
    offset = F.col("msg_offset")
    deduplicated = messages.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("copies"), F.max(F.unix_micros("msg_time")).alias("micros")
    )
    max_columns = {"previous_offset": "msg_offset", "latest_before": "micros"}
    metrics = with_preceding_max(
        deduplicated, "msg_partition", "msg_offset", max_columns
    ).withColumns(
        {
            "gap": F.coalesce(offset - F.col("previous_offset") - 1, F.lit(0)),
            "lateness": F.greatest(F.col("latest_before") - F.col("micros"), F.lit(0)),
        }
    )
    return metrics.groupBy("msg_partition").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum("gap").alias("missing_offsets"),
        F.max("gap").alias("largest_gap"),
        F.count_if(F.col("lateness") > 0).alias("late_messages"),
        F.expr("max(lateness) div 1000").alias("max_lateness_ms"),
    )


def silences(messages: DataFrame, longer_than_seconds: int = 1800) -> DataFrame:
    """Find gaps between consecutive message timestamps that exceed ``longer_than_seconds``.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last timestamp
    of each bucket are needed.
    """
    buckets = messages.groupBy(
        period_number("msg_time", longer_than_seconds).alias("slot")
    ).agg(
        F.min("msg_time").alias("silent_until"), F.max("msg_time").alias("silent_from")
    )
    numbered = with_global_row_number(buckets, ["slot"])
    next_buckets = numbered.select(
        (F.col("position") - 1).alias("position"), "silent_until"
    )
    gaps = numbered.select("position", "silent_from").join(next_buckets, "position")
    gap_seconds = micros_between("silent_from", "silent_until") / MICROS_PER_SECOND
    return gaps.filter(gap_seconds > longer_than_seconds).select(
        "silent_from", "silent_until", gap_seconds.alias("silent_seconds")
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition of the archive for skew, redelivery, offset gaps and late messages.

    Reads ``profile_messages``. Returns one row per partition. ``row_count`` minus ``messages`` is
    the number of redelivered rows. Lateness is measured against the latest timestamp at a lower
    offset.
    """
    return audit_partitions(read_table(spark, data_dir, "profile_messages"))


def feed_outages(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Find periods longer than ``minutes`` in which the producer sent no messages.

    Reads the timestamps of ``profile_messages`` across all partitions. Returns the last timestamp
    before each outage, the first after it, and the duration in seconds.
    """
    return silences(read_table(spark, data_dir, "profile_messages"), minutes * 60)
