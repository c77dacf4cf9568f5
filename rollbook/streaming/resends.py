"""Deduplicate messages before ingestion, so retries and redeliveries do not inflate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.copies import deduplicate_within_batches
from rollbook.operators.profiles import drop_empty
from rollbook.schemas import MESSAGE_KEY
from rollbook.sources.tables import resolve_output_folder
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.runner import StreamJob, publish_rows


def drop_resent_job(messages: DataFrame, folder: str) -> StreamJob:
    """Forward one message per distinct payload, unchanged, to the topic in ``folder``.

    State holds one 32-byte digest per payload, so duplicates are detected however late they arrive.
    """
    hashed_df = drop_empty(messages).withColumn(
        "digest", F.unhex(F.sha2("msg_value", 256))
    )
    deduplicated_df = (
        deduplicate_within_batches(hashed_df, ["digest"])
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return publish_rows(deduplicated_df, folder, "profile_messages")


def stream_drop_resent_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the topic, deduplicate by payload, and list the forwarded messages.

    Streams ``profile_messages`` into a topic of the same name, and stores state in
    ``checkpoint``. Payloads are compared byte for byte, and empty ones are dropped. Returns the
    digest, size and message key of each forwarded message.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    deduplicated_df = drop_resent_job(
        open_archived_topic(data_dir).stream(spark), folder
    ).catch_up()
    return deduplicated_df.select(
        F.sha2("msg_value", 256).alias("payload_sha256"),
        F.length("msg_value").cast("long").alias("byte_count"),
        *MESSAGE_KEY,
    )
