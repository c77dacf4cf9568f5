"""Publish API responses from the profile service to a topic."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.payloads import decode_payload, encode_envelope
from rollbook.operators.profiles import first_profile
from rollbook.sources.tables import resolve_output_folder, read_table
from rollbook.sources.topics import Topic, open_archived_topic

log = logging.getLogger(__name__)

_RECEIPT_FIELDS = "results array<struct<login: struct<uuid: string>>>, error string"


class PublishCounts(NamedTuple):
    """Counts of published responses, errors among them, and skipped empty responses."""

    published: int
    errors: int
    skipped: int


def responses_to_messages(
    responses: DataFrame, topic_name: str = "user_profiles", num_partitions: int = 24
) -> DataFrame:
    """Convert each response that has a body to a keyless JSON message, regardless of status.

    A broker assigns its own partitions and offsets. For a file-backed topic they are derived from
    the response id, so republishing a response produces a duplicate of the same message.
    """
    return responses.filter(F.col("body").isNotNull()).select(
        F.col("response_id").alias("msg_offset"),
        F.pmod(F.hash("response_id"), F.lit(num_partitions)).alias("msg_partition"),
        F.lit(topic_name).alias("topic"),
        F.col("fetched_at").alias("msg_time"),
        F.lit(0).alias("msg_time_type"),
        F.lit(None).cast("binary").alias("msg_key"),
        encode_envelope(F.col("body")).cast("binary").alias("msg_value"),
    )


def publish_responses(responses: DataFrame, topic: Topic) -> PublishCounts:
    """Publish the responses to a topic, skipping empty ones."""
    topic.publish(responses_to_messages(responses))
    # These counts scan only one small nested column of the body. An Observation would avoid the
    # scan, but Spark 4.1 cannot serialize a trained model in a session that has used one.
    non_empty = responses.filter(F.col("body").isNotNull())
    published, errors = non_empty.agg(F.count("*"), F.count("body.error")).first()
    counts = PublishCounts(published, errors, responses.count() - published)
    level = logging.WARNING if counts.skipped else logging.INFO
    log.log(
        level,
        "published %d responses, %d of them errors, and skipped %d empty ones",
        *counts,
    )
    return counts


def publish_api_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the API responses to a file-backed topic and return the topic's contents.

    Reads ``api_responses``, appends to ``profile_messages``, and logs the number of empty
    responses. Each returned row has a ``payload``, plus the profile count, first id and any error
    message parsed from it.
    """
    topic = open_archived_topic(resolve_output_folder(spark, data_dir, output_dir))
    publish_responses(read_table(spark, data_dir, "api_responses"), topic)
    payloads = topic.read(spark).withColumn(
        "payload", decode_payload(F.col("msg_value"))
    )
    return payloads.withColumn("body", F.from_json("payload", _RECEIPT_FIELDS)).select(
        F.col("msg_offset").alias("response_id"),
        "payload",
        F.array_size("body.results").alias("profile_count"),
        first_profile("body.results")["login"]["uuid"].alias("first_id"),
        "body.error",
    )
