"""Streaming dashboard reports, updated directly from the topic instead of from a snapshot.

Each ``*_job`` takes a stream of messages and a folder for its state and its published result.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.aggregates import (
    age_summary,
    count_by,
    value_counts,
    with_share,
)
from rollbook.operators.profiles import accepted_profiles
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.runner import StreamJob, publish_changes, publish_report


def nationality_gender_job(
    messages: DataFrame, folder: str, settings: Settings
) -> StreamJob:
    """Count accepted messages by nationality and gender."""
    keys = ["nationality", "gender"]
    return publish_report(
        count_by(accepted_profiles(messages, settings, keys), keys), folder
    )


def average_age_job(messages: DataFrame, folder: str, settings: Settings) -> StreamJob:
    """Compute the accepted message count and mean age, overall and for men and women."""
    summary = age_summary(accepted_profiles(messages, settings, ["gender"]))
    return publish_report(summary.withColumnRenamed("count", "messages"), folder)


def domain_shares_job(
    messages: DataFrame, folder: str, settings: Settings
) -> StreamJob:
    """Count accepted messages by email domain.

    A single message affects every share, so only changed counts are published and shares are
    computed at read time.
    """
    counts = value_counts(
        accepted_profiles(messages, settings, ["email_domaine"]), "email_domaine"
    )
    job = publish_changes(counts, ["email_domaine"], folder)
    return replace(job, result=lambda: with_share(job.result()))


def live_nationality_gender_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and count accepted messages by nationality and gender.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``report``.
    Messages with a missing nationality or gender are excluded.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    messages = open_archived_topic(data_dir).stream(spark)
    return nationality_gender_job(messages, folder, settings).catch_up()


def live_average_age_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and compute the average age, overall and for men and women.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``report``.
    Returns the rows All, Male and Female, each with its count of accepted ``messages`` and
    truncated mean age.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return average_age_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()


def live_email_domain_shares(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and compute the count and share of each email domain.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``changes``.
    ``share`` is relative to the accepted messages that have a domain.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return domain_shares_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()
