"""Data minimisation: expire old documents and redact undeclared fields from the topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import today, utc_date, utc_midnight
from rollbook.functions.fields import object_id_timestamp
from rollbook.operators.copies import deduplicate_by_key
from rollbook.operators.profiles import with_envelope
from rollbook.plans.privacy.exposure import SECRET_LEAVES, has_secret
from rollbook.schemas import DECLARED_LEAVES, MESSAGE_KEY
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_PASSWORD_LEAVES = SECRET_LEAVES["password"]


def with_expiry(documents: DataFrame, as_of: date | None, months: int) -> DataFrame:
    """Add each document's insert time, insert month and expiry flag. Undated ones never expire."""
    inserted_at = F.col("inserted_at")
    cutoff = utc_midnight(F.add_months(today(as_of), -months))
    return documents.withColumn(
        "inserted_at", object_id_timestamp("object_id")
    ).withColumns(
        {
            "insert_month": F.trunc(utc_date(inserted_at), "month"),
            "is_expired": F.coalesce(inserted_at < cutoff, F.lit(False)),
        }
    )


def redact(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and redact their payloads to the declared leaf fields.

    Messages without a profile are dropped. Array elements that are not profiles are removed, which
    shifts the positions of later ones. Adds the counts ``profiles`` and ``passwords_removed``.
    """
    deduplicated = deduplicate_by_key(messages, MESSAGE_KEY)
    parsed = with_envelope(deduplicated, [*DECLARED_LEAVES, *_PASSWORD_LEAVES])
    profiles = F.array_compact("envelope.results")
    sanitized = F.transform(
        profiles, lambda profile: profile.dropFields(*_PASSWORD_LEAVES)
    )
    with_password = F.filter(profiles, lambda profile: has_secret(profile, "password"))
    redacted = parsed.filter(F.array_size(profiles) > 0).withColumns(
        {
            "msg_value": F.to_json(F.struct(sanitized.alias("results"))).cast("binary"),
            "profiles": F.array_size(profiles),
            "passwords_removed": F.array_size(with_password),
        }
    )
    return redacted.drop("envelope")


def expire_old_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
    months: int = 24,
) -> DataFrame:
    """Write documents within the retention period, partitioned by month, and count expired ones.

    Reads and writes ``analytics_docs``. The period is the ``months`` before the as-of date, and a
    document's insert time is derived from its object id. Returns the ``expired`` and ``kept``
    counts per insert month.
    """
    documents = with_expiry(
        read_table(spark, data_dir, "analytics_docs"), settings.as_of, months
    )
    is_retained = ~F.col("is_expired")
    retained = documents.filter(is_retained).drop("inserted_at", "is_expired")
    folder = resolve_output_folder(spark, data_dir, output_dir)
    write_table(retained, folder, "analytics_docs", ["insert_month"])
    return documents.groupBy("insert_month").agg(
        F.count_if("is_expired").alias("expired"),
        F.count_if(is_retained).alias("kept"),
        F.min(F.when(is_retained, F.col("inserted_at"))).alias("oldest_kept"),
    )


def redact_topic_to_allow_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Republish the topic with only the declared fields, so secrets do not propagate downstream.

    Reads ``profile_messages`` and writes a topic of the same name, excluding messages without a
    profile. Returns each redacted ``payload`` with its counts of profiles and removed passwords.
    """
    redacted = redact(read_table(spark, data_dir, "profile_messages"))
    topic = write_table(
        redacted, resolve_output_folder(spark, data_dir, output_dir), "profile_messages"
    )
    payload = F.col("msg_value").cast("string").alias("payload")
    return topic.select(*MESSAGE_KEY, "profiles", "passwords_removed", payload)
