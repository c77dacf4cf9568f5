"""User consent, which the service includes in some messages but no data store persists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import normalize_text
from rollbook.operators.joins import lookup
from rollbook.operators.profiles import read_profiles, filter_valid_ids
from rollbook.plans.privacy.erasure import filter_erasure_requests
from rollbook.schemas import VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table


def build_consent_register(
    messages: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Return the latest newsletter consent per accepted id, with its timestamp and terms version.

    The ``status`` is ``given``, ``withdrawn`` (refused after it was given), ``refused`` or
    ``unknown``. A later message without a consent value does not override an earlier one.
    Consent is read from every profile with the id, including those that ingestion rejects or skips.
    ``may_send`` is true if consent is given and the user has not requested erasure.
    """
    opted_in = F.when(
        F.col("newsletter").isin("true", "false"), F.col("newsletter") == "true"
    )
    consent = F.struct(
        opted_in.alias("agrees"), "terms", F.col("msg_time").alias("stated_at")
    )
    sort_key = F.when(opted_in.isNotNull(), F.struct(*VERSION_ORDER))
    columns = ["id", "age", "newsletter", "terms"]
    profiles = read_profiles(messages, replace(settings, all_results=True), columns)
    is_read = (F.col("position") == 0) | settings.all_results
    is_accepted = is_read & (F.col("age") >= settings.min_age)
    user_consent = (
        filter_valid_ids(profiles, settings.uuid_only)
        .groupBy("id")
        .agg(
            F.max_by(consent, sort_key).alias("last"),
            F.bool_or(opted_in).alias("ever_agreed"),
            F.bool_or(is_accepted).alias("is_accepted"),
        )
        .filter("is_accepted")
        .withColumn("profile_id", normalize_text("id"))
    )
    erasure_counts = (
        filter_erasure_requests(requests)
        .groupBy("profile_id")
        .agg(F.count("*").alias("requests"))
    )
    status = (
        F.when(F.col("last").isNull(), "unknown")
        .when(F.col("last.agrees"), "given")
        .when(F.col("ever_agreed"), "withdrawn")
        .otherwise("refused")
    )
    return lookup(user_consent, erasure_counts, ["profile_id"]).select(
        "id",
        status.alias("status"),
        "last.terms",
        "last.stated_at",
        F.col("requests").isNotNull().alias("erasure_requested"),
        ((status == "given") & F.col("requests").isNull()).alias("may_send"),
    )


def newsletter_consent_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write a register of whether each user in the topic may be sent the newsletter.

    Reads ``profile_messages`` and ``privacy_requests``, and writes and returns
    ``consent_register``, with one row per accepted id.
    """
    messages = read_table(spark, data_dir, "profile_messages")
    register = build_consent_register(
        messages, read_table(spark, data_dir, "privacy_requests"), settings
    )
    return write_table(
        register, resolve_output_folder(spark, data_dir, output_dir), "consent_register"
    )
