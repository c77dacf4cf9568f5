"""Responses to data subject access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup, sample_for_skew
from rollbook.operators.profiles import explode_profiles
from rollbook.schemas import MESSAGE_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_json

_SUBJECT_KEY = ["profile_id"]
_DISCLOSED_COLUMNS = ["fullname", "username", "birthday"]


def build_access_responses(
    requests: DataFrame, profiles: DataFrame, messages: DataFrame
) -> DataFrame:
    """Build one response per access request from the requester's stored and archived profiles.

    Unlike erasure, which matches ids loosely, this requires an exact match to avoid disclosing
    another person's data.
    """
    access_requests = (
        requests.filter(F.lower("kind") == "access")
        .select("request_id", *_SUBJECT_KEY)
        .distinct()
    )
    ids = materialize(access_requests.select("profile_id").dropna().distinct())

    occurrences = lookup(
        _extract_profile_occurrences(messages),
        ids,
        _SUBJECT_KEY,
        "left_semi",
        _extract_profile_occurrences(sample_for_skew(messages)),
    )
    archive_summary = occurrences.groupBy("profile_id").agg(
        F.count_distinct(*MESSAGE_KEY).alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
        F.array_sort(F.collect_set("email")).alias("emails"),
    )
    is_stored = F.lit(True).alias("stored")
    stored = profiles.select(
        F.col("id").alias("profile_id"), is_stored, *_DISCLOSED_COLUMNS
    )
    subject_data = materialize(
        lookup(stored, ids, _SUBJECT_KEY, "left_semi").join(
            archive_summary, _SUBJECT_KEY, "full"
        )
    )

    responses = lookup(access_requests, subject_data, _SUBJECT_KEY).fillna(
        {"stored": False, "messages": 0}
    )
    return responses.withColumn("emails", F.coalesce("emails", F.array()))


def subject_access_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON record per access request with the subject's stored and archived data.

    Reads ``privacy_requests``, ``stored_profiles`` and ``profile_messages``, and writes and returns
    ``access_answers``. A response has the stored name, username and birthday, plus the message
    count, first and last timestamps and emails from the archive. It excludes hashes, passwords and
    other people's data.
    """
    responses = build_access_responses(
        read_table(spark, data_dir, "privacy_requests"),
        read_table(spark, data_dir, "stored_profiles"),
        read_table(spark, data_dir, "profile_messages"),
    )
    return write_json(
        responses, resolve_output_folder(spark, data_dir, output_dir), "access_answers"
    )


def _extract_profile_occurrences(messages: DataFrame) -> DataFrame:
    profiles = explode_profiles(messages, ["login.uuid", "email"], all_results=True)
    profile_id = F.col("profile.login.uuid").alias("profile_id")
    return profiles.select(profile_id, *MESSAGE_KEY, "msg_time", "profile.email")
