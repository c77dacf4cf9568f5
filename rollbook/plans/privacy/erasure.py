"""Apply erasure (right to be forgotten) requests.

Ids are trimmed and compared case-insensitively, so that every variant of an id is erased.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import normalize_text
from rollbook.operators.joins import fits_broadcast, lookup, sample_for_skew
from rollbook.operators.profiles import with_envelope
from rollbook.schemas import MESSAGE_KEY, PERSON_KEY
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_SUBJECT_KEY = ["profile_id"]


class ErasureResult(NamedTuple):
    """The remaining profiles and archived messages, and a receipt for each data subject."""

    profiles: DataFrame
    messages: DataFrame
    receipts: DataFrame


def filter_erasure_requests(requests: DataFrame) -> DataFrame:
    """Return the erasure requests that have a profile id, with the id normalized."""
    erasures = requests.filter(
        (F.lower("kind") == "erase") & F.col("profile_id").isNotNull()
    )
    return erasures.select(
        "request_id", normalize_text("profile_id").alias("profile_id"), "requested_at"
    )


def apply_erasure_requests(
    requests: DataFrame, profiles: DataFrame, messages: DataFrame
) -> ErasureResult:
    """Drop the requesters' profiles, and every message that contains one at any position."""
    subjects = materialize(
        filter_erasure_requests(requests)
        .groupBy("profile_id")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    ids = subjects.select("profile_id")

    # Join using only subject ids and message keys, so that no payloads are shuffled.
    sample = _explode_subject_ids(sample_for_skew(messages))
    occurrences = lookup(
        _explode_subject_ids(messages), ids, _SUBJECT_KEY, "left_semi", sample
    )
    matches = materialize(
        occurrences.groupBy("profile_id", *MESSAGE_KEY, "is_shared").count()
    )
    stored = profiles.withColumn("profile_id", normalize_text("id"))

    profiles_by_id = lookup(
        stored.select("profile_id"), ids, _SUBJECT_KEY, "left_semi"
    ).groupBy("profile_id")
    messages_by_id = matches.groupBy("profile_id")
    receipts = (
        subjects.join(
            profiles_by_id.agg(F.count("*").alias("profiles_removed")),
            _SUBJECT_KEY,
            "left",
        )
        .join(
            messages_by_id.agg(F.sum("count").alias("messages_removed")),
            _SUBJECT_KEY,
            "left",
        )
        .fillna(0)
    )
    return ErasureResult(
        lookup(stored, ids, _SUBJECT_KEY, "left_anti").drop("profile_id"),
        _drop_matched_messages(messages, ids, matches),
        receipts,
    )


def with_erasure_flag(
    documents: DataFrame, requests: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Add ``is_erased`` to each document, based on the stored profiles with its ``PERSON_KEY``.

    The flag is true if all of them requested erasure, false if only some did, and null if none did
    or the registration time is missing.
    """
    request_counts = materialize(
        filter_erasure_requests(requests).groupBy("profile_id").count()
    )
    profile_keys = profiles.select(
        normalize_text("id").alias("profile_id"), *PERSON_KEY
    )
    candidates = lookup(
        profile_keys.filter(F.col("inscription").isNotNull()),
        request_counts,
        _SUBJECT_KEY,
    )
    has_request = F.col("count").isNotNull()
    is_erased = F.when(F.bool_or(has_request), F.bool_and(has_request)).alias(
        "is_erased"
    )
    erasure_flags = (
        candidates.groupBy(*PERSON_KEY).agg(is_erased).dropna(subset=["is_erased"])
    )
    return lookup(documents, materialize(erasure_flags), PERSON_KEY)


def erase_requested_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the profile table and the archive without the users who requested erasure.

    Reads ``privacy_requests``, and reads and writes ``stored_profiles`` and ``profile_messages``.
    Returns a receipt for each requester, including unknown ids, with the request count and the
    number of rows removed from each table.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    result = apply_erasure_requests(
        read_table(spark, data_dir, "privacy_requests"),
        read_table(spark, data_dir, "stored_profiles"),
        read_table(spark, data_dir, "profile_messages"),
    )
    write_table(result.profiles, folder, "stored_profiles")
    write_table(result.messages, folder, "profile_messages")
    return result.receipts


def erase_linked_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the collection without the documents linked only to users who requested erasure.

    Reads ``privacy_requests`` and ``stored_profiles``, and reads and writes ``analytics_docs``.
    Documents are linked to users through the profile table, so run this before erasing profiles.
    Returns counts of ``removed`` and ``ambiguous`` documents per nationality. Ambiguous documents
    are retained because they may belong to another user.
    """
    flagged = with_erasure_flag(
        read_table(spark, data_dir, "analytics_docs"),
        read_table(spark, data_dir, "privacy_requests"),
        read_table(spark, data_dir, "stored_profiles"),
    )
    is_erased = F.col("is_erased")
    retained = flagged.filter(~is_erased.eqNullSafe(True)).drop("is_erased")
    write_table(
        retained, resolve_output_folder(spark, data_dir, output_dir), "analytics_docs"
    )
    return flagged.groupBy("nationality").agg(
        F.count("*").alias("documents"),
        F.count_if(is_erased).alias("removed"),
        F.count_if(~is_erased).alias("ambiguous"),
    )


def _drop_matched_messages(
    messages: DataFrame, ids: DataFrame, matches: DataFrame
) -> DataFrame:
    """Drop the matched messages, without a large match set forcing a shuffle of the payloads.

    Matches grow with the archive, but requester ids do not. If the matches are too large to
    broadcast, messages are parsed again and single-subject ones are anti-joined on the subject id.
    """
    keys = matches.select(*MESSAGE_KEY)
    if fits_broadcast(keys):
        return messages.join(F.broadcast(keys), list(MESSAGE_KEY), "anti").select(
            messages.columns
        )
    parsed = _with_subject_ids(messages).withColumn("profile_id", F.get("people", 0))
    single_subject = lookup(
        parsed.filter(~F.col("is_shared")), ids, _SUBJECT_KEY, "left_anti"
    )
    multi_subject_keys = matches.filter("is_shared").select(*MESSAGE_KEY)
    multi_subject = lookup(
        parsed.filter("is_shared"), multi_subject_keys, MESSAGE_KEY, "left_anti"
    )
    return single_subject.unionByName(multi_subject).select(messages.columns)


def _with_subject_ids(messages: DataFrame) -> DataFrame:
    """Add each message's distinct subject ids as ``people``, and flag multiple as ``is_shared``."""
    ids = F.array_compact(
        F.transform("envelope.results.login.uuid", lambda id_: normalize_text(id_))
    )
    parsed = with_envelope(messages, ["login.uuid"]).withColumn(
        "people", F.array_distinct(ids)
    )
    return parsed.drop("envelope").withColumn(
        "is_shared", F.get("people", 1).isNotNull()
    )


def _explode_subject_ids(messages: DataFrame) -> DataFrame:
    """Explode each archive row into one row per subject id."""
    subject_id = F.explode_outer("people").alias("profile_id")
    return (
        _with_subject_ids(messages)
        .select(*MESSAGE_KEY, "is_shared", subject_id)
        .dropna()
    )
