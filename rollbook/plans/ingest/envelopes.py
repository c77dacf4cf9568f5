"""Raw views of the feed before validation, for inspecting what the service actually sends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.payloads import (
    decode_payload,
    is_json,
    json_kind,
    parse_variant,
    get_json_text,
)
from rollbook.operators.copies import deduplicate_by_key
from rollbook.operators.profiles import (
    drop_empty,
    first_profile,
    flatten_profiles,
    explode_profiles,
)
from rollbook.schemas import DECLARED_LEAVES, MESSAGE_KEY
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import read_table

# JSON paths of commonly inspected fields that are not in the declared schema.
INSPECTED_FIELDS = {
    "version": "$.info.version",
    "error": "$.error",
    "latitude": "$.results[0].location.coordinates.latitude",
}

# Column aliases for leaf fields whose last path segment is ambiguous on its own.
_LEAF_COLUMN_NAMES = {
    "name.first": "first_name",
    "name.last": "last_name",
    "location.street.number": "street_number",
    "location.street.name": "street_name",
    "dob.date": "dob_date",
    "dob.age": "dob_age",
    "registered.date": "registered_date",
    "registered.age": "registered_age",
}


def decode_messages(
    messages: DataFrame, fields: Mapping[str, str] = INSPECTED_FIELDS
) -> DataFrame:
    """Decode each distinct non-empty message into ``json_kind``, ``document`` and ``fields``."""
    payloads = drop_empty(
        deduplicate_by_key(messages.select(*MESSAGE_KEY, "msg_value"), MESSAGE_KEY)
    )
    text = F.col("text")
    parsed = payloads.withColumn("text", decode_payload(F.col("msg_value")))
    parsed = parsed.withColumn("value", parse_variant(text))
    # Some valid JSON cannot be represented as a VARIANT, so fall back to parsing the raw text.
    is_variant = F.col("value").isNotNull()
    return parsed.withColumn(
        "document", F.when(is_variant | is_json(text), text)
    ).select(
        *MESSAGE_KEY,
        F.coalesce(json_kind(F.col("document")), F.lit("invalid")).alias("json_kind"),
        "document",
        *(
            F.when(is_variant, F.try_variant_get("value", path, "string"))
            .otherwise(get_json_text(F.col("document"), path))
            .alias(name)
            for name, path in fields.items()
        ),
    )


def extract_declared_fields(messages: DataFrame) -> DataFrame:
    """Return one deduplicated row per message and profile, with a column per declared leaf field."""
    leaf_columns = [
        F.col(f"profile.{leaf}").alias(
            _LEAF_COLUMN_NAMES.get(leaf, leaf.rpartition(".")[2])
        )
        for leaf in DECLARED_LEAVES
    ]
    profiles = explode_profiles(messages, all_results=True)
    return profiles.select(*MESSAGE_KEY, "position", *leaf_columns).distinct()


def extract_response_profiles(responses: DataFrame) -> DataFrame:
    """Return the first ``profile`` of each API response, or null if it has none."""
    return responses.select(
        "response_id", first_profile("body.results").alias("profile")
    )


def decode_topic_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message without a schema, to inspect the fields that ingestion ignores.

    Reads ``profile_messages``. Returns one row per non-empty message, with its ``json_kind``
    (``invalid`` for non-JSON payloads), its text as ``document``, and the ``INSPECTED_FIELDS``.
    """
    return decode_messages(read_table(spark, data_dir, "profile_messages"))


def parse_all_envelope_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the declared fields of every profile in the topic, without id or age filtering.

    Reads ``profile_messages``. Returns one row per message and ``position`` in its results array.
    """
    return extract_declared_fields(read_table(spark, data_dir, "profile_messages"))


def flatten_api_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Flatten each API response to the profile table's columns, unhashed and unfiltered.

    Reads ``api_responses``. Returns one row per response, built from its first profile. If there is
    no profile, every column except ``response_id`` is null.
    """
    responses = read_table(spark, data_dir, "api_responses")
    return flatten_profiles(extract_response_profiles(responses), settings)
