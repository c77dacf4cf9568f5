"""Create, verify and repair hashes of phone numbers and addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.hashing import (
    SCRYPT_PREFIX,
    hash_cost,
    salted_hash,
    verify_hash,
)
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.operators.partitions import repartition_evenly
from rollbook.operators.profiles import flatten_profiles
from rollbook.operators.protect import hash_sensitive_columns
from rollbook.plans.ingest.envelopes import extract_response_profiles
from rollbook.settings import SAMPLE_SETTINGS, Hashing, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

# Prefix of a JVM byte array's toString(), which is stored when a hash was not encoded as text.
_BYTE_ARRAY_PREFIX = "[B@"


def check_claims(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Verify each request's phone, as entered, against the stored hash and return the ``outcome``."""
    claims = requests.select("request_id", "profile_id", "claimed_phone").distinct()
    phones = profiles.select(
        F.col("id").alias("profile_id"), "phone", F.lit(True).alias("known")
    )
    phones = prefilter_by_keys(phones, requests.select("profile_id"))
    joined = repartition_evenly(lookup(claims, phones, ["profile_id"]), "request_id")
    checked = joined.withColumn(
        "matches", verify_hash(F.col("claimed_phone"), F.col("phone"))
    )
    outcome = (
        F.when(F.col("known").isNull(), "unknown_profile")
        .when(F.col("claimed_phone").isNull(), "no_claim")
        .when(F.col("matches").isNull(), "no_hash")
        .when(F.col("matches"), "match")
        .otherwise("mismatch")
    )
    return checked.select("request_id", "profile_id", outcome.alias("outcome"))


def classify_hash_issue(stored: Column, min_cost: int) -> Column:
    """Classify a stored value as ``weak``, ``unusable`` or ``clear``; null if valid or null."""
    cost = hash_cost(stored)
    return (
        F.when(cost.isNotNull(), F.when(cost < min_cost, "weak"))
        .when(
            stored.startswith(SCRYPT_PREFIX) | stored.startswith(_BYTE_ARRAY_PREFIX),
            "unusable",
        )
        .when(stored.isNotNull(), "clear")
    )


def repair_hashes(profiles: DataFrame, hashing: Hashing) -> tuple[DataFrame, DataFrame]:
    """Return the repaired table, and one finding for each value with an issue.

    Plaintext is hashed and unusable values are set to null. Weak hashes are left unchanged because
    their plaintext is unknown. Only rows with an issue are shuffled or sent to Python.
    """
    issues = F.array(
        *(classify_hash_issue(F.col(name), hashing.cost) for name in hashing.columns)
    )
    classified = profiles.withColumn("problems", issues)
    has_issue = F.array_max("problems").isNotNull()

    repairs, findings = {}, []
    for index, name in enumerate(hashing.columns):
        issue = F.col("problems")[index]
        value = F.col(name)
        rehashed = salted_hash(F.when(issue == "clear", value), hashing)
        repairs[name] = F.when(issue.isin("clear", "unusable"), rehashed).otherwise(
            value
        )
        findings.append(
            F.struct(
                F.lit(name).alias("field"),
                issue.alias("problem"),
                value.alias("new_value"),
            )
        )
    repaired = materialize(
        repartition_evenly(classified.filter(has_issue), "id").withColumns(repairs)
    )

    table = classified.filter(~has_issue).unionByName(repaired).drop("problems")
    report = repaired.select("id", F.inline(F.array(*findings)))
    return table, report.filter(F.col("problem").isNotNull())


def protect_sensitive_fields(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Return the contact data of each fetched profile as salted hashes that can be verified later.

    Reads ``api_responses``. Returns one row per response with a profile, containing its id and the
    hash of each column configured in the settings.
    """
    profiles = extract_response_profiles(read_table(spark, data_dir, "api_responses"))
    columns = ["id", *settings.hashing.columns]
    plaintext = flatten_profiles(
        profiles.filter(F.col("profile").isNotNull()), settings, columns
    )
    return hash_sensitive_columns(
        repartition_evenly(plaintext, "response_id"), settings.hashing
    )


def verify_phone_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each requester's claimed phone number against the hash stored for their profile.

    Reads ``privacy_requests`` and ``stored_profiles``. Returns one row per request, with the
    ``outcome`` unknown_profile, no_claim, no_hash, match or mismatch.
    """
    requests = read_table(spark, data_dir, "privacy_requests")
    return check_claims(requests, read_table(spark, data_dir, "stored_profiles"))


def repair_stored_hashes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write the profile table without plaintext or unusable contact data, and report the findings.

    Reads and writes ``stored_profiles``. Returns one row per id and ``field`` that was weak,
    unusable or plaintext, with its ``new_value``. A hash is weak if its cost is below the
    configured cost.
    """
    stored = read_table(spark, data_dir, "stored_profiles")
    table, findings = repair_hashes(stored, settings.hashing)
    write_table(
        table, resolve_output_folder(spark, data_dir, output_dir), "stored_profiles"
    )
    return findings
