"""Store maintenance jobs that refresh stale ages and deduplicate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import age_years, parse_date
from rollbook.operators.aggregates import get_latest_records
from rollbook.schemas import DOCUMENT_COLUMNS, PERSON_KEY
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table


def with_current_age(profiles: DataFrame, settings: Settings) -> DataFrame:
    """Recompute ``age`` for rows with a valid birthday, and add ``old_age`` and ``status``."""
    age = age_years(parse_date("birthday"), settings.as_of, settings.age_mode)
    status = (
        F.when(age.isNull(), "no_birthday")
        .when(age < settings.min_age, "under_age")
        .when(age == F.col("age"), "unchanged")
        .otherwise("updated")
    )
    return profiles.withColumns(
        {"old_age": F.col("age"), "status": status, "age": F.coalesce(age, "age")}
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per user, with the original document count in ``documents``.

    Users are identified by registration time, gender and nationality. Documents with a null
    registration time are never merged. Counts from an earlier deduplication are carried forward.
    """
    weight = F.col("documents") if "documents" in documents.columns else F.lit(1)
    fallback_key = F.when(F.col("inscription").isNull(), F.col("object_id"))
    keyed_documents = documents.select(
        "object_id",
        *DOCUMENT_COLUMNS,
        fallback_key.alias("alone"),
        weight.alias("weight"),
    )
    dedup_keys = [*PERSON_KEY, "alone"]
    latest = get_latest_records(
        keyed_documents, dedup_keys, ["object_id"], F.sum("weight").alias("documents")
    )
    return latest.select("object_id", *DOCUMENT_COLUMNS, "documents")


def refresh_stored_ages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Write the profile table with current ages, and flag rows below the minimum age.

    Reads and writes ``stored_profiles`` without dropping any rows. Returns each id's ``old_age``
    and ``age``, with a ``status`` of no_birthday, under_age, unchanged or updated.
    """
    stored = read_table(spark, data_dir, "stored_profiles")
    refreshed = with_current_age(stored, settings)
    folder = resolve_output_folder(spark, data_dir, output_dir)
    write_table(refreshed.select(*stored.columns), folder, "stored_profiles")
    return refreshed.select("id", "old_age", "age", "status")


def dedupe_analytics_docs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the collection to one document per user, so that reports can count users.

    Reads, writes and returns ``analytics_docs``, adding a ``documents`` column with the number of
    original documents each row represents.
    """
    deduplicated = deduplicate_documents(read_table(spark, data_dir, "analytics_docs"))
    return write_table(
        deduplicated,
        resolve_output_folder(spark, data_dir, output_dir),
        "analytics_docs",
    )
