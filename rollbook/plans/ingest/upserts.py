"""Upsert a batch of messages into the profile table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import is_uuid
from rollbook.operators.aggregates import get_latest_records
from rollbook.operators.joins import lookup
from rollbook.operators.partitions import repartition_evenly
from rollbook.operators.profiles import accepted_profiles
from rollbook.operators.protect import hash_sensitive_columns
from rollbook.operators.versions import filter_newer_versions
from rollbook.schemas import MESSAGE_KEY, PROFILE_COLUMNS, VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources import files
from rollbook.sources.scratch import cached, materialize
from rollbook.sources.stores import (
    KeyedFileStore,
    new_batch_name,
    open_profile_file_store,
)
from rollbook.sources.tables import (
    is_table_committed,
    resolve_output_folder,
    read_table,
    write_table,
)

_MERGED_TABLES = ("stored_profiles", "applied_versions")


def merge_messages(
    profiles: DataFrame, messages: DataFrame, folder: str, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest accepted message per id, overwriting the whole row, including with nulls.

    Writes and returns ``stored_profiles``, a plain table with one row per id, and
    ``applied_versions``, which records the source message of each upserted row. If both already
    exist in the folder, the merge resumes from them instead of ``profiles``: only newer messages
    are hashed, and nothing is written if there are none.
    """
    spark = messages.sparkSession
    latest = get_latest_records(
        accepted_profiles(messages, settings), ["id"], VERSION_ORDER
    )
    applied_versions = latest.select("id", *VERSION_ORDER).limit(0)
    is_rerun = all(is_table_committed(spark, folder, name) for name in _MERGED_TABLES)
    if is_rerun:
        profiles, applied_versions = (
            read_table(spark, folder, name) for name in _MERGED_TABLES
        )
    changes = materialize(
        hash_sensitive_columns(
            repartition_evenly(filter_newer_versions(latest, applied_versions), "id"),
            settings.hashing,
        )
    )
    if is_rerun and changes.isEmpty():
        return profiles, applied_versions

    def upsert_table(df: DataFrame, table_name: str) -> DataFrame:
        unchanged = lookup(df, changes.select("id"), ["id"], "left_anti")
        df = unchanged.union(changes.select(df.columns))
        return write_table(materialize(df) if is_rerun else df, folder, table_name)

    return tuple(
        map(
            upsert_table,
            (profiles.select(*PROFILE_COLUMNS), applied_versions),
            _MERGED_TABLES,
        )
    )


def upsert_valid_profiles(
    messages: DataFrame, table: KeyedFileStore, folder: str, settings: Settings
) -> DataFrame:
    """Upsert profiles with a valid UUID under their lowercased id, and quarantine the rest.

    A single malformed id would fail the entire write to a UUID-keyed table. Rejected messages are
    listed in ``refused_ids``. Returns a summary with one row per id, valid or rejected.
    """
    is_valid = is_uuid(F.col("id"))
    profiles = accepted_profiles(
        messages, replace(settings, uuid_only=False)
    ).withColumns(
        {
            "id": F.when(is_valid, F.lower("id")).otherwise(F.col("id")),
            "refused_message": F.when(~is_valid, F.struct(*MESSAGE_KEY)),
        }
    )
    # A single aggregation yields one row per valid id and one row per rejected message.
    row_count = F.count("*").alias("copies")
    with cached(
        get_latest_records(
            profiles, ["id", "refused_message"], VERSION_ORDER, row_count
        )
    ) as latest:
        valid = latest.filter(is_valid)
        rejected = latest.filter(~is_valid)
        table.create(messages.sparkSession)
        changes = filter_newer_versions(
            valid, table.read_versioned(messages.sparkSession)
        )
        if not changes.isEmpty():
            table.write(
                hash_sensitive_columns(
                    repartition_evenly(changes, "id"), settings.hashing
                ),
                new_batch_name("upsert"),
            )
        write_table(rejected.select("id", *MESSAGE_KEY), folder, "refused_ids")

        rejected_ids = get_latest_records(
            rejected, ["id"], VERSION_ORDER, F.sum("copies").alias("messages")
        )
        summary = valid.withColumn("messages", F.col("copies")).unionByName(
            rejected_ids
        )
        status = F.when(is_valid, "stored").otherwise("refused").alias("status")
        return materialize(summary.select("id", status, "messages", "username", "age"))


def upsert_into_stored_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Merge the topic into a copy of the stored profiles and report the action for each row.

    Reads ``profile_messages``, reads and writes ``stored_profiles``, and writes
    ``applied_versions``. Returns the merged rows without the hashed columns, each with an ``action``
    of kept, updated or inserted. Reruns are idempotent and do not recompute hashes.
    """
    stored = read_table(spark, data_dir, "stored_profiles")
    messages = read_table(spark, data_dir, "profile_messages")
    folder = resolve_output_folder(spark, data_dir, output_dir)
    merged, applied_versions = merge_messages(stored, messages, folder, settings)
    for flag_name, df in {"was_stored": stored, "was_sent": applied_versions}.items():
        merged = merged.join(
            df.select("id", F.lit(True).alias(flag_name)), "id", "left"
        )
    action = F.when(F.col("was_sent").isNull(), "kept").when(
        F.col("was_stored"), "updated"
    )
    output_columns = [
        name for name in PROFILE_COLUMNS if name not in ("id", "phone", "fulladdress")
    ]
    return merged.select(
        "id", action.otherwise("inserted").alias("action"), *output_columns
    )


def uuid_checked_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Upsert the topic's profiles under canonical UUIDs, and quarantine malformed ids.

    Reads ``profile_messages`` and writes ``profiles`` and ``refused_ids``. Returns one row per
    accepted id, with a ``status`` of stored or refused, its number of ``messages``, and its latest
    username and age.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    table = open_profile_file_store(files.child(folder, "profiles"))
    messages = read_table(spark, data_dir, "profile_messages")
    return upsert_valid_profiles(messages, table, folder, settings)
