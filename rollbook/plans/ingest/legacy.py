"""Migrate archived messages from the service's legacy schema, which has no id, to the current one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.dates import parse_date
from rollbook.functions.payloads import decode_payload, is_string_at
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.operators.profiles import explode_profiles
from rollbook.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, build_profile_schema
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

# Maps current field paths to legacy field paths, for the fields present in both schemas.
_LEGACY_FIELD_PATHS = {
    **{leaf: leaf for leaf in ("gender", "name.title", "name.first", "name.last")},
    "location.street.name": "address.street",
    **{
        f"location.{part}": f"address.{part}"
        for part in ("city", "state", "country", "postcode")
    },
    "login.username": "username",
    **{leaf: leaf for leaf in ("email", "dob.date", "dob.age", "phone")},
}

_OWNER_KEYS = ["username", "born"]


def upgrade_messages(messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per legacy message, with its ``status``, ``candidates`` count and ``id``.

    A candidate is an id with the same username and birth date in the profile table or any message.
    If there is exactly one, ``msg_value`` holds the message in the current schema. Otherwise
    ``msg_value`` and ``id`` are null.
    """
    field_paths = ["login.uuid", "login.username", *_LEGACY_FIELD_PATHS.values()]
    is_legacy = (
        F.col("profile.login.uuid").isNull() & F.col("profile.username").isNotNull()
    )
    is_legacy &= is_string_at(
        decode_payload(F.col("msg_value")), "$.results[0].username"
    )
    metadata_columns = [name for name in MESSAGE_SCHEMA.names if name != "msg_value"]
    parsed = materialize(
        explode_profiles(messages, field_paths).select(
            F.col("profile.login.uuid").alias("id"),
            "profile.login.username",
            parse_date("profile.dob.date").alias("born"),
            F.when(is_legacy, F.struct(*metadata_columns, "profile")).alias("old"),
        )
    )
    legacy = parsed.dropna(subset="old").select("old.*", "old.profile.username", "born")

    stored = profiles.select("id", "username", parse_date("birthday").alias("born"))
    accounts = stored.union(parsed.drop("old")).dropna().filter(F.col("id") != "")
    aggregates = F.count_distinct("id").alias("candidates"), F.min("id").alias("id")
    owners = materialize(
        prefilter_by_keys(accounts, legacy.select(*_OWNER_KEYS))
        .groupBy(*_OWNER_KEYS)
        .agg(*aggregates)
    )

    candidate_count = F.coalesce("candidates", F.lit(0))
    payload = F.to_json(
        F.struct(F.array(_build_current_profile()).alias("results"))
    ).cast("binary")
    status = F.when(candidate_count == 0, "unmatched").when(
        candidate_count == 1, "upgraded"
    )
    return lookup(legacy.dropDuplicates(MESSAGE_KEY), owners, _OWNER_KEYS).select(
        *metadata_columns,
        F.when(candidate_count == 1, payload).alias("msg_value"),
        status.otherwise("ambiguous").alias("status"),
        candidate_count.alias("candidates"),
        F.when(candidate_count == 1, F.col("id")).alias("id"),
    )


def upgrade_legacy_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite legacy messages with their owner's id so that downstream jobs pick them up.

    Reads ``profile_messages`` and ``stored_profiles``. Writes upgraded messages to a
    ``profile_messages`` topic, preserving partitions, offsets and timestamps, and lists the rest in
    ``quarantine``. Returns one row per legacy message: upgraded (with its ``payload``), unmatched
    or ambiguous.
    """
    messages = read_table(spark, data_dir, "profile_messages")
    profiles = read_table(spark, data_dir, "stored_profiles")
    results = materialize(upgrade_messages(messages, profiles))
    folder = resolve_output_folder(spark, data_dir, output_dir)
    is_upgraded = F.col("status") == "upgraded"
    write_table(
        results.filter(is_upgraded).select(*MESSAGE_SCHEMA.names),
        folder,
        "profile_messages",
    )
    write_table(
        results.filter(~is_upgraded).select(*MESSAGE_KEY, "status"),
        folder,
        "quarantine",
    )
    payload = F.col("msg_value").cast("string").alias("payload")
    return results.select(*MESSAGE_KEY, "status", "candidates", "id", payload)


def _build_current_profile() -> Column:
    values = {
        current_path: F.col(f"profile.{legacy_path}")
        for current_path, legacy_path in _LEGACY_FIELD_PATHS.items()
    }
    values["login.uuid"] = F.col("id")

    def build_struct(schema: StructType, prefix: str) -> Column:
        fields = []
        for field in schema:
            path = prefix + field.name
            value = (
                values[path]
                if path in values
                else build_struct(field.dataType, f"{path}.")
            )
            fields.append(value.alias(field.name))
        return F.struct(*fields)

    return build_struct(build_profile_schema(values), "")
