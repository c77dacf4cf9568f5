"""Schemas for messages, profiles and stores."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

MESSAGE_SCHEMA = (
    StructType()
    .add("msg_offset", LongType())
    .add("msg_partition", IntegerType())
    .add("topic", StringType())
    .add("msg_time", TimestampType())
    .add("msg_time_type", IntegerType())
    .add("msg_key", BinaryType())
    .add("msg_value", BinaryType())
)

# Deduplication key: rows that match on these columns are duplicates of the same message.
MESSAGE_KEY = ("msg_partition", "msg_offset")

# Profile versions are ordered by these columns; the highest is the latest. The position is the
# profile's index within its message.
VERSION_SCHEMA = (
    StructType()
    .add("msg_time", TimestampType())
    .add("msg_partition", IntegerType())
    .add("msg_offset", LongType())
    .add("position", IntegerType())
)
VERSION_ORDER = tuple(VERSION_SCHEMA.names)

PROFILE_SCHEMA = (
    StructType()
    .add("id", StringType())
    .add("gender", StringType())
    .add("fullname", StringType())
    .add("username", StringType())
    .add("email_domaine", StringType())
    .add("phone", StringType())
    .add("fulladdress", StringType())
    .add("nationality", StringType())
    .add("birthday", StringType())
    .add("age", IntegerType())
    .add("inscription", StringType())
)
PROFILE_COLUMNS = tuple(PROFILE_SCHEMA.names)

DOCUMENT_COLUMNS = ("age", "gender", "email_domaine", "inscription", "nationality")
DOCUMENT_SCHEMA = StructType([PROFILE_SCHEMA[name] for name in DOCUMENT_COLUMNS])

# Documents have no id. These columns exist in both stores and rarely change, so they are used as
# a proxy key.
PERSON_KEY = ("inscription", "gender", "nationality")

PRIVACY_REQUEST_SCHEMA = (
    StructType()
    .add("request_id", LongType())
    .add("profile_id", StringType())
    .add("kind", StringType())
    .add("claimed_phone", StringType())
    .add("requested_at", TimestampType())
)

# Allowlist of fields to read from the profile service's payload. Passwords, national ids and any
# other fields the service sends are never parsed.
DECLARED_LEAVES = (
    "gender",
    "name.title",
    "name.first",
    "name.last",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.uuid",
    "login.username",
    "dob.date",
    "dob.age",
    "registered.date",
    "registered.age",
    "phone",
    "cell",
    "nat",
)
INTEGER_LEAVES = frozenset({"location.street.number", "dob.age", "registered.age"})


def build_profile_schema(leaf_paths: Iterable[str] = DECLARED_LEAVES) -> StructType:
    """Build a nested schema from dotted leaf paths, so that parsing can skip all other fields."""
    schema = StructType()
    for leaf_path in dict.fromkeys(leaf_paths):
        *struct_names, field_name = leaf_path.split(".")
        parent = schema
        for struct_name in struct_names:
            if struct_name not in parent.names:
                parent.add(struct_name, StructType())
            parent = parent[struct_name].dataType
        parent.add(
            field_name, IntegerType() if leaf_path in INTEGER_LEAVES else StringType()
        )
    return schema
