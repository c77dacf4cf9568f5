"""Audit secrets exposed in the topic. They never reach the stores, but any consumer can read them."""

from __future__ import annotations

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.profiles import explode_profiles
from rollbook.schemas import MESSAGE_KEY
from rollbook.sources.tables import read_table

# The undeclared leaf fields of a profile that expose each kind of secret.
SECRET_LEAVES = {
    "password": ("login.password", "password"),
    "password_digest": ("login.md5", "login.sha1", "login.sha256"),
    "national_id": ("id.value",),
    "coordinates": ("location.coordinates.latitude", "location.coordinates.longitude"),
}

# Account identifiers in order of preference. Older messages have no id.
_IDENTIFIER_LEAVES = {
    "login.uuid": "id",
    "email": "email",
    "login.username": "username",
    "username": "username",
}


def find_exposed_secrets(messages: DataFrame) -> DataFrame:
    """Return the kinds of secret exposed per ``account``, with the message count and time range.

    No age filter is applied. ``known_by`` is the identifier used: id, falling back to email, then
    username. Profiles with no identifier are grouped into one row, in which both columns are null.
    Secret values are never returned.
    """
    secret_paths = [path for paths in SECRET_LEAVES.values() for path in paths]
    identifiers = [
        F.when(
            F.trim(f"profile.{path}") != "",
            F.struct(
                F.col(f"profile.{path}").alias("account"), F.lit(kind).alias("known_by")
            ),
        )
        for path, kind in _IDENTIFIER_LEAVES.items()
    ]
    flagged = explode_profiles(
        messages, [*_IDENTIFIER_LEAVES, *secret_paths], all_results=True
    ).select(
        F.coalesce(*identifiers).alias("name"),
        *MESSAGE_KEY,
        "msg_time",
        *(has_secret(F.col("profile"), kind).alias(kind) for kind in SECRET_LEAVES),
    )
    exposed = flagged.filter(F.greatest(*SECRET_LEAVES))
    return exposed.groupBy("name.account", "name.known_by").agg(
        *(F.bool_or(kind).alias(kind) for kind in SECRET_LEAVES),
        F.count_distinct(*MESSAGE_KEY).alias("messages"),
        F.min("msg_time").alias("first_exposed"),
        F.max("msg_time").alias("last_exposed"),
    )


def has_secret(profile: Column, kind: str) -> Column:
    """Return whether a profile struct has a non-null value for the given kind of secret."""
    values = (reduce(getitem, path.split("."), profile) for path in SECRET_LEAVES[kind])
    return F.coalesce(*values).isNotNull()


def exposed_secret_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose password, national id or coordinates were exposed in the topic.

    Reads every profile in ``profile_messages``. Returns one row per affected account, with a flag
    for each kind in ``SECRET_LEAVES``, so that the owners can be notified.
    """
    return find_exposed_secrets(read_table(spark, data_dir, "profile_messages"))
