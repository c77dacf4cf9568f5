"""Cluster accounts that share an email address or a phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.fields import normalize_text
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup
from rollbook.operators.profiles import accepted_profiles
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Label each ``id`` with the minimum id and the size of its transitively linked cluster.

    Args:
        accounts: Rows of ``id``, ``email`` and ``phone``. An id may appear in multiple rows.
    """
    contacts = materialize(_hash_contacts(accounts))
    components = connected_components(_build_edges(contacts.dropna())).toDF(
        "id", "cluster_id"
    )
    sizes = materialize(
        components.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    )
    roots = sizes.withColumn("id", F.col("cluster_id"))
    members = lookup(components, sizes, ["cluster_id"]).unionByName(roots)
    all_accounts = contacts.select("id").distinct().join(members, "id", "left")
    return all_accounts.select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Cluster the topic's accounts by shared email or phone number, across all profile versions.

    Reads the accepted ``profile_messages``. Emails match case-insensitively and phone numbers match
    on digits only; all-zero numbers are ignored. Returns every id with its ``cluster_id`` and
    ``cluster_size``.
    """
    messages = read_table(spark, data_dir, "profile_messages")
    return cluster_accounts(accepted_profiles(messages, settings, ["email", "phone"]))


def _hash_contacts(accounts: DataFrame) -> DataFrame:
    """Hash each id's distinct contacts to avoid persisting raw values. Invalid ones become null."""
    email = F.when(F.col("email").contains("@"), normalize_text("email"))
    phone = F.when(
        F.col("phone").rlike("[1-9]"), F.regexp_replace("phone", "[^0-9]", "")
    )
    contacts = accounts.select(
        "id", F.explode(F.array(email, phone)).alias("contact")
    ).distinct()
    return contacts.withColumn("contact", F.unhex(F.sha2("contact", 256)))


def _build_edges(contacts: DataFrame) -> DataFrame:
    """Link ids that share a contact to their minimum id, giving one edge per id, not per pair."""
    contact_stats = contacts.groupBy("contact").agg(
        F.min("id").alias("least"), F.count("*").alias("ids")
    )
    shared_contacts = materialize(contact_stats.filter(F.col("ids") > 1).drop("ids"))
    return lookup(contacts, shared_contacts, ["contact"], "inner").select("id", "least")
