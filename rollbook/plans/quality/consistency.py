"""Read-only consistency checks between the two stores and against the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.aggregates import get_latest_records
from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import PROFILE_COLUMNS, VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import read_table

# Columns that ``compute_control_totals`` requires from each store.
CONTROL_COLUMNS = ("nationality", "email_domaine", "age")

# Exclude salted hashes, which never compare equal, and the stored age, which goes stale over time.
_COMPARABLE_COLUMNS = sorted(
    set(PROFILE_COLUMNS) - {"id", "phone", "fulladdress", "age"}
)


def reconcile(profiles: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the total and unmatched rows in each store by nationality and gender.

    Documents have no id, so the registration time serves as a proxy key. Aggregating the union of
    both stores avoids a many-to-many join.
    """
    group_keys = ["nationality", "gender"]
    match_keys = [*group_keys, "inscription"]
    combined = profiles.select(
        *match_keys, F.lit(True).alias("is_profile")
    ).unionByName(documents.select(*match_keys, F.lit(False).alias("is_profile")))
    counts = combined.groupBy(*match_keys).agg(
        F.count_if("is_profile").alias("profiles"),
        F.count_if(~F.col("is_profile")).alias("documents"),
    )

    def count_unmatched(store: str, other_store: str) -> Column:
        is_unmatched = F.col("inscription").isNull() | (F.col(other_store) == 0)
        return F.sum(F.when(is_unmatched, F.col(store)).otherwise(0)).alias(
            f"{store}_unmatched"
        )

    return counts.groupBy(*group_keys).agg(
        F.sum("profiles").alias("profiles"),
        F.sum("documents").alias("documents"),
        count_unmatched("profiles", "documents"),
        count_unmatched("documents", "profiles"),
        F.try_divide(F.sum("documents"), F.sum("profiles")).alias(
            "documents_per_profile"
        ),
    )


def compute_control_totals(profiles: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the row count and age sum of each ``store`` by nationality and email domain.

    Two runs over the same messages produce the same totals unless rows were lost or duplicated.
    """

    def aggregate_store(store: str, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            F.lit(store).alias("store"), "nationality", "email_domaine"
        )
        return grouped.agg(
            F.count("*").alias("row_count"), F.sum("age").alias("age_sum")
        )

    return aggregate_store("profiles", profiles).union(
        aggregate_store("documents", documents)
    )


def diff_profiles(
    stored: DataFrame, messages: DataFrame, settings: Settings
) -> DataFrame:
    """Mark each accepted id's stored row as missing, stale or current, and list changed columns."""
    latest = get_latest_records(
        accepted_profiles(messages, settings, _COMPARABLE_COLUMNS),
        ["id"],
        VERSION_ORDER,
    )
    joined = latest.join(
        stored.select("id", F.struct(*_COMPARABLE_COLUMNS).alias("stored")),
        "id",
        "left",
    )
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"stored.{name}"))
        for name in _COMPARABLE_COLUMNS
    }
    changed_columns = F.concat_ws(
        ",", *(F.when(change_flags[name], name) for name in _COMPARABLE_COLUMNS)
    )
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(changed_columns != "", "stale")
        .otherwise("current")
    )
    return joined.withColumn("status", status).select(
        "id",
        "status",
        F.when(F.col("status") == "stale", changed_columns).alias("changed_columns"),
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the profile table with the analytics collection and count unmatched rows.

    Reads ``stored_profiles`` and ``analytics_docs``. Returns one row per nationality and gender,
    with each store's row count, the number of rows whose registration time has no match in the
    other store, and the ratio of documents to profiles.
    """
    profiles = read_table(spark, data_dir, "stored_profiles")
    return reconcile(profiles, read_table(spark, data_dir, "analytics_docs"))


def diff_store_against_topic(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report which of the topic's profiles are missing or stale in the stored table.

    Reads ``stored_profiles`` and ``profile_messages``. Returns one row per accepted id, with a
    ``status`` of missing, stale or current, and ``changed_columns`` for stale rows. Hashes and
    ages are not compared.
    """
    stored = read_table(spark, data_dir, "stored_profiles")
    return diff_profiles(
        stored, read_table(spark, data_dir, "profile_messages"), settings
    )
