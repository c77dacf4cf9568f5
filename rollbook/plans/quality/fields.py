"""Completeness and accuracy checks for the feed's declared fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.profiles import read_profiles, explode_profiles
from rollbook.schemas import DECLARED_LEAVES
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import read_table


def compute_completeness(messages: DataFrame) -> DataFrame:
    """Count missing, blank and distinct values per declared field in each message's first profile."""
    values = F.array(
        *(F.col(f"profile.{leaf}").cast("string") for leaf in DECLARED_LEAVES)
    )
    leaf_values = explode_profiles(messages).select(
        F.posexplode(values).alias("leaf", "value")
    )
    # Add zero counts so that every field has a row even when there are no profiles.
    zero_counts = messages.sparkSession.range(
        len(DECLARED_LEAVES), numPartitions=1
    ).select(F.col("id").cast("int").alias("leaf"), F.lit(0).alias("count"))
    counts = (
        leaf_values.groupBy("leaf", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
    )

    count, value = F.col("count"), F.col("value")
    field = F.get(F.lit(list(DECLARED_LEAVES)), F.col("leaf")).alias("field")
    return counts.groupBy(field).agg(
        F.sum(count).alias("profiles"),
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("missing"),
        F.sum(F.when(F.trim(value) == "", count).otherwise(0)).alias("blank"),
        F.count(value).alias("distinct_values"),
    )


def compute_age_differences(messages: DataFrame, settings: Settings) -> DataFrame:
    """Count messages, users and age eligibility mismatches by supplied minus computed age."""
    supplied_age = F.col("supplied_age")
    computed_age = F.col("age")
    ages = read_profiles(messages, settings, ["id", "age", "supplied_age"])
    eligibility_differs = (supplied_age >= settings.min_age) != (
        computed_age >= settings.min_age
    )
    return (
        ages.withColumn("difference", supplied_age.cast("long") - computed_age)
        .filter(F.col("difference").isNotNull())
        .groupBy("difference")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("people"),
            F.count_if(eligibility_differs).alias("gate_flips"),
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, blank and distinct value counts for each declared field.

    Reads the first profile of each row of ``profile_messages``, accepted or not. Returns one row
    per declared ``field``. Values of the wrong type count as ``missing``, and values containing
    only spaces count as ``blank``.
    """
    return compute_completeness(read_table(spark, data_dir, "profile_messages"))


def supplied_age_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Compare the age supplied by the service with the age computed from the birthday.

    Reads ``profile_messages``, accepted or not. Returns one row per ``difference``, with message
    and user counts. ``gate_flips`` counts the messages in which only one of the two ages meets
    the minimum age.
    """
    return compute_age_differences(
        read_table(spark, data_dir, "profile_messages"), settings
    )
