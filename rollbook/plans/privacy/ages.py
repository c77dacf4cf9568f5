"""Age checks based on the exact date a user reaches the minimum age."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import age_years, anniversary, parse_date, today
from rollbook.operators.aggregates import get_latest_records
from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import read_table


def compute_calendar_ages(messages: DataFrame, settings: Settings) -> DataFrame:
    """Return the age in completed years and ``is_adult`` for each user accepted by rounded age."""
    accepted = accepted_profiles(
        messages, replace(settings, age_mode="rounded"), ["birthday"]
    )
    parsed = accepted.withColumn("birth_date", parse_date("birthday")).drop(
        "topic", "birthday"
    )
    birth_date = F.col("birth_date")
    adult_on = anniversary(birth_date, settings.min_age)
    return get_latest_records(parsed, ["id"], VERSION_ORDER).select(
        "id",
        birth_date,
        F.col("age").alias("rounded_age"),
        age_years(birth_date, settings.as_of, "calendar").alias("calendar_age"),
        adult_on.alias("adult_on"),
        (adult_on <= today(settings.as_of)).alias("is_adult"),
    )


def find_underage_registrations(profiles: DataFrame, min_age: int = 18) -> DataFrame:
    """Return the profiles registered before the user reached ``min_age``, with ``days_early``."""
    profile_dates = profiles.select(
        "id",
        "nationality",
        parse_date("inscription").alias("registered_on"),
        anniversary(parse_date("birthday"), min_age).alias("adult_on"),
    )
    registrations = profile_dates.withColumn(
        "days_early", F.datediff("adult_on", "registered_on")
    )
    return registrations.filter(F.col("days_early") > 0)


def calendar_age_gate(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Flag minors who pass the rounded age check up to six months early.

    Reads ``profile_messages``. Returns one row per accepted id, with the rounded and calendar ages,
    the date the user comes of age (``adult_on``) and whether it has been reached (``is_adult``).
    """
    return compute_calendar_ages(
        read_table(spark, data_dir, "profile_messages"), settings
    )


def minors_at_registration(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """List the stored users who registered as minors, whose consent may need renewing.

    Reads ``stored_profiles``. Returns each id with ``registered_on``, ``adult_on`` and
    ``days_early``.
    """
    return find_underage_registrations(
        read_table(spark, data_dir, "stored_profiles"), settings.min_age
    )
