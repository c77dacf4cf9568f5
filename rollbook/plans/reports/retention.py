"""Weekly cohort retention for users seen on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.operators.profiles import accepted_profiles
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import read_table


def compute_weekly_retention(messages: DataFrame, settings: Settings) -> DataFrame:
    """Compute weekly retention for users grouped by first-seen week (UTC, starting on Monday).

    Each user is aggregated to a set of active weeks, which stays small at any message volume.
    """
    week = F.trunc(utc_date("msg_time"), "week")
    by_user = accepted_profiles(messages, settings, []).groupBy("id")
    active_weeks = by_user.agg(F.collect_set(week).alias("weeks")).select(
        F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week")
    )
    weeks_later = (
        (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    )
    counts = active_weeks.groupBy("first_week", weeks_later).agg(
        F.count("*").alias("people")
    )
    cohort_size = F.max("people").over(Window.partitionBy("first_week"))
    return counts.withColumn("return_rate", F.col("people") / cohort_size)


def weekly_return_rates(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Report the share of each weekly cohort that reappears on the topic in each later week.

    Reads the accepted ``profile_messages``. Returns the ``people`` and ``return_rate`` for each
    ``first_week`` and number of ``weeks_later``; week 0 is the whole cohort.
    """
    return compute_weekly_retention(
        read_table(spark, data_dir, "profile_messages"), settings
    )
