"""Detailed age, nationality and growth reports that supplement the dashboard.

Rows are pre-aggregated, so window functions run over ages or months rather than raw documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.functions.fields import age_band
from rollbook.operators.aggregates import count_by, truncated_mean
from rollbook.sources.tables import read_table

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def build_age_pyramid(documents: DataFrame, band_years: int = 5) -> DataFrame:
    """Compute gender counts per nationality and age band, with each band's share of the nationality."""
    valid_df = documents.filter(
        F.col("nationality").isNotNull() & F.col("age").isNotNull()
    )
    bands = valid_df.groupBy(
        "nationality", age_band(F.col("age"), band_years).alias("age_from")
    ).agg(
        F.count_if(F.col("gender") == "male").alias("male"),
        F.count_if(F.col("gender") == "female").alias("female"),
        F.count("*").alias("documents"),
    )
    band_total = F.col("documents")
    return bands.withColumns(
        {
            "other": band_total - F.col("male") - F.col("female"),
            "share": band_total
            / F.sum(band_total).over(Window.partitionBy("nationality")),
        }
    ).drop("documents")


def cube(documents: DataFrame) -> DataFrame:
    """Cube document count, mean age and distinct domains over nationality, gender and age band.

    ``level`` is the grouping ID, with one bit per rolled-up dimension: 4, 2 and 1 respectively.
    """
    dimensions = ["nationality", "gender", "age_band"]
    # Pre-aggregate because the cube expands each input row into eight.
    banded = documents.withColumn("age_band", age_band(F.col("age")))
    totals = banded.groupBy(*dimensions, "email_domaine").agg(
        F.count("*").alias("count"),
        F.count("age").alias("ages"),
        F.sum("age").alias("years"),
    )
    grouped = totals.cube(*dimensions)
    return grouped.agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("count").alias("documents"),
        F.try_divide(F.sum("years"), F.sum("ages")).cast("int").alias("average_age"),
        F.count_distinct("email_domaine").alias("domains"),
    ).select("level", *dimensions, "documents", "average_age", "domains")


def compute_age_statistics(documents: DataFrame) -> DataFrame:
    """Compute age range, mean, sample stddev and exact quartiles per nationality and gender."""
    group_keys = ["nationality", "gender"]
    group_window = Window.partitionBy(*group_keys)
    age = F.col("age").cast("double")
    count = F.col("count")
    histogram = count_by(documents, [*group_keys, "age"]).withColumns(
        {
            "size": F.sum(count).over(group_window),
            "mean": F.sum(age * count).over(group_window)
            / F.sum(count).over(group_window),
            "reached": F.sum(count).over(group_window.orderBy("age")),
        }
    )
    variance = F.try_divide(F.sum(count * (age - F.col("mean")) ** 2), F.sum(count) - 1)
    return histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("documents"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.first("mean").alias("mean_age"),
        F.sqrt(variance).alias("stddev_age"),
        *(
            _quantile(probability).alias(name)
            for name, probability in _QUARTILES.items()
        ),
    )


def build_registration_cohorts(profiles: DataFrame) -> DataFrame:
    """Count registrations per nationality and month, with running totals and prior-year counts."""
    cohort_profiles = profiles.withColumn(
        "cohort_month", F.trunc(parse_date("inscription"), "month")
    )
    monthly_totals = (
        cohort_profiles.groupBy("nationality", "cohort_month")
        .agg(
            F.count("*").alias("registered"),
            truncated_mean(F.col("age")).alias("average_age"),
        )
        .dropna(subset=["nationality", "cohort_month"])
    )
    month_index = F.year("cohort_month") * 12 + F.month("cohort_month")
    month_window = Window.partitionBy("nationality").orderBy(month_index)
    prior_year_count = F.sum("registered").over(month_window.rangeBetween(-12, -12))
    return monthly_totals.select(
        "nationality",
        "cohort_month",
        "registered",
        F.sum("registered").over(month_window).alias("cumulative"),
        F.coalesce(prior_year_count, F.lit(0)).alias("year_before"),
        "average_age",
    )


def age_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age pyramid of each nationality in five-year bands.

    Reads ``analytics_docs``. Returns one row per nationality and band, with the lower bound
    ``age_from``, the male, female and other document counts, and the ``share`` of the nationality.
    """
    return build_age_pyramid(read_table(spark, data_dir, "analytics_docs"))


def demographic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's measures by nationality, gender and age band, with subtotals.

    Reads ``analytics_docs``. Returns ``documents``, ``average_age`` and distinct ``domains`` for
    each cell. Rolled-up dimensions are null; use ``level`` to distinguish them from missing
    values.
    """
    return cube(read_table(spark, data_dir, "analytics_docs"))


def age_statistics_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of age for each nationality and gender.

    Reads the ``analytics_docs`` with a non-null nationality, gender and age. Uses the sample
    standard deviation, and linearly interpolates quartiles between adjacent ages.
    """
    return compute_age_statistics(read_table(spark, data_dir, "analytics_docs"))


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly user growth for each nationality.

    Reads ``stored_profiles``. Returns one row per nationality and month that has registrations,
    with the registration count, the ``cumulative`` count, the count for the same month of the
    previous year (``year_before``), and the cohort's mean stored age.
    """
    return build_registration_cohorts(read_table(spark, data_dir, "stored_profiles"))


def _quantile(probability: float) -> Column:
    """Compute an age quantile from a cumulative histogram using linear interpolation."""
    fractional_rank = (F.col("size") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("reached") > rank, F.col("age").cast("double")))
        for rank in (F.floor(fractional_rank), F.ceil(fractional_rank))
    )
    return lower + (upper - lower) * F.first(fractional_rank - F.floor(fractional_rank))
