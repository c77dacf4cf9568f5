"""Audience reports: segments, top email domains and demographic drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.fields import age_band, normalize_text
from rollbook.operators.aggregates import count_by
from rollbook.operators.profiles import accepted_profiles, filter_by_values
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_DEMOGRAPHIC_COLUMNS = ["nationality", "gender", "age"]


def count_normalized_domains(
    documents: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count documents per non-empty email domain, ignoring case and leading or trailing spaces."""
    normalized = documents.withColumn("email_domaine", normalize_text("email_domaine"))
    return count_by(
        normalized.filter(F.col("email_domaine") != ""), [*group_keys, "email_domaine"]
    )


def get_top_domains(documents: DataFrame, leaders: int = 5) -> DataFrame:
    """Return the top ``leaders`` domains per nationality, plus a null-domain row for the rest."""
    counts = count_normalized_domains(documents, ["nationality"])
    rank_window = Window.partitionBy("nationality").orderBy(
        F.desc("count"), "email_domaine"
    )
    # Spark also applies the row_number limit before the shuffle, so the long tail is not shuffled.
    top_domains = counts.withColumn("position", F.row_number().over(rank_window))
    top_domains = top_domains.filter(F.col("position") <= leaders)
    totals = counts.groupBy("nationality").agg(
        F.sum("count").alias("total"), F.lit(leaders + 1).alias("position")
    )

    nationality_window = Window.partitionBy("nationality")
    count = F.coalesce(
        "count", F.col("total") - F.sum("count").over(nationality_window)
    )
    domain_shares = top_domains.unionByName(totals, allowMissingColumns=True).select(
        "nationality",
        "position",
        "email_domaine",
        count.alias("count"),
        (count / F.max("total").over(nationality_window)).alias("share"),
    )
    return domain_shares.filter(F.col("count") > 0)


def compute_audience_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute counts, shares and ``lift`` for two audiences by nationality, gender and age band."""
    combined = old_df.select(
        *_DEMOGRAPHIC_COLUMNS, F.lit(False).alias("is_new")
    ).unionByName(new_df.select(*_DEMOGRAPHIC_COLUMNS, F.lit(True).alias("is_new")))
    band = age_band(F.col("age")).cast("string").alias("age_band")
    segment_counts = combined.groupBy("nationality", "gender", band).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    counts = (
        segment_counts.unpivot(["old", "new"], None, "dimension", "category")
        .filter(F.col("category").isNotNull())
        .groupBy("dimension", "category")
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
    )
    dimension_window = Window.partitionBy("dimension")
    shares = {
        f"{prefix}_share": F.try_divide(
            f"{prefix}_count", F.sum(f"{prefix}_count").over(dimension_window)
        )
        for prefix in ("old", "new")
    }
    return counts.withColumns(shares).withColumn(
        "lift", F.try_divide("new_share", "old_share")
    )


def export_gender_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "gender",
    values: Sequence[str] = ("male", "female"),
) -> DataFrame:
    """Write the documents whose ``column`` is in ``values``, partitioned by that column.

    Reads ``analytics_docs``, and writes and returns ``segments``. Values must match exactly.
    """
    documents = filter_by_values(
        read_table(spark, data_dir, "analytics_docs"), column, *values
    )
    folder = resolve_output_folder(spark, data_dir, output_dir)
    segments = write_table(documents, folder, "segments", [column])
    return segments.select(*dict.fromkeys(["object_id", column, *documents.columns]))


def top_domains_per_nationality(
    spark: SparkSession, data_dir: str, leaders: int = 5
) -> DataFrame:
    """Return the top email domains per nationality, with the long tail aggregated into one row.

    Reads ``analytics_docs``, ignoring case and leading or trailing spaces in domains. Returns the
    ``count`` and ``share`` at each ``position``. Position ``leaders + 1`` has a null domain and
    covers all remaining domains.
    """
    return get_top_domains(read_table(spark, data_dir, "analytics_docs"), leaders)


def audience_drift(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Compare the incoming audience on the topic with the one in the analytics collection.

    Reads ``analytics_docs`` as the old audience and the accepted ``profile_messages`` as the new.
    Returns one row per ``dimension`` and ``category``, with both counts and shares. A ``lift``
    above 1 means that the category's share is growing.
    """
    incoming = accepted_profiles(
        read_table(spark, data_dir, "profile_messages"), settings, _DEMOGRAPHIC_COLUMNS
    )
    return compute_audience_drift(
        read_table(spark, data_dir, "analytics_docs"), incoming
    )
