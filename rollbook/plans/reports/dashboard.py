"""The dashboard's three reports. They count documents, so a user is counted once per message."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.aggregates import (
    age_summary,
    count_by,
    value_counts,
    value_shares,
    with_share,
)
from rollbook.operators.partitions import with_global_row_number
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_GROUP_KEYS = ["nationality", "gender"]
_COMBINED_REPORT_COLUMNS = [
    "report",
    *_GROUP_KEYS,
    "email_domaine",
    "count",
    "average_age",
    "share",
]


def write_dashboard(documents: DataFrame, folder: str) -> DataFrame:
    """Write the three report tables in chart order and return their union.

    The collection is scanned once into materialized totals from which every report is derived.
    The reports therefore reflect the same snapshot even while ingestion is appending documents.
    """
    age_keys = [*_GROUP_KEYS, "age"]
    domain_keys = ["email_domaine"]
    totals = materialize(
        documents.groupingSets([age_keys, domain_keys], *age_keys, *domain_keys).count()
    )
    # Each report ignores nulls in its own columns, which also excludes the other grouping set.
    reports = {
        "nationality_gender": count_by(totals, _GROUP_KEYS, "count").orderBy(
            *_GROUP_KEYS
        ),
        "average_age": age_summary(totals, "count").drop("count"),
        "email_domain": value_shares(totals, "email_domaine", "count").orderBy(
            *_domain_order()
        ),
    }
    report_dfs = [
        write_table(report, folder, name).withColumn("report", F.lit(name))
        for name, report in reports.items()
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), report_dfs
    )
    return combined.select(*_COMBINED_REPORT_COLUMNS)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's three tables from one snapshot of the analytics collection.

    Reads ``analytics_docs`` and overwrites ``nationality_gender``, ``average_age`` and
    ``email_domain``. Returns their union, with a ``report`` column identifying each row's table.
    """
    documents = read_table(spark, data_dir, "analytics_docs")
    return write_dashboard(
        documents, resolve_output_folder(spark, data_dir, output_dir)
    )


def nationality_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by nationality and gender, numbered in chart order.

    Reads ``analytics_docs``, excluding documents where either value is null. ``position`` is
    ordered by nationality, then gender.
    """
    return with_global_row_number(
        count_by(read_table(spark, data_dir, "analytics_docs"), _GROUP_KEYS),
        _GROUP_KEYS,
    )


def average_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average age overall, for men and for women.

    Reads ``analytics_docs``. Returns the rows All, Male and Female, with the mean truncated to
    whole years, or null where there is no age to average.
    """
    return age_summary(read_table(spark, data_dir, "analytics_docs")).drop("count")


def email_domain_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of each email domain, ranked by descending count.

    Reads ``analytics_docs``. ``share`` is relative to the documents that have a domain. Ties for
    ``position`` are broken by domain name.
    """
    counts = value_counts(
        read_table(spark, data_dir, "analytics_docs"), "email_domaine"
    )
    shares = with_share(with_global_row_number(counts, _domain_order()))
    return shares.select("email_domaine", "count", "share", "position")


def _domain_order() -> list[Column]:
    return [F.desc("count"), F.asc("email_domaine")]
