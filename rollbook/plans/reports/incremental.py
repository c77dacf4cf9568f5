"""Incremental report totals, updated from daily messages without rescanning the collection.

The totals table has one partition for the collection and one for each day of messages. Loading a
day overwrites its partition, so updates are idempotent regardless of how days are batched.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import utc_date
from rollbook.operators.aggregates import truncated_mean
from rollbook.operators.profiles import accepted_profiles, filter_by_date_range
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_partitions

_GROUP_KEYS = ["nationality", "gender"]
_COLLECTION_ORIGIN = "collection"


def save_collection_totals(documents: DataFrame, folder: str) -> DataFrame:
    """Initialize ``report_totals`` from the existing collection, and return the table."""
    return _save_totals(documents, F.lit(_COLLECTION_ORIGIN), folder)


def merge_daily_totals(
    messages: DataFrame, folder: str, settings: Settings
) -> DataFrame:
    """Merge complete UTC days of messages into ``report_totals``, and return the table."""
    documents = accepted_profiles(messages, settings, _GROUP_KEYS)
    return _save_totals(documents, utc_date("msg_time").cast("string"), folder)


def build_report_from_totals(totals: DataFrame) -> DataFrame:
    """Return total count, count ``added`` by messages and mean age per nationality and gender."""
    added_count = F.when(
        F.col("origin") != _COLLECTION_ORIGIN, F.col("count")
    ).otherwise(0)
    return totals.groupBy(*_GROUP_KEYS).agg(
        F.sum("count").alias("count"),
        F.sum(added_count).alias("added"),
        truncated_mean(F.col("age"), "count").alias("average_age"),
    )


def incremental_report_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
    increments: int = 3,
) -> DataFrame:
    """Save the collection's totals, then process the archived topic incrementally by date range.

    Reads ``analytics_docs`` and ``profile_messages``, and maintains ``report_totals``. Returns the
    same report by nationality and gender as a full recompute over both inputs, with ``added``
    counting the documents that came from messages.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    messages = read_table(spark, data_dir, "profile_messages")
    totals = save_collection_totals(
        read_table(spark, data_dir, "analytics_docs"), folder
    )
    for start_date, end_date in _split_date_ranges(messages, increments):
        totals = merge_daily_totals(
            filter_by_date_range(messages, start_date, end_date), folder, settings
        )
    return build_report_from_totals(totals)


def _save_totals(documents: DataFrame, origin: Column, folder: str) -> DataFrame:
    totals = (
        documents.dropna(subset=_GROUP_KEYS)
        .groupBy(origin.alias("origin"), *_GROUP_KEYS, "age")
        .count()
    )
    return write_partitions(
        totals.hint("rebalance", "origin"), folder, "report_totals", ["origin"]
    )


def _split_date_ranges(
    messages: DataFrame, max_ranges: int
) -> Iterator[tuple[date, date]]:
    """Yield up to ``max_ranges`` inclusive date ranges that cover the messages.

    The ranges are of equal length, except that the last may be shorter.
    """
    min_date, max_date = messages.agg(
        utc_date(F.min("msg_time")), utc_date(F.max("msg_time"))
    ).first()
    if min_date is None:
        return
    span_days = (max_date - min_date).days
    range_days = span_days // max_ranges + 1
    for offset in range(0, span_days + 1, range_days):
        yield min_date + timedelta(offset), min_date + timedelta(
            min(offset + range_days - 1, span_days)
        )
