"""Distinct counts, quantiles and heavy hitters computed from small, mergeable sketches.

Only sketches are shuffled, so the cost after the scan is independent of the number of users.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import days_since, parse_date, utc_date
from rollbook.operators.profiles import (
    accepted_profiles,
    read_profiles,
    filter_valid_ids,
)
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_partitions

# 2 ** 14 HyperLogLog registers take at most 16 kB, and have a standard error below 1%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches are pre-merged in this many groups so that no task receives one from every scan task.
_MERGE_GROUPS = 256


def estimate_people_per_nationality(
    messages: DataFrame, settings: Settings
) -> DataFrame:
    """Count accepted messages and estimate distinct users for each nationality."""
    sketches = _build_id_sketches(
        accepted_profiles(messages, settings, ["nationality"]), "nationality"
    )
    return sketches.withColumn("approx_people", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def build_daily_sketches(messages: DataFrame, settings: Settings) -> DataFrame:
    """Count accepted messages and build an HLL ``sketch`` of their ids for each UTC day."""
    profiles = accepted_profiles(messages, settings, []).withColumn(
        "msg_date", utc_date("msg_time")
    )
    return _build_id_sketches(profiles, "msg_date")


def estimate_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct users.

    The windows process one sketch per calendar day, regardless of message volume.
    """
    date_window = Window.orderBy(F.unix_date("msg_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "msg_date",
        "messages",
        F.hll_sketch_estimate("sketch").alias("people_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, 0))
        ).alias("people_week"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("people_total"),
    )


def compute_tenure_quantiles(documents: DataFrame, as_of: date | None) -> DataFrame:
    """Compute the median and upper quantiles of days since registration for each nationality.

    Uses a histogram with one bin per day, which is lossless and bounded in size by the date range.
    """
    tenure = days_since(parse_date("inscription"), as_of).alias("tenure")
    histogram = (
        documents.groupBy("nationality", tenure).count().dropna(subset=["tenure"])
    )
    window = Window.partitionBy("nationality")
    cumulative_share = F.sum("count").over(window.orderBy("tenure")) / F.sum(
        "count"
    ).over(window)
    quantiles = [
        F.min(F.when(F.col("reached") >= probability, F.col("tenure"))).alias(name)
        for name, probability in _QUANTILES.items()
    ]
    grouped = histogram.withColumn("reached", cumulative_share).groupBy("nationality")
    return grouped.agg(F.sum("count").alias("documents"), *quantiles)


def find_frequent_ids(df: DataFrame, share: float) -> DataFrame:
    """Return every ``id`` in more than ``share`` of the rows, and none in less than ``share / 2``.

    A frequent-items sketch with M counters has an error below 3.5 / M of the row count. M is chosen
    to bound the error at ``share / 4``, and the reporting threshold is ``0.75 * share``.
    """
    num_counters = math.ceil(3.5 / (share / 4))
    max_items = math.ceil(2 / share)
    sketch = F.expr(f"approx_top_k_accumulate(id, {num_counters})")
    combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
    top_k = F.expr(f"approx_top_k_estimate({combine_sql}, {max_items})")
    candidates = (
        _group_for_partial_merge(df)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, an empty partition yields an empty sketch Spark cannot serialize.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("rows"))
        .select(F.inline("top"), "rows")
    )
    return candidates.filter(F.col("count") >= F.col("rows") * share * 0.75).select(
        F.col("item").alias("id"), F.col("count").alias("approx_messages")
    )


def approx_people_per_nationality(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct users with accepted messages for each nationality.

    Reads ``profile_messages``. ``messages`` is exact, and ``approx_people`` has a standard error
    below 1%.
    """
    return estimate_people_per_nationality(
        read_table(spark, data_dir, "profile_messages"), settings
    )


def approx_rolling_weekly_people(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Save daily id sketches and use them to estimate daily, weekly and cumulative distinct users.

    Reads the accepted ``profile_messages`` and overwrites the matching date partitions of
    ``daily_id_sketches``. Returns one row per saved day, so totals include days that are no longer
    in the archive.
    """
    sketches = build_daily_sketches(
        read_table(spark, data_dir, "profile_messages"), settings
    )
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    return estimate_rolling_users(
        write_partitions(sketches, output_folder, "daily_id_sketches", ["msg_date"])
    )


def approx_tenure_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = SAMPLE_SETTINGS
) -> DataFrame:
    """Estimate how long the users of each nationality have been registered.

    Reads the ``analytics_docs`` with a registration date. Returns the 50th, 90th and 99th
    percentiles of tenure, in days, for each nationality.
    """
    return compute_tenure_quantiles(
        read_table(spark, data_dir, "analytics_docs"), settings.as_of
    )


def approx_frequent_profile_ids(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SAMPLE_SETTINGS,
    share: float = 0.002,
) -> DataFrame:
    """Find the most frequent profile ids on the topic, without applying the age filter.

    Reads ``profile_messages``. Returns each id with more than ``share`` of the messages, along with
    its ``approx_messages``. Ids with more than half that share may also be included.
    """
    messages = read_table(spark, data_dir, "profile_messages")
    return find_frequent_ids(
        filter_valid_ids(read_profiles(messages, settings, ["id"])), share
    )


def _build_id_sketches(df: DataFrame, key: str) -> DataFrame:
    """Count ``messages`` and build an HLL ``sketch`` of their ids for each value of ``key``."""
    # Hash the ids first: the sketch skips empty strings, which are valid ids.
    sketch = F.hll_sketch_agg(F.xxhash64("id"), _REGISTER_BITS)
    partial_sketches = _group_for_partial_merge(df, key).agg(
        F.count("*").alias("messages"), sketch.alias("sketch")
    )
    return partial_sketches.groupBy(key).agg(
        F.sum("messages").alias("messages"), F.hll_union_agg("sketch").alias("sketch")
    )


def _group_for_partial_merge(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS).groupBy(
        *keys, "group"
    )
