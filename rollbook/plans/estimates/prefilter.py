"""Use a Bloom filter to identify definitely new profiles without querying the profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.aggregates import value_counts
from rollbook.operators.bloom import build_bloom_filter, probe_bloom_filter
from rollbook.operators.profiles import read_profiles
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import resolve_output_folder, read_table, write_table


def known_id_prefilter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Save a Bloom filter of the stored ids and probe it with the topic's ids.

    Reads ``stored_profiles`` and ``profile_messages``, and writes ``stored_id_filter``, which uses
    under two bytes per id. Returns every id on the topic with its ``messages`` count. If
    ``maybe_stored`` is false, the id is definitely not in the table.
    """
    bloom_filter = build_bloom_filter(
        read_table(spark, data_dir, "stored_profiles"), "id"
    )
    saved_filter = write_table(
        bloom_filter,
        resolve_output_folder(spark, data_dir, output_dir),
        "stored_id_filter",
    )
    incoming = read_profiles(
        read_table(spark, data_dir, "profile_messages"), settings, ["id"]
    )
    message_counts = value_counts(incoming, "id").withColumnRenamed("count", "messages")
    return probe_bloom_filter(message_counts, "id", saved_filter, "maybe_stored")
