"""Tests for deduplication and duplicate row indexing."""

import pytest
from pyspark.sql import functions as F

from rollbook.operators.copies import deduplicate_by_key, with_duplicate_index
from tests.support.results import count_shuffled_rows, collect_tuples


@pytest.mark.parametrize("session, shuffled", [("spark", 20), ("cluster", 1010)])
def test_shuffles_only_duplicates_when_their_keys_can_be_broadcast(
    request, session, shuffled
):
    range_df = request.getfixturevalue(session).range(1010, numPartitions=2)
    df = range_df.select((F.col("id") % 1000).alias("key"))
    deduplicated_df = deduplicate_by_key(
        df.withColumn("payload", F.hex("key")), ["key"]
    )
    assert collect_tuples(deduplicated_df, "key") == [(key,) for key in range(1000)]
    assert count_shuffled_rows(deduplicated_df, "payload") == shuffled


def test_duplicate_indices_are_consecutive(spark, monkeypatch):
    monkeypatch.setattr("rollbook.operators.copies._COPIES_PER_RUN", 3)
    df = spark.range(8).select(F.when(F.col("id") == 0, "one").alias("value"))
    assert collect_tuples(with_duplicate_index(df)) == [
        *((None, index) for index in range(7)),
        ("one", 0),
    ]
