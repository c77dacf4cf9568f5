"""Tests for ordering and deduplication operators that avoid moving rows to a single partition."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rollbook.operators.copies import deduplicate_within_batches
from rollbook.operators.partitions import with_preceding_max, with_global_row_number
from tests.support.results import assert_same_rows, get_physical_plan, collect_tuples


def test_row_numbers_are_consecutive_across_partitions(cluster):
    numbered_df = with_global_row_number(cluster.range(1000), [F.desc("id")])
    assert collect_tuples(numbered_df, "position", "id") == [
        (1 + i, 999 - i) for i in range(1000)
    ]


def test_preceding_max_matches_window_function(cluster):
    group = F.least(F.col("id") % 10, F.lit(2))
    df = cluster.range(1000).withColumns({"group": group, "value": F.hash("id")})
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "group", "id", "value", F.max("value").over(preceding_window).alias("record")
    )
    assert_same_rows(
        with_preceding_max(df, "group", "id", {"record": "value"}), expected_df
    )


def test_deduplicates_within_batches_without_a_shuffle(spark):
    key = F.nullif(F.col("id") % 3, F.lit(0))
    deduplicated_df = deduplicate_within_batches(
        spark.range(600, numPartitions=2).withColumn("key", key), ["key"]
    )
    assert collect_tuples(deduplicated_df, "id") == [
        (0,),
        (1,),
        (2,),
        (300,),
        (301,),
        (302,),
    ]
    assert "Exchange" not in get_physical_plan(deduplicated_df)
