"""Tests that broadcast and salted joins agree, and that hot keys are spread across tasks."""

import pytest
from pyspark.sql import functions as F

from rollbook.operators import joins
from tests.support.results import assert_same_rows, get_physical_plan, collect_tuples
from tests.support.runs import session_with


def make_skewed_df(spark, num_rows):
    """Build a DataFrame in which two thirds of the rows have a null join key."""
    return spark.range(num_rows).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id") % 50)
    )


def make_lookup_df(spark):
    """Build a lookup table with two rows for the null key and for each key from 1 to 19."""
    key = F.nullif(F.col("id") % 20, F.lit(0))
    return spark.range(40).select(key.alias("key"), F.col("id").alias("label"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_null_safe_join(spark, how):
    skewed_df = make_skewed_df(spark, 900)
    lookup_df = make_lookup_df(spark)
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    expected_df = skewed_df.join(
        renamed_df, F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    assert_same_rows(joins.lookup(skewed_df, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        joins.salted_join(skewed_df, lookup_df, ["key"], how, sample=skewed_df),
        expected_df,
    )


def test_hot_key_is_spread_across_partitions_even_for_identical_rows(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "16")
    duplicates_df = make_skewed_df(cluster, 300_000).drop("id")
    joined_df = joins.lookup(
        duplicates_df, make_lookup_df(cluster), ["key"], "left_semi"
    )
    partition_sizes = [
        count
        for _, count in collect_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) * 0.6


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_depends_on_measured_size_in_bytes(spark, width, is_broadcast):
    session = session_with(spark, {joins.BROADCAST_LIMIT_SETTING: "10000"})
    lookup_df = make_lookup_df(session).withColumn("text", F.repeat(F.lit("x"), width))
    plan = get_physical_plan(
        joins.lookup(make_skewed_df(session, 10), lookup_df, ["key"])
    )
    assert ("Broadcast" in plan) == is_broadcast


def test_broadcast_check_skips_scan_of_clearly_oversized_table(spark):
    unreadable_df = spark.range(10**12).select(
        F.raise_error("scanned").cast("string").alias("text")
    )
    assert not joins.fits_broadcast(unreadable_df)


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark, cluster):
    for session, expected_count in [(spark, 4), (cluster, 40)]:
        keys_df = session.range(1, 3).toDF("key")
        assert (
            joins.prefilter_by_keys(make_lookup_df(session), keys_df).count()
            == expected_count
        )


def test_rejects_join_type_that_would_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="full join"):
        joins.lookup(make_skewed_df(spark, 10), make_lookup_df(spark), ["key"], "full")
