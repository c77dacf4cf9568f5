"""Deterministic stratified sampling that represents even the smallest stratum."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_HASH_RANGE = 2**63 - 1


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``one_in`` rows per stratum, rounded up, and add a sampling ``weight``.

    Selects the rows with the smallest hashes of their unique key. To avoid sorting a whole stratum,
    row counts per hash bucket identify the cutoff bucket in which the quota is reached. All rows in
    earlier buckets are selected, and only the cutoff bucket is ranked.
    """
    hashed = df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 1)
    )
    hashed = hashed.withColumn(
        "bucket", _exponential_bucket(F.col("draw") - _HASH_RANGE // one_in)
    )

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    quota = F.ceil(stratum_size / one_in)
    preceding_count = F.sum("count").over(stratum_window.orderBy("bucket")) - F.col(
        "count"
    )
    buckets = hashed.groupBy(*strata, "bucket").count()
    buckets = buckets.withColumns(
        {"remaining": quota - preceding_count, "weight": stratum_size / quota}
    )
    cutoffs = buckets.filter(F.col("remaining").between(1, F.col("count")))
    cutoffs = materialize(
        cutoffs.drop("count").withColumnRenamed("bucket", "last_bucket")
    )

    joined = lookup(hashed, cutoffs, strata, "inner")
    rank = F.row_number().over(stratum_window.orderBy("draw", key))
    cutoff_rows = joined.filter(F.col("bucket") == F.col("last_bucket")).withColumn(
        "rank", rank
    )
    cutoff_sample = cutoff_rows.filter(F.col("rank") <= F.col("remaining")).drop("rank")
    sampled = joined.filter(F.col("bucket") < F.col("last_bucket")).unionByName(
        cutoff_sample
    )
    return sampled.select(*df.columns, "weight")


def stratified_document_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of the collection, stratified by nationality and gender.

    Reads ``analytics_docs``. Returns the sampled documents, each with a ``weight`` giving the
    number of documents it represents.
    """
    strata = ["nationality", "gender"]
    documents = read_table(spark, data_dir, "analytics_docs")
    projected = documents.select("object_id", *strata, "age", "email_domaine")
    return stratified_sample(projected, strata, "object_id", one_in, seed)


def _exponential_bucket(offset_from_cutoff: Column) -> Column:
    """Assign buckets that double in width with distance from the expected cutoff hash.

    A stratum of n rows has fewer than 128 buckets, with about sqrt(n) rows in the bucket that
    contains the actual cutoff.
    """
    log2_distance = F.ceil(F.log1p(F.abs(offset_from_cutoff)) / math.log(2))
    return (F.signum(offset_from_cutoff) * log2_distance).cast("int")
