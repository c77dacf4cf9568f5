"""Merge stored profiles that manual review has confirmed as duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.schemas import PROFILE_COLUMNS
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_PAIR_ID_COLUMNS = ("id_a", "id_b")


def merge_profiles(
    profiles: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the merged profiles and a mapping from ``retired_id`` to ``surviving_id``.

    Confirmed pairs are grouped transitively. A group that contains a rejected pair is disputed and
    left unmerged. Every other group becomes one row: members are ranked by registration date (nulls
    last) and then by id, and each column takes its first non-null value in that order.
    """
    members = _assign_merge_groups(profiles, pairs)
    joined = lookup(profiles, members, ["id"])
    is_merged = F.col("status").eqNullSafe("merged")
    registration_date = parse_date("inscription")
    sort_key = F.struct(registration_date.isNull(), registration_date, "id")

    def first_non_null(name: str) -> Column:
        return F.min_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)

    agg_exprs = [F.count("*").alias("accounts"), *map(first_non_null, PROFILE_COLUMNS)]
    survivors = materialize(
        joined.filter(is_merged).groupBy("group", "status").agg(*agg_exprs)
    )
    unmerged = (
        joined.filter(~is_merged)
        .fillna({"status": "single"})
        .withColumn("accounts", F.lit(1))
    )
    deduplicated = survivors.unionByName(unmerged).select(
        "id", "status", "accounts", *PROFILE_COLUMNS[1:]
    )

    surviving_ids = survivors.select("group", F.col("id").alias("surviving_id"))
    retired_ids = lookup(members, surviving_ids, ["group"], "inner").filter(
        F.col("id") != F.col("surviving_id")
    )
    return deduplicated, retired_ids.select(
        F.col("id").alias("retired_id"), "surviving_id"
    )


def merge_confirmed_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge confirmed duplicate profiles and map each retired id to its surviving id.

    Reads ``reviewed_pairs``, reads and writes ``stored_profiles``, and writes ``retired_ids``.
    Returns the new table, each row with its ``status`` (merged, disputed or single) and the number
    of ``accounts`` it represents.
    """
    profiles = read_table(spark, data_dir, "stored_profiles")
    deduplicated, retired_ids = merge_profiles(
        profiles, read_table(spark, data_dir, "reviewed_pairs")
    )
    output_folder = resolve_output_folder(spark, data_dir, output_dir)
    write_table(deduplicated.select(*PROFILE_COLUMNS), output_folder, "stored_profiles")
    write_table(retired_ids, output_folder, "retired_ids")
    return deduplicated


def _assign_merge_groups(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign a ``group`` and ``status`` to each ``id`` in a confirmed pair of stored profiles."""
    reviewed_ids = pairs.select(F.explode(F.array(*_PAIR_ID_COLUMNS)).alias("id"))
    stored_ids = materialize(prefilter_by_keys(profiles.select("id"), reviewed_ids))
    pairs = pairs.filter(F.col("id_a") != F.col("id_b"))
    for id_col in _PAIR_ID_COLUMNS:
        pairs = lookup(pairs, stored_ids.toDF(id_col), [id_col], "left_semi")
    components = connected_components(
        pairs.filter("same_person").select(*_PAIR_ID_COLUMNS)
    )
    members = components.select(F.explode(F.array("node", "root")), "root").toDF(
        "id", "group"
    )
    groups = materialize(members.distinct())

    rejected_pairs = pairs.filter(~F.col("same_person"))
    for id_col, group_col in zip(_PAIR_ID_COLUMNS, ("group", "other_group")):
        rejected_pairs = lookup(
            rejected_pairs, groups.toDF(id_col, group_col), [id_col], "inner"
        )
    conflicting_pairs = rejected_pairs.filter(F.col("group") == F.col("other_group"))
    disputed_groups = materialize(conflicting_pairs.groupBy("group").count())
    status = (
        F.when(F.col("count").isNull(), "merged").otherwise("disputed").alias("status")
    )
    return materialize(
        lookup(groups, disputed_groups, ["group"]).select("id", "group", status)
    )
