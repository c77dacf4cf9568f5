"""Prefix filtering to generate candidates for an exact similarity join (Xiao et al., 2008).

Each shingle set is ordered from rarest to most frequent. The overlap of two sets is then bounded by
the suffix length (``rest``) at their first shared shingle, counting that shingle. Only a short
prefix of each set has a suffix long enough to reach the threshold, and boilerplate appears in that
prefix only if the text is almost entirely boilerplate.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.batches import with_computed_columns
from rollbook.llm.shingles import shingle_sets
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import delete_materialized, materialize


def find_prefix_candidates(
    docs: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return candidate id pairs, including every cross-group pair that meets the threshold.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and each document's known ``group``.
        threshold_pct: Minimum Jaccard similarity, as a percentage.
    """
    prefixes = _prefix_shingles(docs, shingle_words, threshold_pct)
    group_counts = prefixes.groupBy("shingle", "group").count()
    largest_group = F.when(F.count("*") > 1, F.max_by("group", "count")).alias(
        "largest"
    )
    cross_group_shingles = materialize(
        group_counts.groupBy("shingle").agg(largest_group).dropna()
    )
    postings = materialize(lookup(prefixes, cross_group_shingles, ["shingle"], "inner"))
    delete_materialized(prefixes, cross_group_shingles)

    # Every pair has a member outside the shingle's largest group, so skip that group's self-join.
    outside_largest = F.col("group") != F.col("largest")
    # The smaller set of a pair needs an even longer suffix, which prunes one side of each join.
    short_prefixes = postings.filter(
        (100 + threshold_pct) * F.col("rest") >= 2 * threshold_pct * F.col("size")
    )
    smaller_outside_pairs = _join_prefixes(
        postings, short_prefixes.filter(outside_largest), threshold_pct
    )
    smaller_inside_pairs = _join_prefixes(
        short_prefixes.filter(~outside_largest),
        postings.filter(outside_largest),
        threshold_pct,
    )
    return smaller_outside_pairs.union(smaller_inside_pairs)


def _prefix_shingles(
    docs: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return a row for each ``shingle`` in a document's prefix, excluding unshared shingles."""

    def compute_shingles(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, shingle_words)
        return {"shingles": sets, "size": list(map(len, sets))}

    shingled = with_computed_columns(
        docs, F.col("text"), compute_shingles, "shingles array<long>, size long"
    )
    shingled = materialize(shingled.withColumn("variant", F.hash("text")).drop("text"))
    exploded = shingled.withColumn("shingle", F.explode("shingles")).drop("shingles")
    doc_frequencies = materialize(
        exploded.groupBy("shingle").count().filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    suffix_length = F.dense_rank().over(frequency_window).cast("long")
    ranked = lookup(exploded, doc_frequencies, ["shingle"], "inner").withColumn(
        "rest", suffix_length
    )
    in_prefix = 100 * F.col("rest") >= threshold_pct * F.col("size")
    prefixes = materialize(ranked.filter(in_prefix).drop("variant", "count"))
    delete_materialized(shingled, doc_frequencies)
    return prefixes


def _join_prefixes(left: DataFrame, right: DataFrame, threshold_pct: int) -> DataFrame:
    nested_right = right.select(
        "shingle", F.struct("doc_id", "group", "size", "rest").alias("other")
    )
    max_overlap = F.least("rest", "other.rest")
    total_size = F.col("size") + F.col("other.size")
    joined = lookup(left, nested_right, ["shingle"], "inner").filter(
        F.col("group") != F.col("other.group")
    )
    candidates = joined.filter(
        (100 + threshold_pct) * max_overlap >= threshold_pct * total_size
    )
    return candidates.select("doc_id", F.col("other.doc_id").alias("other"))
