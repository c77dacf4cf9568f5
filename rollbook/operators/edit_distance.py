"""An edit distance self-join that finds all similar texts without comparing every pair.

Texts are compared only if they share a signature. Under both signature schemes, every pair within
the distance threshold shares at least one, so there are no false negatives:

* Segments (Li et al., "Pass-Join", 2011). If a text is split into ``max_edits + 1`` segments, at
  least one is unedited. This generates few rows, but all texts sharing a segment become candidates.
* Deletions (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Similar texts
  become equal when a few characters are deleted from each. This generates more rows, but only
  similar texts become candidates, so it is used for large groups.

A group of at most ``crowd_size`` texts fits in one task. Its texts are shuffled once, and their
segments are generated and matched locally. Only the signatures of large groups are shuffled.

Long texts would have too many deletion variants. When many of them share a segment, they form a new
group, with that segment and their common prefix and suffix removed. The search repeats on the
remaining text until it is short enough or the group is no longer large.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.literals import literal_array
from rollbook.operators.joins import lookup
from rollbook.operators.partitions import repartition_evenly, target_parallelism
from rollbook.sources.scratch import materialize

# Up to this group size, comparing all pairs is cheaper than matching segments.
_SMALL_GROUP_SIZE = 32


def find_similar_pairs(
    texts: DataFrame,
    max_edits: int,
    within: Sequence[str] = (),
    crowd_size: int = 1000,
    long_text: int = 64,
) -> DataFrame:
    """Find all pairs of distinct texts in the same group that are at most ``max_edits`` apart.

    Args:
        texts: A materialized DataFrame of distinct, non-null ``text`` and ``within`` columns.
        max_edits: Maximum number of code point insertions, deletions or substitutions.
        within: Grouping columns that must be equal for both texts in a pair.
        crowd_size: Groups with more texts than this are large and use deletion signatures.
        long_text: Texts longer than this use segment signatures even in a large group.

    Returns:
        The ``within`` columns, ``text_a`` (which sorts first), ``text_b`` and their ``distance``.
    """
    if long_text < 2 * max_edits:
        raise ValueError("long_text must be at least twice max_edits")
    group_id = F.xxhash64(F.lit(0), *within).alias("group")
    texts = texts.select(*within, "text", F.col("text").alias("rest"), group_id)
    pair_dfs = []
    while texts is not None:
        pairs, texts = _search_groups(texts, max_edits, within, crowd_size, long_text)
        pair_dfs.append(pairs)
    return reduce(DataFrame.union, pair_dfs).distinct()


def _search_groups(
    texts: DataFrame,
    max_edits: int,
    within: Sequence[str],
    crowd_size: int,
    long_text: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pairs found by matching on ``rest``, and any new groups for the next iteration."""
    large_groups = materialize(_find_large_groups(texts, crowd_size))
    prefix_len = F.coalesce("start", F.lit(0))
    suffix_len = F.coalesce("end", F.lit(0))
    trimmed = F.substring(
        "rest", prefix_len + 1, F.length("rest") - prefix_len - suffix_len
    )
    texts = lookup(texts, large_groups.drop("longest"), ["group"]).withColumn(
        "rest", trimmed
    )

    in_large_group = F.col("start").isNotNull()
    length = F.length("rest")
    local_pairs = _find_pairs_locally(texts.filter(~in_large_group), within, max_edits)
    deletion_texts = texts.filter(in_large_group & (length <= long_text + max_edits))
    variants = _deletion_signatures(
        repartition_evenly(deletion_texts, "group", "text"), max_edits
    )
    segment_texts = texts.filter(in_large_group & (length > long_text))
    segments = _segment_signatures(segment_texts, max_edits)
    probes = _segment_probes(segment_texts, max_edits)

    next_groups = None
    if not large_groups.filter(F.col("longest") > long_text).isEmpty():
        # A text's probes include its own segments, so they cover both sides of the join.
        hot_signatures = (
            probes.groupBy("signature").count().filter(F.col("count") > crowd_size)
        )
        hot_signatures = materialize(hot_signatures.select("signature"))
        if not hot_signatures.isEmpty():
            members = lookup(probes, hot_signatures, ["signature"], "left_semi")
            members = members.select(*within, "text", "others", "signature").distinct()
            next_groups = materialize(members.toDF(*within, "text", "rest", "group"))
            segments = lookup(segments, hot_signatures, ["signature"], "left_anti")
            probes = lookup(probes, hot_signatures, ["signature"], "left_anti")
    pairs = local_pairs.union(_close_pairs(segments, probes, within, max_edits))
    return pairs.union(_close_pairs(variants, variants, within, max_edits)), next_groups


def _find_large_groups(texts: DataFrame, crowd_size: int) -> DataFrame:
    """Return each large group with its common prefix (``start``) and suffix (``end``) lengths.

    ``longest`` is the maximum length after trimming both. A group's common prefix is that of its
    lexicographic minimum and maximum, so only those two texts are compared.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = F.split(F.min(text), "")
        max_chars = F.split(F.max(text), "")
        matches = F.zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
        return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")

    rest = F.col("rest")
    min_len = F.min(F.length("rest"))
    prefix_len = F.least(common_prefix_length(rest), min_len)
    suffix_len = F.least(common_prefix_length(F.reverse(rest)), min_len - prefix_len)
    max_trimmed_len = F.max(F.length(rest)) - prefix_len - suffix_len
    large_groups = materialize(
        texts.groupBy("group").count().filter(F.col("count") > crowd_size)
    )
    grouped = lookup(texts, large_groups, ["group"], "left_semi").groupBy("group")
    return grouped.agg(
        prefix_len.alias("start"),
        suffix_len.alias("end"),
        max_trimmed_len.alias("longest"),
    )


def _find_pairs_locally(
    texts: DataFrame, within: Sequence[str], max_edits: int
) -> DataFrame:
    """Find similar pairs in groups of bounded size, processing each group within one task."""
    # Rows are exploded after this shuffle, so keep partitions small and prevent AQE coalescing.
    partitioned = texts.repartition(2 * target_parallelism(texts.sparkSession), "group")
    with_size = partitioned.withColumn(
        "size", F.count("*").over(Window.partitionBy("group"))
    )
    probes = _segment_probes(with_size.filter(F.col("size") > 1), max_edits)

    # For small groups, keep one row per text and use the group ID as the signature.
    is_small = F.col("size") <= _SMALL_GROUP_SIZE
    signature = F.when(is_small, F.col("group")).otherwise(F.col("signature"))
    probes = probes.filter(~is_small | (F.col("own_piece") == 0)).withColumn(
        "signature", signature
    )

    source_texts = F.collect_list(F.when(F.col("own_piece").isNotNull(), F.col("text")))
    signature_window = Window.partitionBy("signature", "group", *within)
    candidates = probes.withColumn(
        "owners", source_texts.over(signature_window)
    ).withColumn("owner", F.explode("owners"))
    conditions = [F.col(key).isNotNull() for key in within]
    return _score_candidates(
        candidates, "owner", "text", within, max_edits, *conditions
    )


def _close_pairs(
    shorter: DataFrame, longer: DataFrame, within: Sequence[str], max_edits: int
) -> DataFrame:
    """Join on signature and score the pairs whose texts are ordered by length, then by value."""
    a = shorter.select("signature", "text", *within).alias("a")
    # Size estimates ignore the signatures per text, so force a sort-merge join to avoid a broadcast.
    b = longer.select("signature", "text", *within).alias("b").hint("merge")
    # Signatures include the group, so its columns only guard against hash collisions. Keeping them
    # out of the join key lets both sides be sorted by a single number.
    conditions = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in within]
    keys = [f"a.{key}" for key in within]
    return _score_candidates(
        a.join(b, "signature"), "a.text", "b.text", keys, max_edits, *conditions
    )


def _score_candidates(
    candidates: DataFrame,
    shorter: str,
    longer: str,
    keys: Sequence[str],
    max_edits: int,
    *conditions: Column,
) -> DataFrame:
    """Return ``keys``, texts and distance of pairs within ``max_edits`` in (length, text) order."""
    length_diff = F.length(longer) - F.length(shorter)
    is_ordered = (length_diff > 0) | (
        (length_diff == 0) & (F.col(shorter) < F.col(longer))
    )
    should_score = reduce(and_, conditions, is_ordered)
    scored = candidates.select(
        *keys,
        F.least(shorter, longer).alias("text_a"),
        F.greatest(shorter, longer).alias("text_b"),
        F.when(should_score, F.levenshtein(shorter, longer, max_edits)).alias(
            "distance"
        ),
    )
    return scored.filter(F.col("distance") > 0)


def _deletion_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate one signature for each way to delete up to ``max_edits`` characters from a text."""
    variants = texts.withColumn("last_cut", F.lit(1))
    pos, prev_pos = F.col("cut"), F.col("last_cut")
    # Deletions are applied left to right; a position past the end is a no-op.
    positions = F.sequence(prev_pos, F.length("rest") + 1)
    # Any deletion in a run of identical characters gives the same variant, so keep only the first.
    is_duplicate = (pos > prev_pos) & (
        F.substring("rest", pos, 1) == F.substring("rest", pos - 1, 1)
    )
    updates = {"rest": F.overlay("rest", F.lit(""), pos, 1), "last_cut": pos}
    for _ in range(max_edits):
        variants = variants.withColumn("cut", F.explode(positions)).filter(
            ~is_duplicate
        )
        variants = variants.withColumns(updates)
    return variants.withColumn("signature", F.xxhash64("group", "rest"))


def _segment_signatures(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate one signature for each segment of a text."""
    return _placement_signatures(
        texts,
        max_edits + 1,
        [(segment_index, 0, 0) for segment_index in range(max_edits + 1)],
    )


def _segment_probes(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate signatures for all segments a similar text of equal or shorter length could share.

    At least one unedited segment has no more edits than segments on each side of it, which bounds
    how far it can shift.
    """
    placements = [
        (segment_index, length_diff, shift)
        for length_diff in range(max_edits + 1)
        for segment_index in range(max_edits + 1)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_edits - segment_index
    ]
    return _placement_signatures(texts, max_edits + 1, placements)


def _placement_signatures(
    texts: DataFrame, count: int, placements: Sequence[tuple[int, int, int]]
) -> DataFrame:
    """Generate one signature per placement, for texts split into ``count`` segments.

    A placement holds the segment index, how much shorter the segment's source text is, and how far
    the segment is shifted in this text. ``others`` is the text with the segment removed, and
    ``own_piece`` is the segment index if it is one of this text's own segments.
    """
    exploded = texts.withColumn(
        "placement", F.explode(literal_array(placements, "array<int>"))
    )
    segment_index, length_diff, shift = (
        F.col("placement")[index] for index in range(3)
    )
    source_len = F.length("rest") - length_diff
    start, end = (
        F.floor(source_len * boundary / count).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    span = start + shift + 1, end - start
    signature = F.xxhash64(
        "group", source_len, segment_index, F.substring("rest", *span)
    )
    new_columns = {
        "signature": signature,
        "others": F.overlay("rest", F.lit(""), *span),
        "own_piece": F.when((length_diff == 0) & (shift == 0), segment_index),
    }
    return (
        exploded.filter(start + shift >= 0).withColumns(new_columns).drop("placement")
    )
