"""Near-duplicate document detection using MinHash LSH with tensored banding.

Each document gets m half keys of r minhashes, and each pair of them forms the key of one hash table
(Andoni and Indyk, 2006). That gives m(m-1)/2 tables for m*r minhashes, where independent bands
would need m(m-1)*r. Documents that share a key are candidates, verified on their full shingle sets.

A bucket may hold a third of the corpus, so an all-pairs comparison is avoided:

1. Identical shingle sets are deduplicated.
2. Each member is compared with the bucket's most central one, which connects most true groups.
3. Where a bucket still spans several groups, only members of different groups are compared. Large
   buckets also use prefix filtering: a pair must share one of their rarest shingles, as any two
   similar sets do. This prunes documents that only have boilerplate in common.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import flat_map, sanitize_text, with_computed_columns
from rollbook.llm.prefix_filter import find_prefix_candidates
from rollbook.llm.shingles import (
    SIGNATURE_SCHEMA,
    compute_overlap_sizes,
    shingle_sets,
    compute_signatures,
)
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import (
    lookup,
    prefilter_by_keys,
    salted_join,
    sample_for_skew,
)
from rollbook.sources.scratch import delete_materialized, materialize


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and candidate generation settings.

    Attributes:
        shingle_words: The number of words in a shingle.
        percent: The minimum Jaccard similarity for a match, from 50 to 100.
        half_keys, hashes_per_half: By default 66 minhashes make 231 tables, and the false negative
            rate at exactly 80% similarity is about three in a million.
        small_bucket: The maximum size of a bucket that is searched without prefix filtering.
    """

    shingle_words: int = 5
    percent: int = 80
    half_keys: int = 22
    hashes_per_half: int = 3
    small_bucket: int = 16

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100:
            raise ValueError(
                f"the similarity must be from 50 to 100 percent, not {self.percent}"
            )

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that two sets this similar share fewer than two half keys."""
        collision_prob = jaccard**self.hashes_per_half
        return (1 - collision_prob) ** (self.half_keys - 1) * (
            1 - collision_prob + self.half_keys * collision_prob
        )


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    The component id is the smallest id in the connected component, and that document is kept. A
    text that is null or has no words matches nothing. Neither does a row with a null id, which is
    kept and has a null component. Rows with the same id are one document, with the matches of all
    their texts, and each gets a result. Other columns are ignored; empty input gives empty output.
    """
    texts = docs.select("doc_id", "text")

    def compute_batch_signatures(batch: pa.Array) -> dict:
        sets = shingle_sets(batch, similarity.shingle_words)
        return compute_signatures(
            sets, similarity.half_keys, similarity.hashes_per_half
        )

    signatures = materialize(
        with_computed_columns(
            texts, sanitize_text(), compute_batch_signatures, SIGNATURE_SCHEMA
        ).drop("text")
    )
    eligible = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    sets, exact_edges = _deduplicate_shingle_sets(eligible)

    members = _bucket_members(sets)
    candidate_ids = _distinct_doc_ids(members)
    texts = materialize(
        _filter_by_doc_ids(candidate_ids, texts).select("doc_id", sanitize_text())
    )
    sketch = F.struct("n_shingles", "parity").alias("sketch")
    sketches = materialize(
        _filter_by_doc_ids(candidate_ids, sets.select("doc_id", sketch))
    )

    centre_edges = _confirmed(
        members.select("doc_id", "centre"), sketches, texts, similarity
    )
    groups = connected_components(centre_edges)
    candidates = _cross_group_candidates(groups, members, texts, similarity)
    cross_group_edges = _confirmed(candidates, sketches, texts, similarity)
    components = connected_components(
        groups.union(cross_group_edges).union(exact_edges)
    ).toDF("doc_id", "root")
    delete_materialized(sets, members, candidate_ids, texts, sketches, groups)
    return lookup(
        signatures.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns.

    If several rows share an id, the one whose text sorts first is kept.
    """
    results = find_near_duplicates(docs, similarity).dropna(subset="doc_id")
    id_counts = results.groupBy("doc_id", "kept").count()
    affected = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = lookup(rows, affected.select("doc_id"), ["doc_id"], "left_anti")
    duplicate_ids = affected.filter("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        first_by_text = F.min_by("row", F.struct("row.text"))
        deduplicated = deduplicated.union(
            _filter_by_doc_ids(duplicate_ids, rows).groupBy("doc_id").agg(first_by_text)
        )
    return deduplicated.select("row.*")


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each distinct set with its smallest id, and edges from its duplicates to that id."""
    signature_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "half_keys", "parity")
    ]
    doc_aggs = [F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")]
    sets = materialize(signatures.groupBy("digest").agg(*doc_aggs, *signature_aggs))
    canonical_ids = sets.filter(F.col("copies") > 1).select(
        "digest", F.col("doc_id").alias("original")
    )
    edges = lookup(
        signatures.select("doc_id", "digest"), canonical_ids, ["digest"], "inner"
    )
    return sets, edges.drop("digest")


def _bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and the bucket's ``size`` and ``centre``, for shared keys only.

    A half key that is unique to one document cannot be part of a shared key, so most documents
    produce no keys. The more documents share a document's half keys, the higher its centrality.
    """
    half_keys = sets.select("doc_id", F.explode("half_keys").alias("half"))
    shared_half_keys = materialize(
        half_keys.groupBy("half").count().filter(F.col("count") > 1)
    )
    tie_breaker = F.pmod(F.xxhash64("doc_id"), F.lit(2**20))
    centrality = (F.sum("count") * 2**20 + tie_breaker).alias("centrality")
    by_doc = lookup(half_keys, shared_half_keys, ["half"], "inner").groupBy("doc_id")
    doc_half_keys = by_doc.agg(
        F.sort_array(F.collect_set("half")).alias("halves"), centrality
    )
    doc_half_keys = materialize(doc_half_keys.filter(F.size("halves") > 1))
    doc_signatures = _with_bucket_signatures(doc_half_keys)

    # A bucket signature that represents several half keys also pairs with itself to form a key.
    with_first = doc_signatures.withColumn(
        "first", F.explode(F.array_distinct("names"))
    )
    remaining = F.slice(
        "names", F.array_position("names", F.col("first")) + 1, F.size("names")
    )
    signature_pairs = with_first.withColumn(
        "second", F.explode(F.array_distinct(remaining))
    )
    keys = signature_pairs.select(
        F.xxhash64("first", "second").alias("key"), "doc_id", "centrality"
    )
    centre = F.max_by("doc_id", "centrality").alias("centre")
    buckets = keys.groupBy("key").agg(F.count("*").alias("size"), centre)
    buckets = materialize(buckets.filter(F.col("size") > 1))
    members = materialize(lookup(keys.drop("centrality"), buckets, ["key"], "inner"))
    delete_materialized(shared_half_keys, doc_half_keys, doc_signatures, buckets)
    return members


def _with_bucket_signatures(doc_half_keys: DataFrame) -> DataFrame:
    """Replace ``halves`` with sorted signatures, ``names``: hashes of each half key's doc ids.

    Half keys that occur in the same documents produce identical buckets. Two near duplicates with
    fifteen half keys in common would share 105 buckets, but share only one when keyed by signature.
    A signature collision never loses a candidate.
    """
    half_keys = doc_half_keys.select(
        "doc_id", "centrality", F.explode("halves").alias("half")
    )
    signature = F.bit_xor(F.xxhash64("doc_id")).alias("name")
    signatures = materialize(half_keys.groupBy("half").agg(signature))
    by_doc = lookup(half_keys, signatures, ["half"], "inner").groupBy(
        "doc_id", "centrality"
    )
    doc_signatures = materialize(
        by_doc.agg(F.sort_array(F.collect_list("name")).alias("names"))
    )
    delete_materialized(signatures)
    return doc_signatures


def _cross_group_candidates(
    groups: DataFrame, members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs that could still merge two of the groups found so far."""
    groups = groups.toDF("doc_id", "group")

    def with_group(rows: DataFrame) -> DataFrame:
        return lookup(rows, groups, ["doc_id"]).withColumn(
            "group", F.coalesce("group", "doc_id")
        )

    # Each centre has already been compared with all other members of its bucket.
    non_centres = members.filter(
        (F.col("size") > 2) & (F.col("doc_id") != F.col("centre"))
    )
    is_small = F.col("size") <= similarity.small_bucket
    is_mixed = (F.min("group") != F.max("group")).alias("is_mixed")

    member_list = F.sort_array(F.collect_list(F.struct("group", "doc_id"))).alias(
        "roster"
    )
    small_buckets = (
        with_group(non_centres.filter(is_small))
        .groupBy("key")
        .agg(member_list, is_mixed)
    )
    member_lists = small_buckets.filter("is_mixed").select("roster").distinct()
    exploded = member_lists.withColumn("member", F.explode("roster"))
    other_group_members = F.filter(
        "roster", lambda other: other["group"] > F.col("member.group")
    )
    pairs = exploded.select("member.doc_id", F.explode(other_group_members["doc_id"]))

    # A large cluster fills hundreds of similar buckets, so merge those with the same centre.
    large_buckets = materialize(
        with_group(non_centres.filter(~is_small).select("centre", "doc_id").distinct())
    )
    mixed_centres = materialize(
        large_buckets.groupBy("centre")
        .agg(is_mixed)
        .filter("is_mixed")
        .select("centre")
    )
    if mixed_centres.isEmpty():
        return pairs
    large_bucket_docs = with_group(
        _filter_by_doc_ids(
            _distinct_doc_ids(
                lookup(large_buckets, mixed_centres, ["centre"], "left_semi")
            ),
            texts,
        )
    )
    return pairs.union(
        find_prefix_candidates(
            large_bucket_docs, similarity.shingle_words, similarity.percent
        )
    )


def _confirmed(
    candidates: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold.

    Texts are joined only for pairs that pass the sketch prefilter.
    """
    edges = candidates.toDF("a", "b").filter(F.col("a") != F.col("b"))
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = materialize(pairs.distinct())
    prefiltered = _join_pair_values(pairs, sketches, lookup).filter(
        _may_be_similar(similarity.percent)
    )
    pairs = materialize(prefiltered.select("a", "b"))
    if pairs.isEmpty():
        return pairs

    def filter_similar_pairs(rows: pa.RecordBatch) -> dict:
        intersection, union = compute_overlap_sizes(
            rows["of_a"], rows["of_b"], similarity.shingle_words
        )
        is_similar = 100 * intersection >= similarity.percent * union
        return {side: rows[side].filter(is_similar) for side in "ab"}

    candidate_texts = prefilter_by_keys(
        texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    )
    with_texts = _join_pair_values(pairs, candidate_texts, salted_join)
    return flat_map(with_texts, "of_a", filter_similar_pairs, pairs.schema.toDDL())


def _may_be_similar(percent: int) -> Column:
    """Build a predicate that is false only if set sizes or parity bitmaps rule out a match."""
    smaller = F.least("of_a", "of_b")
    larger = F.greatest("of_a", "of_b")
    short_bitmap = smaller["parity"]
    long_bitmap = larger["parity"]
    n_words = F.size(short_bitmap)

    def xor_bitmaps(left: Column, right: Column) -> Column:
        return F.zip_with(
            left, right, lambda x, y: x.bitwiseXOR(F.coalesce(y, F.lit(0)))
        )

    folded = xor_bitmaps(
        F.slice(long_bitmap, 1, n_words), F.slice(long_bitmap, n_words + 1, n_words)
    )
    bit_counts = F.transform(xor_bitmaps(short_bitmap, folded), F.bit_count)
    hamming_distance = F.aggregate(
        bit_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    min_size = smaller["n_shingles"]
    max_size = larger["n_shingles"]
    is_within_bound = (100 + percent) * hamming_distance <= (100 - percent) * (
        min_size + max_size
    )
    return (100 * min_size >= percent * max_size) & is_within_bound


def _join_pair_values(
    pairs: DataFrame, values: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Add ``of_a`` and ``of_b`` to materialized pairs by joining an (id, value) table twice."""
    joined = pairs
    for side in "ab":
        joined = join_fn(
            joined,
            values.toDF(side, f"of_{side}"),
            [side],
            "inner",
            sample_for_skew(pairs),
        )
    return joined


def _distinct_doc_ids(rows: DataFrame) -> DataFrame:
    return materialize(rows.select("doc_id").distinct())


def _filter_by_doc_ids(ids: DataFrame, rows: DataFrame) -> DataFrame:
    return lookup(rows, ids, ["doc_id"], "left_semi")
