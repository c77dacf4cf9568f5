"""Typo-tolerant fuzzy matching of person names and email domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import parse_date
from rollbook.functions.fields import normalize_text
from rollbook.operators.edit_distance import find_similar_pairs
from rollbook.operators.graphs import follow_to_roots
from rollbook.operators.joins import lookup, salted_join, with_group_total
from rollbook.plans.reports.audience import count_normalized_domains
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_BLOCKING_KEYS = ["birth_date", "nationality"]


def find_similar_names(profiles: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find profile pairs with the same birth date and nationality and names within ``max_edits``.

    Compares distinct names first, then expands only the matching names to profile ids.
    """
    name_key = [*_BLOCKING_KEYS, "text"]
    birth_date = parse_date("birthday").alias("birth_date")
    people = profiles.select(
        "id", birth_date, "nationality", normalize_text("fullname").alias("text")
    )
    people = people.dropna().filter(F.col("text") != "")
    name_counts = materialize(people.groupBy(*name_key).count())

    exact_matches = name_counts.filter(F.col("count") > 1).select(
        *name_key, "text", F.lit(0)
    )
    matches = find_similar_pairs(name_counts, max_edits, _BLOCKING_KEYS).union(
        exact_matches
    )
    sides = F.posexplode(F.array("text_a", "text_b")).alias("side", "text")
    matched_profiles = lookup(
        people, materialize(matches).select("*", sides), name_key, "inner"
    )
    matched_profiles = materialize(matched_profiles.drop("text"))

    left, right = (
        matched_profiles.filter(F.col("side") == side).drop("side") for side in (0, 1)
    )
    right = right.withColumnRenamed("id", "other_id")
    # This join is many-to-many, so even moderately frequent keys must be treated as skewed.
    pairs = salted_join(left, right, matches.columns, sample=left)
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("id") < F.col("other_id"))
    ).select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        "birth_date",
        "distance",
    )


def resolve_domain_typos(documents: DataFrame) -> DataFrame:
    """Map each domain to its root domain by following chains of single-edit typos.

    A domain's parent is the most frequent domain at edit distance 1, provided it is strictly more
    frequent than the domain itself.
    """
    domains = materialize(count_normalized_domains(documents).toDF("text", "documents"))
    pairs = find_similar_pairs(domains, max_edits=1)
    for side in ("a", "b"):
        # Rank by descending frequency, breaking ties by code point order.
        rank = F.struct((-F.col("documents")).alias("rarity"), "text").alias(side)
        ranks = domains.select(F.col("text").alias(f"text_{side}"), rank)
        pairs = pairs.join(ranks, f"text_{side}")
    parents = (
        pairs.filter(F.col("a.rarity") != F.col("b.rarity"))
        .groupBy(F.greatest("a", "b")["text"])
        .agg(F.min(F.least("a", "b"))["text"])
    )
    paths = follow_to_roots(parents).withColumnRenamed("node", "text")
    resolved_domains = domains.join(paths, "text", "left").select(
        F.col("text").alias("email_domaine"),
        "documents",
        F.coalesce("root", "text").alias("root_domain"),
        F.coalesce("hops", F.lit(0)).alias("hops"),
    )
    return with_group_total(
        resolved_domains, ["root_domain"], F.sum("documents").alias("root_documents")
    )


def similar_name_pairs(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate profiles by birth date, nationality and name similarity.

    Reads ``stored_profiles``. Returns one row per pair, with the smaller id as ``id_a`` and the
    edit ``distance`` between the lowercased names.
    """
    return find_similar_names(read_table(spark, data_dir, "stored_profiles"), max_edits)


def domain_typo_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve misspelled email domains in the collection to their canonical domain.

    Reads ``analytics_docs``. Returns one row per lowercased domain, with its ``root_domain``, the
    number of ``hops`` to that root, its document count and the total for all domains with that root.
    """
    return resolve_domain_typos(read_table(spark, data_dir, "analytics_docs"))
