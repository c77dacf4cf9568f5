"""Re-identification risk and k-anonymization of the de-identified documents."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.fields import age_band, registration_year
from rollbook.operators.joins import lookup, sample_for_skew
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

log = logging.getLogger(__name__)

# Columns shared by a document and its owner's profile. Age is excluded because it goes stale.
LINKING_COLUMNS = ("gender", "nationality", "email_domaine", "inscription")

_QUASI_IDENTIFIERS = [
    "gender",
    "age_band",
    "nationality",
    "joined_year",
    "email_domaine",
]

# Each level suppresses one more quasi-identifier, in this order.
_SUPPRESSION_ORDER = ["email_domaine", "joined_year", "nationality", "age_band"]


def compute_linkage_risk(documents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count each document's candidate profiles, by exact registration time and by year only."""
    exact_keys = LINKING_COLUMNS
    year_keys = [*LINKING_COLUMNS[:-1], "joined_year"]
    year = registration_year("inscription")
    exact_counts = materialize(
        profiles.groupBy(*exact_keys).agg(F.count("*").alias("candidates"))
    )
    by_year = exact_counts.withColumn("joined_year", year).groupBy(*year_keys)
    year_counts = materialize(
        by_year.agg(F.sum("candidates").alias("candidates_by_year"))
    )

    document_keys = documents.select(
        "object_id", *exact_keys, year.alias("joined_year")
    )
    joined = lookup(document_keys, year_counts, year_keys)
    joined = lookup(
        joined, exact_counts, exact_keys, sample=sample_for_skew(document_keys)
    )
    risk = joined.select("object_id", "candidates", "candidates_by_year").fillna(0)
    return risk.withColumn("identifiable", F.col("candidates") == 1)


def anonymize(documents: DataFrame, k: int = 5) -> tuple[DataFrame, int]:
    """Return equivalence classes of at least ``k`` people, and the number of withheld documents.

    People are identified by registration time. Undersized groups are regrouped with one more
    quasi-identifier suppressed, so each level processes only what the previous could not release.
    """
    remaining = documents.withColumns(
        {
            "age_band": age_band(F.col("age")),
            "joined_year": registration_year("inscription"),
            "documents": F.lit(1),
        }
    )
    is_k_anonymous = F.col("people") >= k
    releases = []
    for level in range(len(_SUPPRESSION_ORDER) + 1):
        group_keys = [
            name
            for name in _QUASI_IDENTIFIERS
            if name not in _SUPPRESSION_ORDER[:level]
        ]
        groups = materialize(_build_equivalence_classes(remaining, group_keys, k))
        releases.append(groups.filter(is_k_anonymous).withColumn("level", F.lit(level)))
        remaining = _explode_members(groups.filter(~is_k_anonymous), group_keys)
    release = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), releases
    )
    withheld = remaining.agg(F.sum("documents")).first()[0] or 0
    return release.select("level", *_QUASI_IDENTIFIERS, "documents", "people"), withheld


def document_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored profiles that each analytics document could be linked to.

    Reads ``analytics_docs`` and ``stored_profiles``, and joins them on ``LINKING_COLUMNS``. A
    document with a single candidate is ``identifiable``. The result contains no profile ids.
    """
    documents = read_table(spark, data_dir, "analytics_docs")
    return compute_linkage_risk(
        documents, read_table(spark, data_dir, "stored_profiles")
    )


def k_anonymous_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Write the collection as groups of at least k people, progressively generalizing rare records.

    Reads ``analytics_docs``, writes and returns ``anonymous_release``, and logs how many documents
    fit in no group. A group's ``level`` is the number of suppressed quasi-identifiers, in the order
    domain, year, nationality and age band.
    """
    release, withheld = anonymize(read_table(spark, data_dir, "analytics_docs"), k)
    log.log(
        logging.WARNING if withheld else logging.INFO, "withheld %d documents", withheld
    )
    return write_table(
        release, resolve_output_folder(spark, data_dir, output_dir), "anonymous_release"
    )


def _build_equivalence_classes(df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Count ``documents`` and ``people`` per group, and collect up to ``k`` people as ``members``.

    The list is complete for undersized groups, so they can be exploded and regrouped without a
    join back to the documents.
    """
    people = df.groupBy(*keys, "inscription").agg(F.sum("documents").alias("documents"))
    counts = people.select(
        *keys, "documents", F.col("inscription").isNotNull().alias("is_person")
    )
    # Spark also applies a row_number limit before the shuffle, so large groups shuffle few rows.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("inscription"))
    first_k = people.withColumn("place", row_number).filter(F.col("place") <= k)
    first_k = first_k.select(
        *keys, F.struct("inscription", "documents").alias("member")
    )
    return (
        counts.unionByName(first_k, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("documents").alias("documents"),
            F.count_if("is_person").alias("people"),
            F.collect_list("member").alias("members"),
        )
    )


def _explode_members(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return groups.select(*keys, F.inline("members"))
