"""Pipeline from raw documents to training sequences: two quality filters, deduplication, packing.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in
the cluster's shared directory, so losing an executor recomputes at most part of one stage.

No stage truncates text, and empty input produces empty output. All stages except the last preserve
their input columns exactly, regardless of column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.perplexity_filter import drop_perplexing
from rollbook.llm.quality_rules import drop_low_quality, fit_quality_model
from rollbook.llm.queries import packing_plan, read_documents
from rollbook.sources.scratch import delete_materialized, materialize
from rollbook.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short or repetitive, or whose statistics are anomalous.

    Empty text is dropped, and text exactly at a fixed rule's threshold is kept. Duplicate rows are
    kept or dropped together. Nulls in other columns have no effect.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with much higher perplexity than trusted documents in the same language.

    Null text is treated as empty, a null language forms its own group, and text exactly at the
    threshold is kept. Duplicate rows are kept or dropped together. Rows with a null id are scored too.
    """
    return drop_perplexing(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% five-word shingle overlap.

    The threshold is inclusive. Duplicate rows are reduced to one. Rows with no words or a null id
    are always kept.
    """
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 4096-token sequence.

    Null or empty text counts as one token. All rows are packed, including duplicates and rows with
    a null id. Chunks of equal length are assigned in id order.
    """
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``."""
    docs = source_df = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            delete_materialized(previous_df)
    return docs
