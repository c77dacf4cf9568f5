"""Replace sensitive columns with salted hashes, distributing the work across all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.hashing import salted_hash
from rollbook.operators.aggregates import get_latest_records
from rollbook.operators.partitions import repartition_evenly
from rollbook.schemas import VERSION_ORDER
from rollbook.settings import Hashing


def hash_sensitive_columns(df: DataFrame, hash_settings: Hashing) -> DataFrame:
    """Hash the sensitive columns without repartitioning.

    Hashing dominates the runtime, so filter the rows and call ``repartition_evenly`` first. Each
    evaluation generates new salts, so write the result before reusing it.
    """
    return df.withColumns(
        {
            name: salted_hash(F.col(name), hash_settings)
            for name in hash_settings.columns
        }
    )


def hash_latest_profiles(profiles: DataFrame, hash_settings: Hashing) -> DataFrame:
    """Hash the latest version of each profile, deduplicating first to avoid hashing older ones."""
    return hash_sensitive_columns(
        repartition_evenly(get_latest_records(profiles, ["id"], VERSION_ORDER), "id"),
        hash_settings,
    )
