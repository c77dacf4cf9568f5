"""Determine which incoming profile versions need to be upserted into a store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.schemas import VERSION_ORDER


def filter_newer_versions(
    incoming: DataFrame, existing: DataFrame, or_equal: bool = False
) -> DataFrame:
    """Keep incoming rows with a new id or a newer version. Ids must be unique on both sides."""
    version = F.struct(*VERSION_ORDER)
    stored_version = F.col("_stored")
    joined = incoming.join(
        existing.select("id", version.alias("_stored")), "id", "left"
    )
    is_newer = version >= stored_version if or_equal else version > stored_version
    return joined.filter(stored_version.isNull() | is_newer).select(*incoming.columns)
