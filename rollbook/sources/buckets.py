"""Bucketed storage for a static key set, so that joins with each batch do not shuffle it."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame

from rollbook.operators.partitions import target_parallelism
from rollbook.sources import files
from rollbook.sources.databases import ensure_table


def ensure_bucketed_table(keys_df: DataFrame, base_dir: str) -> DataFrame:
    """Return a bucketed, sorted single-column table, writing it only if not yet in ``base_dir``.

    Spark reads bucketing metadata only from its catalog, so the table is also registered there.
    """
    spark, (key_col,) = keys_df.sparkSession, keys_df.columns
    digest = hashlib.sha256(files.qualify_path(spark, base_dir).encode()).hexdigest()
    table_name = f"rollbook_keys_{digest[:16]}"
    if success_markers := files.glob_paths(
        spark, files.child(base_dir, "buckets-*", "_SUCCESS")
    ):
        path = posixpath.dirname(success_markers[0])
        num_buckets = int(path.rpartition("-")[2])
        ensure_table(
            spark,
            [table_name],
            keys_df.schema,
            location=path,
            buckets=(key_col, num_buckets),
        )
    else:
        num_buckets = target_parallelism(spark)
        writer = (
            keys_df.repartition(num_buckets, key_col)
            .write.bucketBy(num_buckets, key_col)
            .sortBy(key_col)
        )
        path = files.qualify_path(
            spark, files.child(base_dir, f"buckets-{num_buckets}")
        )
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
    return spark.table(table_name)
