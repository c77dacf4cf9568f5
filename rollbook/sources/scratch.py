"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return files.child(get_scratch_root(spark), f"rollbook-{label}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it survives executor loss.

    This truncates the lineage and, unlike a checkpoint, gives the optimizer accurate size
    statistics. The files may contain personal data, so they are deleted on application exit.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.mode("errorifexists").parquet(path)
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``materialize``. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = files.get_filesystem_and_path(
            df.sparkSession, _MATERIALIZED_PATHS.pop(df)
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
