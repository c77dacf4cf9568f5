"""Directories of Parquet tables, where table ``name`` is the file or directory ``name.parquet``.

Jobs read from one such directory and write to another, so one job's output is the next one's input.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources import files, scratch

# Keeps a first run over a large backlog from becoming one enormous micro-batch.
_DEFAULT_BATCH_LIMIT = {"maxBytesPerTrigger": str(256 * 2**30)}

# By default, Spark silently skips new files modified more than a week before the newest file.
_NO_AGE_LIMIT = {"maxFileAge": "36500d"}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of a table under ``base_dir``."""
    return files.child(base_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Lazily read a whole table."""
    return spark.read.parquet(table_path(base_dir, table_name))


def is_table_committed(spark: SparkSession, base_dir: str, table_name: str) -> bool:
    """Return whether a table is fully written, as indicated by its ``_SUCCESS`` marker."""
    return files.is_file(
        spark, files.child(table_path(base_dir, table_name), "_SUCCESS")
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file, or a directory that receives new files, as a stream."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent_dir, file_name = posixpath.split(files.qualify_path(spark, path))
        path = files.child(parent_dir, f"{{{file_name}}}")
    if "maxFilesPerTrigger" not in options:
        options = _DEFAULT_BATCH_LIMIT | options
    return (
        spark.readStream.schema(schema)
        .options(**_NO_AGE_LIMIT | options)
        .parquet(str(path))
    )


def resolve_output_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    """Return the requested output directory, or a new scratch path if none is given."""
    if output_dir is None:
        return scratch.new_scratch_path(spark, "output")
    if files.qualify_path(spark, output_dir) == files.qualify_path(spark, data_dir):
        raise ValueError(
            "the output folder must differ from the folder that the job reads"
        )
    return str(output_dir)


def write_table(
    df: DataFrame, base_dir: str, table_name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and return the written table."""
    return _save(df, table_path(base_dir, table_name), partition_by, "static")


def write_partitions(
    df: DataFrame, base_dir: str, table_name: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the whole table."""
    return _save(df, table_path(base_dir, table_name), partition_by, "dynamic")


def write_json(df: DataFrame, base_dir: str, table_name: str) -> DataFrame:
    """Write ``df`` as JSON Lines to ``<table_name>.json`` and return the written data."""
    path = files.child(base_dir, f"{table_name}.json")
    df.write.mode("overwrite").options(**_JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).options(**_JSON_OPTIONS).json(path)


def _save(
    df: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    # Spark puts partition columns last on read, so restore the original column order.
    return written_df.select(*df.columns) if partition_by else written_df
