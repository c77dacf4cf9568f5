"""Null-safe equi-joins that handle key skew on the left side.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle and
no downstream operator relies on that partitioning, so these joins do not depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.partitions import estimate_size_bytes, target_parallelism
from rollbook.sources.scratch import materialize

# Session config key for the maximum measured size of a broadcast table.
BROADCAST_LIMIT_SETTING = "spark.rollbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_BYTES_PER_FIELD = 16

# Skip measuring a table if Spark's size estimate exceeds this multiple of the limit.
_ESTIMATE_TOLERANCE = 32

_SAMPLE_FRACTION = 0.01
_SAMPLED_ROWS_PER_SALT = 100


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough and salting hot keys otherwise.

    Args:
        rows: The left side, which may be skewed. Only this side can retain unmatched rows.
        table: The right side. It is read twice, so it should be stored or materialized.
        keys: The join keys, which must have the same names on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        sample: A sample for hot key detection, for when sampling ``rows`` would be expensive.
    """
    if fits_broadcast(table):
        return _join(rows, F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, sample)


def with_group_total(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one task."""
    return lookup(rows, materialize(rows.groupBy(*keys).agg(*agg_exprs)), keys)


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a table to the given keys if they can be broadcast; otherwise return it unchanged.

    This avoids shuffling a large table for a few requests or a small micro-batch. The keys are
    always measured because Spark has no size estimate for a batch read from a broker.
    """
    if _measure_size_bytes(keys_df) > _get_broadcast_limit(table.sparkSession):
        return table
    return _join(table, F.broadcast(keys_df), keys_df.columns, "left_semi")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's measured size is within the broadcast limit.

    Spark's estimate is based on compressed file sizes and may be far too low, so it is only used to
    rule out a broadcast.
    """
    limit = _get_broadcast_limit(table.sparkSession)
    return (
        estimate_size_bytes(table) <= limit * _ESTIMATE_TOLERANCE
        and _measure_size_bytes(table) <= limit
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects partitioning but never the result."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys, using more salt values for more frequent keys.

    Only ``table`` rows with hot keys are replicated per salt value; all others are shuffled once.
    """
    hot_keys = find_hot_keys(
        sample_for_skew(rows) if sample is None else sample, keys
    ).toArrow()
    if not hot_keys.num_rows:
        return _join(rows, table.hint("merge"), keys, how)
    salt_counts = rows.sparkSession.createDataFrame(hot_keys)
    # Hashing the source partition id distributes even exact duplicates and is stable on task retry.
    salted_rows = with_salt(
        rows, keys, salt_counts, F.hash(F.spark_partition_id(), "*")
    )
    replicated_table = with_salt(table, keys, salt_counts, None)
    return _join(
        salted_rows, replicated_table.hint("merge"), [*keys, "_lane"], how
    ).drop("_lane")


def find_hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the most frequent keys and the number of salt values for each.

    The number of keys is capped at the task count, since no key ranked below that can hold more
    than one task's share of the rows.
    """
    num_tasks = target_parallelism(sample.sparkSession)
    key_counts = sample.groupBy(F.xxhash64(*keys).alias("_key")).count()
    hot_keys = key_counts.filter(F.col("count") > _SAMPLED_ROWS_PER_SALT)
    num_salts = F.least(
        F.ceil(F.col("count") / _SAMPLED_ROWS_PER_SALT), F.lit(num_tasks)
    ).cast("int")
    return (
        hot_keys.orderBy(F.desc("count"))
        .limit(num_tasks)
        .select("_key", num_salts.alias("_lanes"))
    )


def with_salt(
    rows: DataFrame, keys: Sequence[str], hot_keys: DataFrame, row_hash: Column | None
) -> DataFrame:
    """Add the salt column ``_lane`` from ``row_hash``, or replicate rows per salt if it is None."""
    num_salts = F.coalesce("_lanes", F.lit(1))
    salt = (
        F.explode(F.sequence(F.lit(0), num_salts - 1))
        if row_hash is None
        else F.pmod(row_hash, num_salts)
    )
    joined = rows.withColumn("_key", F.xxhash64(*keys)).join(
        F.broadcast(hot_keys), "_key", "left"
    )
    return joined.withColumn("_lane", salt).drop("_key", "_lanes")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _measure_size_bytes(table: DataFrame) -> int:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in table.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(table.columns)
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be broadcast or salted on its right side"
        )
    right_keys = {key: f"_table_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
