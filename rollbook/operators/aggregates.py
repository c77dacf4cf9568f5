"""Count, mean and latest-record aggregations. All use partial aggregation before the shuffle.

``weight`` names a column holding the number of documents each row represents. It lets the same
operators run on both pre-aggregated totals and raw documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each age summary label other than "All" to its gender value.
GENDER_LABELS = {"Male": "male", "Female": "female"}


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any ``agg_exprs`` over that key's rows."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_newest")
    grouped = df.groupBy(*keys).agg(latest, *agg_exprs)
    return grouped.select(*keys, "_newest.*", *grouped.columns[len(keys) + 1 :])


def truncated_mean(value: Column, weight: str | None = None) -> Column:
    """Return the mean of the non-null values truncated to an integer, or null if there are none."""
    if weight is None:
        return F.avg(value).cast("int")
    weighted_sum = F.sum(value * F.col(weight).cast("double"))
    return F.try_divide(
        weighted_sum, F.sum(F.when(value.isNotNull(), F.col(weight)))
    ).cast("int")


def count_by(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the ``count`` of each observed key combination, excluding rows with a null key."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df.groupBy(*keys).agg(F.sum(_weight_column(weight)).alias("count"))


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the ``count`` of each non-null value in a column."""
    return count_by(df, [column], weight)


def with_share(counts: DataFrame) -> DataFrame:
    """Add each row's ``share`` of the total ``count``."""
    return counts.withColumn(
        "share", F.col("count") / counts.agg(F.sum("count")).scalar()
    )


def value_shares(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return each non-null value's ``count`` and its ``share`` of the column's non-null total."""
    return with_share(value_counts(df, column, weight))


def mean_age(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return a single row with the overall ``average_age``."""
    return df.agg(truncated_mean(F.col("age"), weight).alias("average_age"))


def mean_age_by(
    df: DataFrame, column: str, values: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the ``average_age`` for each of the given values that occurs in a column."""
    grouped = df.filter(F.col(column).isin(*values)).groupBy(column)
    return grouped.agg(truncated_mean(F.col("age"), weight).alias("average_age"))


def age_summary(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute ``count`` and ``average_age`` in one pass; always return rows All, Male and Female."""
    conditions = {"All": F.lit(True)}
    conditions |= {
        label: F.col("gender") == gender for label, gender in GENDER_LABELS.items()
    }
    summary_structs = [
        F.struct(
            F.lit(label).alias("gender"),
            F.coalesce(
                F.sum(F.when(condition, _weight_column(weight))), F.lit(0)
            ).alias("count"),
            truncated_mean(F.when(condition, F.col("age")), weight).alias(
                "average_age"
            ),
        )
        for label, condition in conditions.items()
    ]
    return df.agg(F.array(*summary_structs).alias("lines")).select(F.inline("lines"))


def _weight_column(weight: str | None) -> Column:
    return F.lit(1) if weight is None else F.col(weight)
