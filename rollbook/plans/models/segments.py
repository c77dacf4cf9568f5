"""Audience segmentation by age and tenure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import days_since, parse_date
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_FEATURE_COLUMNS = ("age", "tenure_days")
_VALID_AGE_RANGE = (18, 110)


def assign_segments(
    documents: DataFrame, as_of: date | None, segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each valid document a k-means ``segment``, numbered from 0 by ascending mean age.

    The model is fitted on distinct points weighted by document count. Age and tenure have bounded
    cardinality, so the cost per iteration does not depend on the size of the collection.
    """
    tenure = days_since(parse_date("inscription"), as_of).alias("tenure_days")
    members = documents.filter(F.col("age").between(*_VALID_AGE_RANGE))
    members = members.select("object_id", "age", tenure).dropna()
    points = materialize(members.groupBy(*_FEATURE_COLUMNS).count())
    moments = points.agg(
        F.count("*").alias("points"), *map(_weighted_moments, _FEATURE_COLUMNS)
    ).first()
    if moments.points < 2:
        return members.withColumn("segment", F.lit(0))

    # A constant feature has zero standard deviation, so divide by 1 instead, which scales it to 0.
    scaled = [
        (F.col(name) - moments[name].mean) / (moments[name].deviation or 1)
        for name in _FEATURE_COLUMNS
    ]
    features = array_to_vector(F.array(*scaled))
    model = _fit_best_model(points.withColumn("features", features), segments, num_runs)
    # Recompute mean ages: fitted centroids are approximate, and two may be very close in age.
    ages = (
        model.summary.predictions.groupBy("prediction")
        .agg(_weighted_moments("age"))
        .collect()
    )
    by_age = [
        cluster.prediction
        for cluster in sorted(ages, key=lambda cluster: cluster.age.mean)
    ]
    segment_id = (F.array_position(F.lit(by_age), F.col("prediction")) - 1).cast("int")
    predictions = model.transform(members.withColumn("features", features))
    return predictions.select(*members.columns, segment_id.alias("segment"))


def demographic_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SAMPLE_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Cluster documents into audience segments by age and tenure.

    Reads the ``analytics_docs`` with a plausible adult age and a registration date. Both features
    are standardized to have equal weight. ``segment`` 0 has the lowest mean age.
    """
    return assign_segments(
        read_table(spark, data_dir, "analytics_docs"), settings.as_of, segments
    )


def _weighted_moments(axis: str) -> Column:
    """Aggregate a feature's ``mean`` and standard ``deviation``, weighted by document count."""
    value = F.col(axis).cast("double")
    count = F.col("count")
    mean, mean_square = (
        F.sum(power * count) / F.sum(count) for power in (value, value * value)
    )
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0)))
    return F.struct(mean.alias("mean"), stddev.alias("deviation")).alias(axis)


def _fit_best_model(points: DataFrame, segments: int, num_runs: int) -> KMeansModel:
    """Return the lowest-cost model. Each fit is a chain of small jobs, so fits run concurrently."""

    def fit(seed: int) -> KMeansModel:
        # One initialization step per segment finds enough centroids even with very few points.
        kmeans = KMeans(
            k=segments, weightCol="count", initSteps=segments, maxIter=50, tol=0.01
        )
        return kmeans.setSeed(seed).fit(points)

    with ThreadPoolExecutor(num_runs) as pool:
        futures = [
            pool.submit(inheritable_thread_target(points.sparkSession)(fit), seed)
            for seed in range(num_runs)
        ]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )
