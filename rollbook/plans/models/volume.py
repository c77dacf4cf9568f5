"""Forecast hourly message volume, to size the cluster for the expensive hashing step."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import SECONDS_PER_HOUR, period_number, utc_date
from rollbook.operators.profiles import filter_by_date_range
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import read_table

_EPOCH = date(1970, 1, 1)
_DAILY_HARMONICS = 3


def forecast_volume(
    messages: DataFrame,
    start: date,
    cutoff: date,
    end: date,
    flood_quantile: float = 0.99,
    greatest_growth: float = 3.0,
) -> DataFrame:
    """Return the ``actual`` and ``forecast`` count for each UTC hour from ``cutoff`` up to ``end``.

    Fits a Poisson regression with daily seasonality, a weekend indicator and a trend to the hours
    from ``start`` up to the cutoff. Later data does not affect the fit.

    Args:
        flood_quantile: Training counts are capped at this quantile, because rare spikes do not
            predict future volume. For sparse feeds, the cap is at least the smallest nonzero
            hourly count. Use 1 to disable capping.
        greatest_growth: Forecasts are limited to this multiple of the cap, regardless of the trend.
    """
    start_hour, cutoff_hour, end_hour = map(_to_epoch_hour, (start, cutoff, end))
    in_range = filter_by_date_range(messages, start, end - timedelta(1))
    counts = in_range.groupBy(
        period_number("msg_time", SECONDS_PER_HOUR).alias("hour")
    ).count()
    calendar = messages.sparkSession.range(start_hour, end_hour, numPartitions=1).toDF(
        "hour"
    )
    hours = materialize(
        calendar.join(counts, "hour", "left").fillna(0).toDF("hour", "actual")
    )
    hours = hours.withColumn(
        "hour_start", F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR)
    )
    hours = hours.withColumn("features", _calendar_features(start_hour, cutoff_hour))
    is_training = F.col("hour") < cutoff_hour
    training = hours.filter(is_training)
    horizon = hours.filter(~is_training)

    min_nonzero = F.min(F.nullif("actual", F.lit(0)))
    cap = training.agg(
        F.greatest(F.percentile("actual", flood_quantile), min_nonzero)
    ).first()[0]
    if not cap:
        return horizon.select("hour_start", "actual", F.lit(0.0).alias("forecast"))
    regression = GeneralizedLinearRegression(family="poisson", regParam=1e-3, tol=1e-3)
    model = regression.fit(training.withColumn("label", F.least("actual", F.lit(cap))))
    forecast = F.least("prediction", F.lit(cap * greatest_growth)).alias("forecast")
    return model.transform(horizon).select("hour_start", "actual", forecast)


def forecast_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = SAMPLE_SETTINGS,
    training_days: int = 23,
    forecast_days: int = 7,
    flood_quantile: float = 0.99,
    greatest_growth: float = 3.0,
) -> DataFrame:
    """Forecast hourly volume for the days up to the as-of date, training on the preceding days.

    Reads the timestamps of ``profile_messages``. Returns one row per hour, with the ``forecast``
    and ``actual`` counts. Use a future as-of date to forecast ahead. Training counts are capped at
    the ``flood_quantile``, and no forecast exceeds ``greatest_growth`` times that cap.
    """
    end = settings.as_of or datetime.now(timezone.utc).date()
    cutoff = end - timedelta(forecast_days)
    messages = read_table(spark, data_dir, "profile_messages")
    start = cutoff - timedelta(training_days)
    return forecast_volume(
        messages, start, cutoff, end, flood_quantile, greatest_growth
    )


def _to_epoch_hour(day: date) -> int:
    return (day - _EPOCH).days * 24


def _calendar_features(start_hour: int, cutoff_hour: int) -> Column:
    angle = F.pmod("hour", F.lit(24)) * (2 * math.pi / 24)
    harmonics = [
        fn(angle * k) for k in range(1, _DAILY_HARMONICS + 1) for fn in (F.sin, F.cos)
    ]
    is_weekend = (F.weekday(utc_date("hour_start")) >= 5).cast("double")
    trend = (F.col("hour") - start_hour) / (cutoff_hour - start_hour)
    return array_to_vector(F.array(*harmonics, is_weekend, trend))
