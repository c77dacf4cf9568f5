"""Tests for date and age functions."""

from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.functions import dates
from tests.support.by_hand import TODAY
from tests.support.results import evaluate
from tests.support.rows import BASE_TIME


def test_parse_date_requires_valid_iso_date_prefix(any_mode):
    cases = {
        "1984-03-15": date(1984, 3, 15),
        "1984-03-15T23:59:00-11:00": date(1984, 3, 15),
        "2000-02-29 or so": date(2000, 2, 29),
        **dict.fromkeys([None, "", "2001", "2001-2-3", "2001-02-30", "0000-01-01"]),
        **dict.fromkeys([" 1984-03-15", "15/03/1984", "unknown"]),
    }
    assert evaluate(any_mode, dates.parse_date("value"), cases) == list(cases.values())


@pytest.mark.parametrize(
    ("mode", "ages"),
    [("rounded", [17, 18, 18, 18, -6, None]), ("calendar", [17, 17, 17, 18, -6, None])],
)
def test_age_near_adult_threshold(spark, mode, ages):
    birth_dates = [
        "2006-08-06",
        "2006-08-05",
        "2006-02-01",
        "2006-01-31",
        "2030-01-01",
        None,
    ]
    assert (
        evaluate(
            spark, dates.age_years(dates.parse_date("value"), TODAY, mode), birth_dates
        )
        == ages
    )


@pytest.mark.parametrize(
    ("as_of", "age"), [(date(2022, 2, 28), 17), (date(2022, 3, 1), 18)]
)
def test_leap_day_birthday_is_march_first_in_non_leap_years(spark, as_of, age):
    age_col = dates.age_years(dates.parse_date("value"), as_of, "calendar")
    assert evaluate(spark, age_col, ["2004-02-29"]) == [age]


def test_age_uses_current_date_by_default(spark):
    birth_date = F.date_sub(F.current_date(), 30 * dates.DAYS_PER_YEAR)
    assert evaluate(spark, dates.age_years(birth_date), [None]) == [30]


def test_date_and_hour_truncate_in_utc_including_pre_epoch(spark):
    hours = [BASE_TIME, datetime(1969, 12, 31, 23, tzinfo=timezone.utc)]
    timestamps = [
        hour.replace(minute=59, second=59, microsecond=999_999) for hour in hours
    ]
    day_and_hour = F.struct(
        dates.utc_date("value").alias("day"), dates.utc_hour("value").alias("hour")
    )
    actual = evaluate(spark, day_and_hour, timestamps, pa.timestamp("us", "UTC"))
    assert actual == [{"day": hour.date(), "hour": hour} for hour in hours]
