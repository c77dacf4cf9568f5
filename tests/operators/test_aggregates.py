"""Tests for count, mean and latest-record aggregations."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.operators import aggregates
from tests.support.results import collect_tuples
from tests.support.rows import create_df


@pytest.fixture(params=[None, "count"], ids=["documents", "totals"])
def weight(request):
    return request.param


@pytest.fixture
def rows(spark, weight):
    people = [
        ("male", 20),
        ("male", 21),
        ("male", 21),
        ("male", None),
        ("Male", 50),
        (None, 99),
    ]
    docs_df = create_df(
        spark,
        "analytics_docs",
        [{"gender": gender, "age": age} for gender, age in people],
    )
    return docs_df.groupBy("gender", "age").count() if weight else docs_df


def test_value_shares_exclude_nulls(rows, weight):
    shares_df = aggregates.value_shares(rows, "gender", weight)
    assert collect_tuples(shares_df) == [("Male", 1, 0.2), ("male", 4, 0.8)]


def test_means_are_truncated(rows, weight):
    assert collect_tuples(aggregates.mean_age(rows, weight)) == [(42,)]
    by_gender_df = aggregates.mean_age_by(rows, "gender", ["male", "female"], weight)
    assert collect_tuples(by_gender_df) == [("male", 20)]


def test_summary_has_a_row_for_an_empty_segment(rows, weight):
    summary_df = aggregates.age_summary(rows, weight)
    assert collect_tuples(summary_df) == [
        ("All", 6, 42),
        ("Female", 0, None),
        ("Male", 4, 20),
    ]


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    versions = {
        "key": [1, 1, 1, None],
        "time": [2, 3, None, 1],
        "value": ["b", None, "a", "c"],
    }
    df = spark.createDataFrame(pa.table(versions))
    latest_df = aggregates.get_latest_records(
        df, ["key"], ["time"], F.count("*").alias("versions")
    )
    assert collect_tuples(latest_df) == [(None, 1, "c", 1), (1, 3, None, 3)]
