"""Tests for derived profile fields."""

import pyarrow as pa
from pyspark.sql import functions as F

from rollbook.functions import fields
from tests.support.results import evaluate
from tests.support.rows import BASE_TIME, uuid


def test_email_domain_returns_second_segment_without_normalizing(any_mode):
    cases = {
        None: None,
        "x": None,
        "x@": "",
        "a@b@c": "b",
        "a@MAIL.example ": "MAIL.example ",
    }
    assert evaluate(any_mode, fields.email_domain(F.col("value")), cases) == list(
        cases.values()
    )


def test_name_and_address_propagate_nulls_and_keep_empty_strings(spark):
    name = fields.full_name(F.lit("Zoé"), F.col("value"))
    address = fields.full_address(F.lit(12), F.col("value"), F.lit("Sion"))
    actual = evaluate(spark, F.array(name, address), ["Neuf", "", None])
    assert actual == [
        ["Zoé Neuf", "12, Neuf, Sion"],
        ["Zoé ", "12, , Sion"],
        [None, None],
    ]


def test_is_uuid_ignores_case_and_requires_full_match(spark):
    values = [
        uuid(1),
        uuid(1).upper(),
        f" {uuid(1)}",
        f"{uuid(1)}\n",
        uuid(1).replace("-", ""),
        "",
    ]
    assert (
        evaluate(spark, fields.is_uuid(F.col("value")), values)
        == [True] * 2 + [False] * 4
    )


def test_age_band_rounds_down(any_mode):
    cases = {-1: -10, 0: 0, 19: 10, 999: 990, None: None}
    actual = evaluate(any_mode, fields.age_band(F.col("value")), cases, pa.int32())
    assert actual == list(cases.values())


def test_object_id_timestamp_round_trips(spark):
    key = fields.object_id(F.lit(BASE_TIME), F.col("value"))
    key_and_time = F.struct(
        key.alias("key"), fields.object_id_timestamp(key).alias("time")
    )
    assert evaluate(spark, key_and_time, [1, -1], pa.int64()) == [
        {"key": "659dde000000000000000001", "time": BASE_TIME},
        {"key": "659dde00ffffffffffffffff", "time": BASE_TIME},
    ]
