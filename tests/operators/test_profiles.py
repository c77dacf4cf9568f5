"""Tests for parsing, validating and hashing profile messages. All personal data is synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook.operators import profiles
from rollbook.operators.partitions import target_parallelism
from rollbook.operators.protect import hash_latest_profiles
from rollbook.schemas import PROFILE_COLUMNS
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.topics import open_archived_topic
from tests.support.results import get_physical_plan, collect_tuples
from tests.support.rows import envelope, profile, create_messages_df, uuid


def test_profile_is_flattened_to_table_schema(spark):
    messages_df = create_messages_df(spark, envelope(profile(dob__age=99)))
    assert collect_tuples(
        profiles.accepted_profiles(messages_df, SAMPLE_SETTINGS), *PROFILE_COLUMNS
    ) == [
        (
            *(uuid(1), "female", "Zoé Marlow", "zoe1", "mail.example", "555-0001"),
            "12, Quai Neuf, Sion, Valais, Switzerland, 1950",
            *("CH", "1984-03-15T12:00:00.000Z", 40, "2019-06-01T08:30:00.000Z"),
        )
    ]


@pytest.mark.parametrize(
    ("choice", "accepted"),
    [
        ({}, [uuid(1).upper(), uuid(3), "plain"]),
        ({"all_results": True}, [uuid(1).upper(), uuid(2), uuid(3), "plain"]),
        ({"uuid_only": True}, [uuid(1), uuid(3)]),
        ({"age_mode": "calendar"}, [uuid(1).upper(), "plain"]),
        ({"min_age": 41}, []),
        ({"as_of": date(2000, 1, 1)}, []),
    ],
)
def test_settings_control_which_profiles_are_accepted(spark, choice, accepted):
    messages_df = create_messages_df(
        spark,
        envelope(profile(login__uuid=uuid(1).upper()), profile(2)),
        envelope(profile(3, dob__date="2006-08-05")),
        envelope(profile(login__uuid="plain")),
    )
    accepted_df = profiles.accepted_profiles(
        messages_df, replace(SAMPLE_SETTINGS, **choice), []
    )
    assert [id_ for (id_,) in collect_tuples(accepted_df, "id")] == accepted


def test_rejection_reason_is_the_first_failed_rule(spark):
    messages_df = create_messages_df(
        spark,
        b"",
        envelope(profile())[:-1],
        envelope(None, profile()),
        envelope(profile(login=None, dob=None)),
        envelope(profile(dob__date="2001-02-30")),
        envelope(profile(dob__date="2006-08-06")),
        envelope(profile(login__uuid="")),
    )
    reasons = collect_tuples(
        profiles.with_rejection_reason(messages_df, SAMPLE_SETTINGS),
        "msg_offset",
        "reason",
    )
    assert reasons == list(enumerate([*profiles.REJECTION_REASONS, None]))


def test_messages_are_parsed_once_without_a_shuffle_or_python_udf(spark, sample_dir):
    messages_df = open_archived_topic(sample_dir).read(spark)
    plan = get_physical_plan(
        profiles.accepted_profiles(messages_df, SAMPLE_SETTINGS, ["nationality"])
    )
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert not any(keyword in plan for keyword in ("Exchange", "Python", "phone"))


def test_date_range_filter_is_pushed_down(spark, sample_dir):
    messages_df = open_archived_topic(sample_dir).read(spark)
    plan = get_physical_plan(
        profiles.filter_by_date_range(messages_df, date(2024, 1, 2), date(2024, 1, 3))
    )
    assert "GreaterThanOrEqual(msg_time" in plan and "LessThan(msg_time" in plan


def test_hashing_uses_full_parallelism_for_small_inputs(spark, sample_dir):
    accepted_df = profiles.accepted_profiles(
        open_archived_topic(sample_dir).read(spark), SAMPLE_SETTINGS
    )
    hashed_df = hash_latest_profiles(accepted_df, SAMPLE_SETTINGS.hashing)
    partition_ids = hashed_df.withColumn("task", F.spark_partition_id()).toArrow()[
        "task"
    ]
    assert len(partition_ids.unique()) == target_parallelism(spark)
