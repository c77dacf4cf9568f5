"""Tests that jobs rewriting the archive avoid unnecessary payload shuffles."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.operators.joins import BROADCAST_LIMIT_SETTING
from rollbook.operators.partitions import target_parallelism
from rollbook.plans.ingest.backfill import build_clean_records
from rollbook.plans.ingest.envelopes import decode_messages
from rollbook.plans.privacy.erasure import apply_erasure_requests
from rollbook.plans.privacy.minimisation import redact
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.tables import read_table
from tests.support.results import get_physical_plan, count_shuffled_rows
from tests.support.rows import (
    make_timestamp,
    envelope,
    create_df,
    make_message,
    profile,
    create_messages_df,
    uuid,
)
from tests.support.runs import LARGE_DATA_SPARK_CONF, session_with


@pytest.mark.parametrize("rewrite", [decode_messages, redact])
def test_only_redelivered_payloads_are_shuffled(spark, sample_dir, rewrite):
    messages_df = read_table(spark, sample_dir, "profile_messages")
    assert (
        0
        < count_shuffled_rows(rewrite(messages_df), "msg_value")
        < 0.03 * messages_df.count()
    )


def test_erasing_high_volume_profile_does_not_shuffle_payloads(spark):
    session = session_with(
        spark, LARGE_DATA_SPARK_CONF | {BROADCAST_LIMIT_SETTING: "2000"}
    )
    shared_payload = envelope(profile(2), profile(1))
    other_payloads = [envelope(profile(2)), None]
    messages_df = create_messages_df(
        session, *[envelope(profile(1))] * 200, shared_payload, *other_payloads
    )
    request = {
        "request_id": 1,
        "profile_id": uuid(1),
        "kind": "erase",
        "requested_at": make_timestamp(),
    }
    requests_df = create_df(session, "privacy_requests", [request])
    remaining_df = apply_erasure_requests(
        requests_df, create_df(session, "stored_profiles", []), messages_df
    ).messages
    assert count_shuffled_rows(
        remaining_df, "msg_value"
    ) == 0 and remaining_df.count() == len(other_payloads)


def test_backfill_shuffles_records_once(spark, sample_dir):
    records_df = build_clean_records(
        read_table(spark, sample_dir, "profile_messages"), SAMPLE_SETTINGS
    )
    assert get_physical_plan(records_df).count(") Exchange") == 1


def test_backfill_splits_skewed_day_without_fragmenting_small_days(spark):
    days = [0] * 1200 + list(range(1, 41)) * 30
    messages = [
        make_message(envelope(profile(n)), n, make_timestamp(days=day))
        for n, day in enumerate(days)
    ]
    messages_df = create_df(spark, "profile_messages", messages + messages[-1:] * 5000)
    records_df = build_clean_records(messages_df, SAMPLE_SETTINGS)
    assignments = records_df.select(F.spark_partition_id(), "msg_date").collect()
    num_partitions = target_parallelism(spark)
    assert (
        len(assignments) == len(messages)
        and len(set(assignments)) < len(set(days)) + num_partitions
    )
    assert (
        max(Counter(partition_id for partition_id, _ in assignments).values())
        < 2 * len(messages) / num_partitions
    )
