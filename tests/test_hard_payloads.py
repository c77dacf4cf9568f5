"""Test jobs on valid synthetic messages containing JSON edge cases or nested secrets."""

import json
from functools import partial

import pytest

from rollbook.jobs import JOBS
from tests.support.results import row_multiset
from tests.support.rows import (
    EDGE_CASE_JSON_VALUES,
    make_timestamp,
    envelope,
    make_message,
    profile,
    read_rows,
    uuid,
    write_tables,
)
from tests.support.runs import (
    LARGE_DATA_SPARK_CONF,
    run_job,
    session_with,
    run_concurrently,
)

SECRET = "planted-secret"
PROFILE_WRITER_JOBS = [
    "ingest_profile_stream",
    "ingest_analytics_stream",
    "redact_topic_to_allow_list",
    "backfill_clean_profiles",
]
PAYLOAD_READER_JOBS = [
    "decode_topic_schemaless",
    "payload_schema_drift",
    "erase_requested_profiles",
    "quarantine_rejected_messages",
]
PROFILE_NUMBERS = range(len(EDGE_CASE_JSON_VALUES) + 1)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    type_mismatch_profiles = [
        json.dumps(profile(n, location__street__number="12b")) for n in PROFILE_NUMBERS
    ]
    edge_case_payloads = [
        f'{{"x": {value}, "results": [{type_mismatch_profiles[n]}], "error": "e"}}'
        for n, value in enumerate(EDGE_CASE_JSON_VALUES, 1)
    ]
    nested_secret_payload = envelope(
        profile(0, login__username={"password": SECRET}, gender=[{"phone": SECRET}])
    )
    tables = {
        "profile_messages": [
            make_message(value, n)
            for n, value in enumerate(
                [nested_secret_payload, *map(str.encode, edge_case_payloads)]
            )
        ],
        "privacy_requests": [
            {
                "request_id": n,
                "profile_id": uuid(n),
                "kind": "erase",
                "requested_at": make_timestamp(),
            }
            for n in PROFILE_NUMBERS
        ],
        "stored_profiles": [],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("hard"), tables)
    create_session = partial(session_with, spark, LARGE_DATA_SPARK_CONF)
    tasks = {
        name: partial(
            run_job,
            create_session(),
            JOBS[name],
            data_dir,
            tmp_path_factory.mktemp(name),
        )
        for name in PROFILE_WRITER_JOBS + PAYLOAD_READER_JOBS
    }
    return {name: future.result() for name, future in run_concurrently(tasks).items()}


@pytest.mark.parametrize("job", PROFILE_WRITER_JOBS)
def test_stores_all_messages_without_leaking_secrets(runs, job):
    assert len(runs[job].rows) == len(PROFILE_NUMBERS)
    outputs = [read_rows(path) for path in runs[job].output_dir.rglob("part-*.parquet")]
    assert outputs and SECRET not in repr(outputs)


def test_messages_are_decoded_and_not_quarantined(runs):
    assert runs["quarantine_rejected_messages"].rows == []
    decoded = row_multiset(runs["decode_topic_schemaless"].rows, "json_kind", "error")
    assert decoded == {("object", None): 1, ("object", "e"): len(EDGE_CASE_JSON_VALUES)}


def test_schema_drift_reports_paths_at_any_depth(runs):
    drift_rows = row_multiset(
        runs["payload_schema_drift"].rows, "path", "json_type", "messages"
    )
    assert {
        ("x" + "[].a" * 600, "number", 1),
        ("x", "number", 1),
        ("results[].nat", "string", len(PROFILE_NUMBERS)),
    } <= drift_rows.keys()


def test_every_message_is_erased(runs):
    assert row_multiset(runs["erase_requested_profiles"].rows, "messages_removed") == {
        (1,): len(PROFILE_NUMBERS)
    }
    assert runs["erase_requested_profiles"].written("profile_messages.parquet") == []
