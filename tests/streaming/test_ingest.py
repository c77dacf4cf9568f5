"""Tests for the main ingest job: store contents and recovery without data loss or duplicates."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rollbook.schemas import DOCUMENT_COLUMNS, PROFILE_COLUMNS, VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.stores import open_document_file_store, open_profile_file_store
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming import ingest
from tests.support import by_hand, odd_tables
from tests.support.results import assert_contacts_hashed, row_multiset
from tests.support.rows import append_parquet_file, read_rows
from tests.support.runs import parametrize_job_runs


def assert_stores_match_messages(profiles, documents, messages):
    accepted = by_hand.accepted_records(messages)
    assert_contacts_hashed(
        profiles, {row["id"]: row for row in accepted}.values(), "id"
    )
    assert row_multiset(documents, *DOCUMENT_COLUMNS) == row_multiset(
        accepted, *DOCUMENT_COLUMNS
    )


def unavailable(batch):
    raise ConnectionError("the store is down")


@parametrize_job_runs(ingest.ingest_profile_stream)
def test_writes_accepted_profiles_to_both_stores(run):
    assert tuple(run.result.column_names) == PROFILE_COLUMNS
    assert_stores_match_messages(
        run.rows, run.written("documents"), run.given("profile_messages")
    )


@parametrize_job_runs(ingest.ingest_profile_stream, on=["odd"])
def test_stores_contain_only_expected_columns(run):
    assert set(run.written("profiles")[0]) == {
        *PROFILE_COLUMNS,
        *VERSION_ORDER,
        "batch",
    }
    assert set(run.written("documents")[0]) == {*DOCUMENT_COLUMNS, "batch"}


@parametrize_job_runs(ingest.ingest_all_results)
def test_writes_one_document_per_accepted_profile_in_message(run):
    bodies = (
        by_hand.parse_payload(row["msg_value"]) for row in run.given("profile_messages")
    )
    profiles = [
        by_hand.flat(result) for body in bodies for result in by_hand.get_results(body)
    ]
    accepted = [
        row for row in profiles if row["id"] is not None and (row["age"] or 0) >= 18
    ]
    assert row_multiset(run.written("documents"), *DOCUMENT_COLUMNS) == row_multiset(
        accepted, *DOCUMENT_COLUMNS
    )


@pytest.mark.parametrize("failing", ["profiles", "documents"])
def test_restart_recovers_from_failure_between_sink_writes(spark, tmp_path, failing):
    profile_store = open_profile_file_store(tmp_path / "profiles")
    sinks = [
        ingest.create_profile_sink(profile_store, SAMPLE_SETTINGS.hashing),
        ingest.create_document_sink(open_document_file_store(tmp_path / "documents")),
    ]
    first_sink, second_sink = reversed(sinks) if failing == "profiles" else sinks

    def run_ingest(*sinks):
        stream = open_archived_topic(tmp_path).stream(spark)
        ingest.create_ingest_job(
            stream, sinks, tmp_path / "checkpoint", SAMPLE_SETTINGS
        ).run()

    messages = odd_tables.messages()
    append_parquet_file(tmp_path, "profile_messages", messages[::2])
    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_ingest(first_sink, replace(second_sink, prepare=unavailable))
    append_parquet_file(tmp_path, "profile_messages", messages[1::2])
    run_ingest(first_sink, second_sink)
    profiles = profile_store.read(spark).toArrow().to_pylist()
    assert_stores_match_messages(profiles, read_rows(tmp_path / "documents"), messages)

    files_before = set(tmp_path.rglob("*.parquet"))
    run_ingest(first_sink, second_sink)
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_restart_does_not_reread_batch_written_to_both_stores(spark, tmp_path):
    profile_store = open_profile_file_store(tmp_path / "profiles")
    sinks = [
        ingest.create_profile_sink(profile_store, SAMPLE_SETTINGS.hashing),
        ingest.create_document_sink(open_document_file_store(tmp_path / "documents")),
    ]
    messages = odd_tables.messages() * 2
    append_parquet_file(tmp_path, "profile_messages", messages)
    stream = open_archived_topic(tmp_path).stream(spark)
    checkpoint = tmp_path / "checkpoint"
    failing_sink = replace(sinks[1], prepare=unavailable)
    with pytest.raises(StreamingQueryException, match="the store is down"):
        ingest.create_ingest_job(
            stream, [*sinks, failing_sink], checkpoint, SAMPLE_SETTINGS
        ).run()

    unreadable_stream = stream.withColumn(
        "msg_value", F.raise_error("read again").cast("binary")
    )
    restarted_job = ingest.create_ingest_job(
        unreadable_stream, sinks, checkpoint, SAMPLE_SETTINGS
    )
    profiles = restarted_job.catch_up().toArrow().to_pylist()
    assert_stores_match_messages(profiles, read_rows(tmp_path / "documents"), messages)
    assert (checkpoint / "commits" / "0").exists()


def test_stateful_stream_resumes_after_already_written_batch(spark, tmp_path):
    sink = ingest.create_document_sink(open_document_file_store(tmp_path / "documents"))
    messages = odd_tables.messages()
    append_parquet_file(tmp_path, "profile_messages", messages)

    def run_ingest(*sinks):
        stream = open_archived_topic(tmp_path).stream(spark).dropDuplicates()
        ingest.create_ingest_job(
            stream, sinks, tmp_path / "checkpoint", SAMPLE_SETTINGS
        ).run()

    with pytest.raises(StreamingQueryException, match="the store is down"):
        run_ingest(sink, replace(sink, prepare=unavailable))
    rows_before = row_multiset(read_rows(tmp_path / "documents"))
    append_parquet_file(tmp_path, "profile_messages", messages)
    run_ingest(sink)
    assert (
        rows_before and row_multiset(read_rows(tmp_path / "documents")) == rows_before
    )


def test_new_checkpoint_does_not_overwrite_existing_batches(spark, tmp_path, odd_dir):
    sinks = [
        ingest.create_document_sink(open_document_file_store(tmp_path / "documents"))
    ]
    stream = open_archived_topic(odd_dir).stream(spark)
    first_count, second_count = (
        ingest.create_ingest_job(stream, sinks, tmp_path / name, SAMPLE_SETTINGS)
        .catch_up()
        .count()
        for name in ("old", "new")
    )
    assert second_count == 2 * first_count
