"""Tests for publishing, decoding, backfills, upserts and collection exports."""

import json
from datetime import date

import pytest

from rollbook.plans.ingest import (
    backfill,
    dumps,
    envelopes,
    inferred,
    legacy,
    producer,
    upserts,
)
from rollbook.schemas import MESSAGE_KEY, PROFILE_COLUMNS
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.stores import open_document_file_store
from rollbook.sources.topics import FolderTopic
from tests.support import by_hand
from tests.support.expected import parse_dump_documents
from tests.support.results import (
    assert_contacts_hashed,
    assert_same_rows,
    row_multiset,
    collect_tuples,
)
from tests.support.rows import (
    DEEPLY_NESTED_JSON,
    make_timestamp,
    envelope,
    create_df,
    make_message,
    profile,
    uuid,
)
from tests.support.runs import run_job, parametrize_job_runs

JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


@parametrize_job_runs(producer.publish_api_responses)
def test_published_payloads_round_trip(run):
    bodies = {
        row["response_id"]: row["body"]
        for row in run.given("api_responses")
        if row["body"]
    }
    assert sorted(row["response_id"] for row in run.rows) == sorted(bodies)
    for row in run.rows:
        body = bodies[row["response_id"]]
        assert json.loads(row["payload"]) == body
        assert row["profile_count"] == (
            None if body["results"] is None else len(body["results"])
        )
        assert row["first_id"] == by_hand.get_typed_leaf(
            by_hand.first(body), "login.uuid"
        )
        assert row["error"] == body["error"]
    assert all(
        row["msg_key"] is None for row in run.written("profile_messages.parquet")
    )


def test_producer_reports_errors_and_skipped_responses(spark, tmp_path, caplog):
    bodies = [
        None,
        None,
        {"error": "try later"},
        {"results": []},
        {"results": [profile()]},
    ]
    responses = [{"response_id": n, "body": body} for n, body in enumerate(bodies)]
    responses_df = create_df(spark, "api_responses", responses)
    counts = producer.publish_responses(responses_df, FolderTopic(str(tmp_path)))
    assert counts == producer.PublishCounts(published=3, errors=1, skipped=2)
    assert "skipped 2 empty" in caplog.text


@parametrize_job_runs(envelopes.decode_topic_schemaless)
def test_schemaless_decoding_keeps_every_field(run):
    non_empty = [row for row in run.given("profile_messages") if row["msg_value"]]
    messages_by_key = by_hand.group_rows(non_empty, *MESSAGE_KEY)
    assert row_multiset(run.rows, *MESSAGE_KEY) == dict.fromkeys(messages_by_key, 1)
    for row in run.rows:
        value = by_hand.parse_payload(
            messages_by_key[row["msg_partition"], row["msg_offset"]][0]["msg_value"]
        )
        if value is by_hand.NOT_JSON:
            assert (row["json_kind"], row["document"]) == ("invalid", None)
        else:
            assert row["json_kind"] == JSON_KINDS.get(type(value), "number")
            assert json.loads(row["document"]) == value
        assert row["version"] == by_hand.get_nested(value, "info.version")
        assert row["error"] == by_hand.get_nested(value, "error")
        assert row["latitude"] == by_hand.get_nested(
            by_hand.first(value), "location.coordinates.latitude"
        )


@parametrize_job_runs(backfill.backfill_clean_profiles)
def test_backfill_writes_each_accepted_message_once(run):
    records_by_key = by_hand.group_rows(
        by_hand.accepted_records(run.given("profile_messages")), *MESSAGE_KEY
    )
    expected = [
        rows[0] | {"msg_date": rows[0]["msg_time"].date()}
        for rows in records_by_key.values()
    ]
    assert run.result.column_names == [*MESSAGE_KEY, "msg_date", *PROFILE_COLUMNS]
    assert_contacts_hashed(run.rows, expected, *MESSAGE_KEY)
    partition_dirs = {
        path.name for path in run.output_dir.glob("clean_profiles.parquet/msg_date=*")
    }
    assert partition_dirs == {f"msg_date={row['msg_date']}" for row in expected}


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    def make_archive_df(nationality):
        timestamps = [
            make_timestamp(microseconds=-1),
            make_timestamp(0),
            make_timestamp(days=1, microseconds=-1),
            make_timestamp(days=1),
        ]
        messages = [
            make_message(envelope(profile(n, nat=nationality)), n, timestamp)
            for n, timestamp in enumerate(timestamps)
        ]
        return create_df(spark, "profile_messages", messages)

    day = date(2024, 1, 10)
    backfill.backfill_days(make_archive_df("old"), tmp_path, SAMPLE_SETTINGS)
    result_df = backfill.backfill_days(
        make_archive_df("new"), tmp_path, SAMPLE_SETTINGS, day, day
    )
    expected = [(0, "old"), (1, "new"), (2, "new"), (3, "old")]
    assert collect_tuples(result_df, "msg_offset", "nationality") == expected


@parametrize_job_runs(upserts.upsert_into_stored_profiles, on=["odd"])
def test_upsert_hashes_incoming_rows_and_leaves_others_unchanged(run):
    written_rows = run.written("stored_profiles.parquet")
    assert tuple(written_rows[0]) == PROFILE_COLUMNS and row_multiset(
        written_rows, "id"
    ) == row_multiset(run.rows, "id")
    latest_by_id = {
        row["id"]: row
        for row in by_hand.accepted_records(run.given("profile_messages"))
    }
    assert_contacts_hashed(
        [row for row in written_rows if row["id"] in latest_by_id],
        latest_by_id.values(),
        "id",
    )
    unchanged_rows = [
        row for row in run.given("stored_profiles") if row["id"] not in latest_by_id
    ]
    assert row_multiset(
        row for row in written_rows if row["id"] not in latest_by_id
    ) == row_multiset(unchanged_rows)


@parametrize_job_runs(
    upserts.upsert_into_stored_profiles, dumps.load_collection_dump, on=["odd"]
)
def test_rerun_is_idempotent(spark, run):
    assert_same_rows(
        run_job(spark, run.job, run.data_dir, run.output_dir).result, run.result
    )


@parametrize_job_runs(upserts.uuid_checked_upsert, on=["odd"])
def test_only_valid_ids_are_upserted(run):
    by_status = by_hand.group_rows(run.rows, "status")
    written_rows = run.written("profiles")
    assert row_multiset(written_rows, "id", "username") == row_multiset(
        by_status["stored"], "id", "username"
    )
    assert all(
        by_hand.parse_hash_parameters(row["phone"])
        for row in written_rows
        if row["phone"] is not None
    )

    rejected_ids = {row["id"] for row in by_status["refused"]}
    assert rejected_ids == {"", "not-a-uuid", f" {uuid(1)} ", f"{uuid(2)}\n"}
    expected_rejects = [
        row
        for row in by_hand.accepted_records(run.given("profile_messages"))
        if row["id"] in rejected_ids
    ]
    actual_rejects = row_multiset(
        run.written("refused_ids.parquet"), "id", *MESSAGE_KEY
    )
    assert actual_rejects == dict.fromkeys(
        row_multiset(expected_rejects, "id", *MESSAGE_KEY), 1
    )


@parametrize_job_runs(dumps.load_collection_dump)
def test_invalid_lines_are_quarantined(run):
    def is_valid(line):
        document = by_hand.parse_payload((line["doc_json"] or "").encode())
        return isinstance(by_hand.get_nested(document, "_id.$oid"), str)

    invalid_lines = [
        line for line in run.given("collection_dump") if not is_valid(line)
    ]
    assert row_multiset(run.written("unusable_lines.parquet")) == row_multiset(
        invalid_lines
    )


@parametrize_job_runs(
    upserts.upsert_into_stored_profiles, upserts.uuid_checked_upsert, on=["odd"]
)
def test_upsert_rerun_does_not_rewrite_or_rehash_profiles(spark, run):
    (table_path,) = run.output_dir.glob("*profiles*")
    before = row_multiset(run.written(table_path.name)), sorted(table_path.rglob("*"))
    run_job(spark, run.job, run.data_dir, run.output_dir)
    assert (
        row_multiset(run.written(table_path.name)),
        sorted(table_path.rglob("*")),
    ) == before


def test_incremental_upsert_applies_only_newer_records(spark, tmp_path):
    def upsert(*updates):
        messages = [
            make_message(
                envelope(profile(n, nat=nationality)), n, make_timestamp(minute)
            )
            for n, nationality, minute in updates
        ]
        stored_df = create_df(spark, "stored_profiles", [{"id": uuid(9)}])
        messages_df = create_df(spark, "profile_messages", messages)
        merged_df, _ = upserts.merge_messages(
            stored_df, messages_df, str(tmp_path), SAMPLE_SETTINGS
        )
        return collect_tuples(merged_df, "id", "nationality", "phone")

    first = upsert((1, "a", 5), (2, "a", 5))
    second = upsert((1, "late", 4), (2, "b", 6), (3, "b", 0))
    assert [row[1] for row in second] == ["a", "b", "b", None] and second[0] == first[0]


def test_duplicate_json_keys_count_once_without_dropping_documents(spark):
    texts = [
        '{"a": 1, "a": null}',
        '{"a": 2, "_id": {"$oid": "x", "$oid": "y"}}',
        f'{{"a": 3, "_id": {DEEPLY_NESTED_JSON}}}',
    ]
    lines_df = create_df(
        spark,
        "collection_dump",
        [{"line_id": n, "doc_json": text} for n, text in enumerate(texts)],
    )
    assert collect_tuples(dumps.infer_fields(lines_df)) == [
        ("_id", 2, 2, "mixed"),
        ("a", 3, 2, "integer"),
    ]
    assert collect_tuples(dumps.parse_dump_lines(lines_df), "object_id") == [
        (None,),
        (None,),
        ("y",),
    ]


@parametrize_job_runs(inferred.snapshot_inferred_collection)
def test_snapshot_stores_every_value_as_its_inferred_type(run):
    def infer_column_type(values):
        value_types = {
            (
                float
                if type(value) is int and not -(2**63) <= value < 2**63
                else type(value)
            )
            for value in values
        }
        allowed_types = {
            "integer": {int},
            "double": {int, float},
            "string": {str},
            "boolean": {bool},
        }
        return next(
            (name for name, allowed in allowed_types.items() if value_types <= allowed),
            "json",
        )

    documents = parse_dump_documents(run.given)
    cells = {
        (line_id, field): value
        for line_id, document in documents.items()
        for field, value in document.items()
        if value is not None
    }
    assert row_multiset(run.rows, "line_id", "field") == dict.fromkeys(cells, 1)
    for field, rows in by_hand.group_rows(run.rows, "field").items():
        values = [cells[row["line_id"], field] for row in rows]
        column_type = infer_column_type(values)
        assert all(
            row["column_type"] == column_type and list(row.values()).count(None) == 4
            for row in rows
        )
        actual = [row[f"{column_type}_value"] for row in rows]
        assert (
            list(map(json.loads, actual))
            if column_type == "json"
            else pytest.approx(actual)
        ) == values
    assert len(run.written("collection_snapshot.parquet")) == len(documents)


def test_snapshot_infers_schema_of_a_live_collection(spark, tmp_path):
    (tmp_path / "documents.json").write_text(
        '{"age": 30, "plan": "free"}\n{"age": 31.5}\n'
    )
    cells_df = inferred.snapshot_inferred_collection(
        spark, "unused", collection=f"{tmp_path}?format=json"
    )
    assert collect_tuples(cells_df, "field", "column_type") == [
        ("age", "double")
    ] * 2 + [("plan", "string")]
    with pytest.raises(ValueError, match="more than 1 different keys"):
        inferred.infer_typed_table(
            open_document_file_store(tmp_path, "json").dump(spark), most_columns=1
        )


@parametrize_job_runs(legacy.upgrade_legacy_messages)
def test_legacy_messages_are_upgraded_only_on_a_unique_account_match(run):
    profiles_by_key = {
        (row["msg_partition"], row["msg_offset"]): by_hand.first(
            by_hand.parse_payload(row["msg_value"])
        )
        for row in run.given("profile_messages")
    }
    accounts_by_username = by_hand.group_rows(
        [*run.given("stored_profiles"), *map(by_hand.flat, profiles_by_key.values())],
        "username",
    )
    legacy_profiles = {
        key: record
        for key, record in profiles_by_key.items()
        if isinstance(by_hand.get_nested(record, "username"), str)
        and by_hand.get_nested(record, "login.uuid") is None
    }
    assert row_multiset(run.rows, *MESSAGE_KEY) == dict.fromkeys(legacy_profiles, 1)
    for row in run.rows:
        original = legacy_profiles[row["msg_partition"], row["msg_offset"]]
        birth_date = by_hand.day(by_hand.get_typed_leaf(original, "dob.date"))
        candidate_ids = {
            account["id"]
            for account in accounts_by_username.get(original["username"], ())
            if account["id"]
            and birth_date
            and by_hand.day(account["birthday"]) == birth_date
        }
        assert row["candidates"] == len(candidate_ids)
        assert (
            row["status"]
            == ["unmatched", "upgraded", "ambiguous"][min(len(candidate_ids), 2)]
        )
        if len(candidate_ids) != 1:
            assert row["id"] is row["payload"] is None
            continue
        (upgraded,) = json.loads(row["payload"])["results"]
        assert (
            upgraded["login"]
            == {"uuid": min(candidate_ids), "username": original["username"]}
            and row["id"] in candidate_ids
        )
        assert by_hand.get_nested(
            upgraded, "location.street.name"
        ) == by_hand.get_nested(original, "address.street")
        assert (
            by_hand.get_nested(upgraded, "dob.age")
            == by_hand.get_nested(original, "dob.age")
            and "password" not in upgraded
        )
    published = run.written("profile_messages.parquet")
    quarantined = run.written("quarantine.parquet")
    assert row_multiset(published + quarantined, *MESSAGE_KEY) == row_multiset(
        run.rows, *MESSAGE_KEY
    )
    assert sorted(row["msg_value"].decode() for row in published) == sorted(
        filter(None, (row["payload"] for row in run.rows))
    )
