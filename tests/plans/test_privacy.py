"""Tests for hashing, erasure, subject access, retention and anonymization."""

import json
from datetime import date

from rollbook.plans.privacy import access, anonymity, erasure, hashes, minimisation
from rollbook.schemas import DECLARED_LEAVES, MESSAGE_KEY
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.tables import read_table
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.live_reports import average_age_job
from tests.support import by_hand
from tests.support.results import (
    assert_contacts_hashed,
    assert_same_rows,
    row_multiset,
    collect_tuples,
)
from tests.support.rows import create_df, uuid
from tests.support.runs import run_job, parametrize_job_runs

CONTACT_COLUMNS = ("phone", "fulladdress")


def total(rows, column):
    return sum(row[column] for row in rows)


@parametrize_job_runs(hashes.protect_sensitive_fields)
def test_each_contact_value_gets_a_unique_hash(run):
    profiles = {
        row["response_id"]: by_hand.first(row["body"])
        for row in run.given("api_responses")
    }
    plaintext_rows = [
        by_hand.flat(profile) | {"response_id": key}
        for key, profile in profiles.items()
        if profile
    ]
    assert run.result.column_names == ["response_id", "id", *CONTACT_COLUMNS]
    assert_contacts_hashed(run.rows, plaintext_rows, "response_id")


@parametrize_job_runs(hashes.verify_phone_claims)
def test_verifies_phone_claims_using_per_hash_cost_parameters(run):
    phones_by_id = {row["id"]: row["phone"] for row in run.given("stored_profiles")}

    def expected_outcome(profile_id, claim):
        if profile_id not in phones_by_id:
            return "unknown_profile"
        if claim is None:
            return "no_claim"
        if not by_hand.parse_hash_parameters(phones_by_id[profile_id]):
            return "no_hash"
        return (
            "match"
            if by_hand.is_hash_of(phones_by_id[profile_id], claim)
            else "mismatch"
        )

    requests = row_multiset(
        run.given("privacy_requests"), "request_id", "profile_id", "claimed_phone"
    )
    expected = {
        (request_id, id_, expected_outcome(id_, claim)): 1
        for request_id, id_, claim in requests
    }
    assert row_multiset(run.rows, "request_id", "profile_id", "outcome") == expected


@parametrize_job_runs(hashes.repair_stored_hashes)
def test_repair_changes_only_plaintext_and_unusable_values(run):
    profiles = run.given("stored_profiles")
    repaired_by_id = {row["id"]: row for row in run.written("stored_profiles.parquet")}
    findings = []
    for old in profiles:
        new = repaired_by_id[old["id"]]
        assert new | dict.fromkeys(CONTACT_COLUMNS) == old | dict.fromkeys(
            CONTACT_COLUMNS
        )
        for field in CONTACT_COLUMNS:
            hash_params = by_hand.parse_hash_parameters(old[field])
            if hash_params or old[field] is None:
                problem = "weak" if hash_params and hash_params["cost"] < 16 else None
                assert new[field] == old[field]
            elif old[field].startswith(("scrypt$", "[B@")):
                problem = "unusable"
                assert new[field] is None
            else:
                problem = "clear"
                assert by_hand.is_hash_of(new[field], old[field])
            if problem:
                findings.append((old["id"], field, problem, new[field]))
    assert len(repaired_by_id) == len(profiles)
    assert row_multiset(
        run.rows, "id", "field", "problem", "new_value"
    ) == dict.fromkeys(findings, 1)


@parametrize_job_runs(erasure.erase_requested_profiles)
def test_erasure_removes_only_requested_profiles_and_their_messages(run):
    erased_ids = {row["profile_id"] for row in run.rows}

    def is_erased(id_):
        return id_ is not None and id_.strip(" ").lower() in erased_ids

    def contains_erased_profile(row):
        results = by_hand.get_results(by_hand.parse_payload(row["msg_value"]))
        return any(
            is_erased(by_hand.get_typed_leaf(profile, "login.uuid"))
            for profile in results
        )

    expected_profiles = [
        row for row in run.given("stored_profiles") if not is_erased(row["id"])
    ]
    expected_messages = [
        row for row in run.given("profile_messages") if not contains_erased_profile(row)
    ]
    assert row_multiset(run.written("stored_profiles.parquet")) == row_multiset(
        expected_profiles
    )
    assert row_multiset(run.written("profile_messages.parquet")) == row_multiset(
        expected_messages
    )


@parametrize_job_runs(erasure.erase_requested_profiles, on=["odd"])
def test_erasure_is_idempotent(spark, run):
    rerun = erasure.apply_erasure_requests(
        read_table(spark, run.data_dir, "privacy_requests"),
        read_table(spark, run.output_dir, "stored_profiles"),
        read_table(spark, run.output_dir, "profile_messages"),
    )
    assert set(
        collect_tuples(rerun.receipts, "profiles_removed", "messages_removed")
    ) == {(0, 0)}


@parametrize_job_runs(erasure.erase_linked_documents, on=["sample", "odd"])
def test_erasure_leaves_remaining_documents_unchanged(run):
    before = row_multiset(run.given("analytics_docs"))
    after = row_multiset(run.written("analytics_docs.parquet"))
    assert after < before
    assert before.total() - after.total() == total(run.rows, "removed")


def test_erasure_retains_documents_with_ambiguous_owner(spark):
    registration_times = {1: "alone", 2: "shared", 3: "shared", 4: "other", 5: None}
    profiles = [
        {"id": uuid(n), "inscription": ts} for n, ts in registration_times.items()
    ]
    requests = [{"profile_id": uuid(n).upper(), "kind": "erase"} for n in (1, 2, 5)]
    flagged_df = erasure.with_erasure_flag(
        create_df(
            spark,
            "analytics_docs",
            [{"inscription": ts} for ts in set(registration_times.values())],
        ),
        create_df(spark, "privacy_requests", requests),
        create_df(spark, "stored_profiles", profiles),
    )
    erasure_flags = dict(collect_tuples(flagged_df, "inscription", "is_erased"))
    assert erasure_flags == {"alone": True, "shared": False, "other": None, None: None}


@parametrize_job_runs(access.subject_access_export, on=["odd"])
def test_access_responses_exclude_hashes_and_passwords(run):
    part_files = run.output_dir.glob("access_answers.json/part-*")
    text = "".join(path.read_text("utf-8") for path in part_files)
    assert row_multiset(
        map(json.loads, text.splitlines()), "request_id"
    ) == row_multiset(run.rows, "request_id")
    assert "scrypt" not in text and "made-up-secret" not in text


@parametrize_job_runs(minimisation.expire_old_documents, on=["odd"])
def test_expiry_preserves_retained_documents_and_is_idempotent(spark, run, tmp_path):
    input_rows = run.given("analytics_docs")
    retained_rows = run.written("analytics_docs.parquet")
    assert row_multiset(retained_rows, *input_rows[0]) < row_multiset(
        input_rows, *input_rows[0]
    )
    assert len(retained_rows) == total(run.rows, "kept")
    rerun = run_job(spark, run.job, run.output_dir, tmp_path)
    assert total(rerun.rows, "expired") == 0
    assert row_multiset(rerun.written("analytics_docs.parquet")) == row_multiset(
        retained_rows
    )


def test_expiry_uses_given_date_and_retention_period(spark):
    march_1_epoch_seconds = 1_677_628_800
    documents = [
        {"object_id": f"{march_1_epoch_seconds + offset:x}"} for offset in (-1, 0)
    ]
    flagged_df = minimisation.with_expiry(
        create_df(spark, "analytics_docs", documents), date(2023, 6, 1), 3
    )
    assert collect_tuples(flagged_df, "insert_month", "is_expired") == [
        (date(2023, 2, 1), True),
        (date(2023, 3, 1), False),
    ]


def populated_leaves(node, prefix=""):
    leaves = {}
    for key, value in node.items():
        if isinstance(value, dict):
            leaves |= populated_leaves(value, f"{prefix}{key}.")
        elif value is not None:
            leaves[prefix + key] = value
    return leaves


def has_password(profile):
    return any(
        by_hand.get_nested(profile, path) is not None
        for path in ("password", "login.password")
    )


@parametrize_job_runs(minimisation.redact_topic_to_allow_list)
def test_redaction_keeps_only_declared_leaf_fields(run):
    profiles_by_message = {}
    for row in run.given("profile_messages"):
        results = by_hand.get_results(by_hand.parse_payload(row["msg_value"]))
        if profiles := [item for item in results if isinstance(item, dict)]:
            profiles_by_message[row["msg_partition"], row["msg_offset"]] = profiles
    assert row_multiset(run.rows, *MESSAGE_KEY) == dict.fromkeys(profiles_by_message, 1)

    for row in run.rows:
        profiles = profiles_by_message[row["msg_partition"], row["msg_offset"]]
        payload = json.loads(row["payload"])
        assert list(payload) == ["results"]
        assert row["profiles"] == len(payload["results"]) == len(profiles)
        assert row["passwords_removed"] == sum(map(has_password, profiles))
        for redacted, original in zip(payload["results"], profiles):
            expected = {
                leaf: by_hand.get_typed_leaf(original, leaf) for leaf in DECLARED_LEAVES
            }
            assert populated_leaves(redacted) == populated_leaves(expected)


@parametrize_job_runs(minimisation.redact_topic_to_allow_list, on=["odd"])
def test_redaction_is_idempotent_and_output_can_be_streamed(spark, run, tmp_path):
    rerun = run_job(spark, run.job, run.output_dir, tmp_path / "again")
    assert_same_rows(
        *(job_run.result.drop_columns("passwords_removed") for job_run in (rerun, run))
    )

    stream_df = open_archived_topic(run.output_dir).stream(spark)
    summary_df = average_age_job(
        stream_df, tmp_path / "view", SAMPLE_SETTINGS
    ).catch_up()
    accepted_after = by_hand.accepted_records(run.written("profile_messages.parquet"))
    accepted_before = by_hand.accepted_records(run.given("profile_messages"))
    assert set(row_multiset(accepted_before, *MESSAGE_KEY)) <= set(
        row_multiset(accepted_after, *MESSAGE_KEY)
    )
    assert dict(collect_tuples(summary_df, "gender", "messages"))["All"] == len(
        accepted_after
    )


def test_k_anonymization_releases_or_suppresses_every_document(spark):
    base_document = {"gender": "male", "age": 30, "nationality": "CH"}
    documents = [
        base_document | {"inscription": f"2020-{n}", "email_domaine": str(n)}
        for n in range(3)
    ]
    documents += [base_document | {"gender": "other", "inscription": "2020-1"}] * 4
    anonymized_df, suppressed_count = anonymity.anonymize(
        create_df(spark, "analytics_docs", documents), k=3
    )
    assert collect_tuples(anonymized_df) == [(1, "male", 30, "CH", "2020", None, 3, 3)]
    assert suppressed_count == 4
