"""Tests for the feed's data quality checks and the store maintenance jobs."""

import pytest
from pyspark.sql import functions as F

from rollbook.plans.quality import consistency, drift, rejections, topic, upkeep
from rollbook.schemas import DECLARED_LEAVES
from rollbook.sources.tables import read_table
from tests.support import by_hand
from tests.support.results import assert_same_rows, row_multiset, collect_tuples
from tests.support.rows import create_df
from tests.support.runs import run_job, parametrize_job_runs

JSON_TYPES = {str: "string", bool: "boolean", type(None): "null"}


def scalar_paths(node, path):
    if isinstance(node, dict):
        return {
            entry
            for key, child in node.items()
            for entry in scalar_paths(child, f"{path}.{key}")
        }
    if isinstance(node, list):
        return {entry for child in node for entry in scalar_paths(child, f"{path}[]")}
    return {(path[1:], JSON_TYPES.get(type(node), "number"))}


@parametrize_job_runs(drift.payload_schema_drift)
def test_schema_drift_lists_every_scalar_path_at_any_depth(run):
    timestamps_by_field = {}
    for row in run.given("profile_messages"):
        payload = by_hand.parse_payload(row["msg_value"])
        for field in scalar_paths(payload, "") if isinstance(payload, dict) else ():
            timestamps_by_field.setdefault(field, []).append(row["msg_time"])
    declared_paths = {f"results[].{leaf}" for leaf in DECLARED_LEAVES}
    expected = {
        (
            path,
            json_type,
            len(timestamps),
            min(timestamps),
            max(timestamps),
            path in declared_paths,
        ): 1
        for (path, json_type), timestamps in timestamps_by_field.items()
    }
    columns = ["path", "json_type", "messages", "first_seen", "last_seen", "declared"]
    assert row_multiset(run.rows, *columns) == expected


@parametrize_job_runs(rejections.quarantine_rejected_messages, on=["odd"])
def test_quarantine_is_partitioned_by_reason_and_excludes_payloads(run):
    assert len(list(run.output_dir.glob("quarantine.parquet/reason=*"))) == 6
    columns = set(run.written("quarantine.parquet")[0])
    assert columns == {
        "msg_partition",
        "msg_offset",
        "msg_time",
        "reason",
        "byte_count",
    }


@parametrize_job_runs(upkeep.refresh_stored_ages, on=["odd"])
def test_refresh_updates_only_ages_and_is_idempotent(spark, run, tmp_path):
    ages_by_id = {row["id"]: row["age"] for row in run.rows}
    expected = [
        row | {"age": ages_by_id[row["id"]]} for row in run.given("stored_profiles")
    ]
    assert row_multiset(run.written("stored_profiles.parquet")) == row_multiset(
        expected
    )
    rerun = run_job(spark, run.job, run.output_dir, tmp_path)
    assert all(row["age"] == row["old_age"] for row in rerun.rows)


@parametrize_job_runs(upkeep.dedupe_analytics_docs, on=["odd"])
def test_document_deduplication_is_idempotent(spark, run, tmp_path):
    assert_same_rows(
        run_job(spark, run.job, run.output_dir, tmp_path).result, run.result
    )


def test_control_totals_include_rows_with_null_keys(spark):
    profiles_df = create_df(spark, "stored_profiles", [{"age": 20}])
    documents_df = create_df(spark, "analytics_docs", [{"age": 20}] * 2)
    assert collect_tuples(
        consistency.compute_control_totals(profiles_df, documents_df)
    ) == [
        ("documents", None, None, 2, 40),
        ("profiles", None, None, 1, 20),
    ]


@pytest.mark.parametrize("check", [topic.audit_partitions, topic.silences])
def test_topic_checks_do_not_read_payloads(spark, odd_dir, check):
    messages_df = read_table(spark, odd_dir, "profile_messages")
    assert check(
        messages_df.withColumn("msg_value", F.raise_error(F.lit("read")))
    ).collect()
