"""Tests for starting streaming queries and publishing their results per micro-batch."""

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.buckets import ensure_bucketed_table
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.changes import ChangeLog, sum_by_key, keep_latest_by_key
from rollbook.streaming.erasure_alerts import stream_messages_after_erasure
from rollbook.streaming.ingest import ingest_analytics_stream
from rollbook.streaming.live_reports import live_email_domain_shares
from rollbook.streaming.people import people_counts_job
from rollbook.streaming.runner import publish_rows, with_batch_number
from tests.support.results import get_physical_plan, collect_tuples
from tests.support.rows import (
    append_parquet_file,
    make_timestamp,
    envelope,
    make_message,
    profile,
    read_rows,
    uuid,
)


@pytest.mark.parametrize(
    ("adds", "expected"),
    [(False, [(0, 2), (1, 3), (9, 0)]), (True, [(0, 2), (1, 4), (9, 0)])],
)
def test_change_log_read_starts_at_latest_compaction(
    spark, tmp_path, monkeypatch, adds, expected
):
    def make_changes_df(key, value):
        return spark.createDataFrame(pa.table({"key": [key], "value": [value]}))

    monkeypatch.setattr("rollbook.streaming.changes.FOLD_EVERY", 2)
    compact = (
        sum_by_key(["key"], F.sum("value").alias("value"))
        if adds
        else keep_latest_by_key(["key"])
    )
    change_log = ChangeLog(spark, str(tmp_path), make_changes_df(0, 0).schema, compact)
    assert change_log.read().isEmpty()
    for key, batch_id in [(9, 0), (1, 1), (0, 2), (0, 2), (1, 3)]:
        change_log.write(make_changes_df(key, batch_id), batch_id)
    (tmp_path / "batch=4").mkdir()

    assert collect_tuples(change_log.read()) == expected
    assert {path.split("/")[-2] for path in change_log.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_live_view_updates_person_group_as_messages_arrive(spark, tmp_path):
    def append_message(minute, nationality):
        message = make_message(
            envelope(profile(nat=nationality)), minute, make_timestamp(minute)
        )
        append_parquet_file(tmp_path, "profile_messages", [message])

    append_message(1, "CH")
    conf_before = spark.conf.getAll
    job = people_counts_job(
        open_archived_topic(tmp_path).stream(spark), tmp_path, SAMPLE_SETTINGS
    )
    query = job.start("100 milliseconds")
    try:
        assert spark.conf.getAll == conf_before
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("CH", "female", 1, 40)]
        append_message(2, "FR")
        query.processAllAvailable()
        assert collect_tuples(job.result()) == [("FR", "female", 1, 40)]
        append_message(3, None)
        query.processAllAvailable()
        assert collect_tuples(job.result()) == []
        assert "rocksdb" in str(query.recentProgress[0].json)
    finally:
        query.stop()


def test_new_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for offset in range(2):
        table_dir = append_parquet_file(
            tmp_path, "profile_messages", [make_message(envelope(profile()), offset)]
        )
        if offset:
            os.utime(max(table_dir.iterdir()), (make_timestamp().timestamp(),) * 2)
        assert (
            ingest_analytics_stream(spark, tmp_path, tmp_path / "output").count()
            == offset + 1
        )


def test_small_batch_writes_only_changed_domains(spark, tmp_path):
    for domain_ids in (range(49), [0]):
        messages = [
            make_message(envelope(profile(email=f"a@{n}")), n) for n in domain_ids
        ]
        append_parquet_file(tmp_path, "profile_messages", messages)
        shares_df = live_email_domain_shares(
            spark, str(tmp_path), str(tmp_path / "view")
        )
    assert len(read_rows(tmp_path / "view/changes/batch=1")) == 1
    assert collect_tuples(shares_df)[:2] == [("0", 2, 0.04), ("1", 1, 0.02)]


def test_batch_numbers_are_sequential_across_restarts(spark, tmp_path):
    for offset in range(2):
        append_parquet_file(tmp_path, "profile_messages", [make_message(None, offset)])
        numbered_stream = with_batch_number(open_archived_topic(tmp_path).stream(spark))
        result_df = publish_rows(
            numbered_stream, str(tmp_path / "view"), "rows"
        ).catch_up()
    assert collect_tuples(result_df, "msg_offset", "batch_number") == [(0, 0), (1, 1)]


def test_bucketed_keys_are_written_once_and_never_shuffled(cluster, tmp_path):
    ensure_bucketed_table(cluster.range(5), str(tmp_path))
    for table in cluster.catalog.listTables(pattern="rollbook_keys_*"):
        cluster.sql(f"DROP TABLE {table.name}")
    unmatched_df = cluster.range(7).join(
        ensure_bucketed_table(cluster.range(0), str(tmp_path)), "id", "anti"
    )
    assert get_physical_plan(unmatched_df).count(") Exchange") == 1 and collect_tuples(
        unmatched_df
    ) == [(5,), (6,)]


def test_only_hot_keys_are_salted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rollbook.operators.joins._SAMPLE_FRACTION", 1.0)
    messages = [make_message(envelope(profile(min(n, 1))), n) for n in range(350)]
    erasure_request = {"kind": "erase", "requested_at": make_timestamp()}
    requests = [
        erasure_request | {"request_id": n, "profile_id": uuid(n)} for n in (0, 1)
    ]
    append_parquet_file(tmp_path, "profile_messages", messages)
    append_parquet_file(tmp_path, "privacy_requests", requests)
    alerts_df = stream_messages_after_erasure(
        spark, str(tmp_path), str(tmp_path / "view")
    )
    assert alerts_df.count() == 350
    assert [row["_lanes"] for row in read_rows(tmp_path / "view/lanes.parquet")] == [4]
