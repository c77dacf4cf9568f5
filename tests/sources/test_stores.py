"""Tests for file-backed and catalog-backed stores."""

import pytest

from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import DOCUMENT_COLUMNS, PROFILE_COLUMNS
from rollbook.settings import SAMPLE_SETTINGS
from rollbook.sources.databases import CatalogProfileStore
from rollbook.sources.stores import open_document_file_store, open_profile_file_store
from tests.support.results import get_physical_plan, collect_tuples
from tests.support.rows import (
    append_parquet_file,
    make_timestamp,
    envelope,
    create_df,
    make_message,
    profile,
    uuid,
)


def make_profile_batch(spark, minute, *profiles):
    messages = [
        make_message(envelope(record), offset, make_timestamp(minute))
        for offset, record in enumerate(profiles)
    ]
    return accepted_profiles(
        create_df(spark, "profile_messages", messages), SAMPLE_SETTINGS
    )


@pytest.mark.parametrize("kind", ["folder", "catalog"])
def test_upsert_keeps_latest_version_with_late_and_replayed_batches(
    spark, tmp_path, kind
):
    catalog_store = CatalogProfileStore(("store_tests",), "profiles", str(tmp_path))
    store = (
        catalog_store
        if kind == "catalog"
        else open_profile_file_store(tmp_path / "profiles")
    )
    store.create(spark)
    assert (
        tuple(store.read(spark).columns) == PROFILE_COLUMNS
        and store.read(spark).isEmpty()
    )

    newer_df = make_profile_batch(spark, 9, profile(1, nat=None))
    store.write(newer_df, "0")
    store.write(make_profile_batch(spark, 1, profile(1), profile(2)), "1")
    store.write(newer_df, "0")
    store.create(spark)
    assert collect_tuples(store.read(spark), "id", "nationality") == [
        (uuid(1), None),
        (uuid(2), "CH"),
    ]


def test_upsert_into_plain_parquet_table_preserves_unmatched_rows(spark, tmp_path):
    existing_rows = [{"id": uuid(n), "nationality": "old"} for n in (1, 2)]
    store = open_profile_file_store(
        append_parquet_file(tmp_path, "stored_profiles", existing_rows)
    )
    store.create(spark)
    store.write(make_profile_batch(spark, 0, profile(2)), "0")
    assert collect_tuples(store.read(spark), "id", "nationality") == [
        (uuid(1), "old"),
        (uuid(2), "CH"),
    ]


def test_projected_read_prunes_columns_and_matches_full_read(spark, tmp_path):
    existing_rows = [
        {"id": key, "nationality": "old"} for key in (uuid(1), uuid(3), None)
    ]
    store = open_profile_file_store(
        append_parquet_file(tmp_path, "stored_profiles", existing_rows)
    )
    for batch_id in ("0", "redelivered"):
        store.write(make_profile_batch(spark, 9, profile(1, nat=None)), batch_id)
    store.write(make_profile_batch(spark, 1, profile(1), profile(2)), "late")
    projected_df = store.read(spark, ["age", "nationality"])
    assert "phone" not in get_physical_plan(projected_df)
    assert collect_tuples(projected_df) == collect_tuples(
        store.read(spark), "age", "nationality"
    )
    assert collect_tuples(projected_df, "nationality") == [
        (None,),
        ("CH",),
        ("old",),
        ("old",),
    ]


def test_compacted_batch_supersedes_source_batches(spark, tmp_path):
    store = open_profile_file_store(tmp_path)
    store.write(make_profile_batch(spark, 0, profile(1), profile(2)), "0")
    assert store.compact(spark) == []
    assert "Exchange" not in get_physical_plan(store.read(spark))

    store.write(make_profile_batch(spark, 1, profile(2, nat="FR")), "1")
    assert store.compact(spark) == [f"{tmp_path}/batch=0", f"{tmp_path}/batch=1"]
    (compacted_dir,) = tmp_path.glob("batch=compacted-*")
    for path in (tmp_path, compacted_dir):
        rows = collect_tuples(
            open_profile_file_store(path).read(spark), "id", "nationality"
        )
        assert rows == [(uuid(1), "CH"), (uuid(2), "FR")]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_document_store_keeps_duplicate_rows_but_deduplicates_batches(
    spark, tmp_path, file_format
):
    store = open_document_file_store(tmp_path, file_format)
    duplicates_df = make_profile_batch(spark, 0, profile(1), profile(1))
    for batch_id in ("0", "1", "1"):
        store.write(duplicates_df, batch_id)
    assert tuple(store.read(spark).columns) == DOCUMENT_COLUMNS
    object_ids = collect_tuples(store.export(spark), "object_id")
    assert len(object_ids) == len(set(object_ids)) == 4


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_document_store_overwrites_partially_written_batch(
    spark, tmp_path, file_format
):
    store = open_document_file_store(tmp_path, file_format)
    batch_df = make_profile_batch(
        spark, 0, profile(1), profile(1), profile(2, nat=None)
    )
    partial_writer = (
        batch_df.select(*DOCUMENT_COLUMNS).limit(1).write.format(file_format)
    )
    no_marker_writer = partial_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.save(store.batch_folder("0"))
    store.write(batch_df, "0")
    assert collect_tuples(store.read(spark), "nationality") == [
        (None,),
        ("CH",),
        ("CH",),
    ]


def test_retire_deletes_only_superseded_batches_written_by_same_instance(
    spark, tmp_path
):
    open_profile_file_store(tmp_path).write(
        make_profile_batch(spark, 0, profile(1)), "earlier-run"
    )
    store = open_profile_file_store(tmp_path)
    store.write(make_profile_batch(spark, 1, profile(1, nat="FR")), "own")
    superseded_paths = store.compact(spark)
    store.write(make_profile_batch(spark, 2, profile(2)), "meanwhile")
    assert store.retire(spark, superseded_paths) == [f"{tmp_path}/batch=earlier-run"]
    remaining_batches = sorted(
        path.name.partition("-")[0] for path in tmp_path.iterdir()
    )
    assert remaining_batches == ["batch=compacted", "batch=earlier", "batch=meanwhile"]
    assert collect_tuples(store.read(spark), "id", "nationality") == [
        (uuid(1), "FR"),
        (uuid(2), "CH"),
    ]
