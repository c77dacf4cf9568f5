"""Tests for table directories and shared scratch storage."""

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from rollbook.plans.ingest.snapshot import take_snapshot
from rollbook.sources import files, scratch
from rollbook.sources.stores import open_profile_file_store
from rollbook.sources.tables import resolve_output_folder
from tests.support.rows import append_parquet_file, read_rows, uuid


def cluster_session(checkpoint_dir):
    session = Mock()
    session.conf = {"spark.checkpoint.dir": checkpoint_dir}
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_path_uses_configured_checkpoint_dir():
    session = cluster_session("hdfs:///shared")
    assert scratch.new_scratch_path(session, "step").startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(cluster_session(None))


def test_materialized_dataframe_reads_from_scratch_root(spark):
    materialized_df = scratch.materialize(spark.range(3))
    root = files.qualify_path(spark, scratch.get_scratch_root(spark))
    assert materialized_df.count() == 3
    assert {
        files.qualify_path(spark, path).startswith(root)
        for path in materialized_df.inputFiles()
    } == {True}


def test_output_dir_must_differ_from_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="must differ"):
        resolve_output_folder(spark, str(tmp_path), f"file://{tmp_path}/inner/..")


def test_snapshot_does_not_overwrite_existing_store(spark, tmp_path):
    path = append_parquet_file(tmp_path, "stored_profiles", [{"id": uuid(1)}])
    with pytest.raises(AnalysisException, match="already exists"):
        take_snapshot(spark, tmp_path, profiles=open_profile_file_store(path))
    assert len(read_rows(path)) == 1
