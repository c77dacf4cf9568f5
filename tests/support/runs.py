"""Helpers for running jobs and inspecting their inputs, outputs and results."""

from __future__ import annotations

import inspect
import os
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rollbook.operators.joins import BROADCAST_LIMIT_SETTING
from tests.support.rows import read_rows

# Simulate large inputs by disabling broadcast joins and shuffle partition coalescing.
LARGE_DATA_SPARK_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@dataclass(frozen=True)
class Run:
    """A completed job run."""

    job: Callable
    data_dir: Path
    output_dir: Path
    result: pa.Table

    @property
    def rows(self) -> list[dict]:
        """The rows that the job returned."""
        return self.result.to_pylist()

    def given(self, table: str) -> list[dict]:
        """Read the rows of an input table."""
        return read_rows(self.data_dir / f"{table}.parquet")

    def written(self, name: str) -> list[dict]:
        """Read the rows of a Parquet dataset written by the job."""
        return read_rows(self.output_dir / name)


def parametrize_job_runs(
    *jobs: Callable, on: Sequence[str] = ("sample", "odd", "empty")
):
    """Parametrize the ``run`` fixture with every combination of job and named dataset."""
    cases = [(job, dataset) for job in jobs for dataset in on]
    case_ids = [f"{job.__name__}-{dataset}" for job, dataset in cases]
    return pytest.mark.parametrize("run", cases, ids=case_ids, indirect=True)


def run_job(
    spark: SparkSession, job: Callable, data_dir: Path, output_dir: Path
) -> Run:
    """Run a job to completion, passing ``output_dir`` if the job accepts it."""
    accepts_output_dir = "output_dir" in inspect.signature(job).parameters
    result_df = job(
        spark,
        str(data_dir),
        **({"output_dir": str(output_dir)} if accepts_output_dir else {}),
    )
    return Run(job, data_dir, output_dir, result_df.toArrow())


def session_with(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create an isolated session so the given settings do not affect other tests."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def run_concurrently(tasks: Mapping[object, Callable]) -> dict[object, Future]:
    """Run tasks to completion in parallel, since small jobs are dominated by single-core planning."""
    with ThreadPoolExecutor(min(os.cpu_count(), 6)) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}
