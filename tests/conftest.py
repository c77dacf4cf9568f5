"""Shared fixtures for Spark sessions, test data directories and job runs."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.settings import SESSION_SETTINGS
from tests.support import odd_tables, rows
from tests.support.runs import (
    LARGE_DATA_SPARK_CONF,
    run_job,
    session_with,
    run_concurrently,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        # Use an unusual time zone to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark):
    """Return a session that plans small inputs the way it would plan large ones."""
    return session_with(spark, LARGE_DATA_SPARK_CONF)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, spark):
    """Return a session parametrized with ANSI mode enabled and disabled."""
    return session_with(spark, {"spark.sql.ansi.enabled": request.param})


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(tables_root) -> Path:
    return tables_root / "sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_root) -> Path:
    return tables_root / "sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    return rows.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return rows.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(rows.SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def job_runs(request, spark, tmp_path_factory):
    """Run each distinct (job, dataset) pair required by the selected tests once."""
    selected_tests = [
        item for item in request.session.items if "run" in item.fixturenames
    ]
    tasks = {}
    for job, dataset in dict.fromkeys(
        item.callspec.params["run"] for item in selected_tests
    ):
        session = session_with(spark, LARGE_DATA_SPARK_CONF if dataset == "odd" else {})
        data_dir = request.getfixturevalue(f"{dataset}_dir")
        output_dir = tmp_path_factory.mktemp(job.__name__)
        tasks[job, dataset] = partial(run_job, session, job, data_dir, output_dir)
    return run_concurrently(tasks)


@pytest.fixture
def run(request, job_runs):
    """Return the completed job run that the test selected with ``parametrize_job_runs``."""
    return job_runs[request.param].result()
