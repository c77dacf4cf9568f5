"""Check that every job with a SQL definition matches that query's result in DuckDB."""

import inspect
from pathlib import Path

from rollbook.definitions import get_job_sql
from rollbook.jobs import JOBS
from tests.support.results import assert_same_rows, run_reference_sql
from tests.support.runs import parametrize_job_runs

JOBS_WITH_DEFINITIONS = [job for job in JOBS.values() if get_job_sql(job)]


@parametrize_job_runs(*JOBS_WITH_DEFINITIONS)
def test_result_matches_reference_sql(run):
    assert_same_rows(run.result, run_reference_sql(run.job, run.data_dir))


@parametrize_job_runs(*JOBS.values(), on=["sample", "odd"])
def test_every_job_returns_rows_on_test_datasets(run):
    assert run.result.num_rows > 0


@parametrize_job_runs(*JOBS.values(), on=["odd"])
def test_job_docstring_lists_all_outputs(run):
    assert all(
        f"``{path.stem}``" in run.job.__doc__ for path in run.output_dir.iterdir()
    )


def test_every_sql_file_belongs_to_a_job():
    job_dirs = {Path(inspect.getfile(job)).parent for job in JOBS.values()}
    sql_names = {
        path.stem for job_dir in job_dirs for path in job_dir.glob("sql/*.sql")
    }
    assert sql_names == {job.__name__ for job in JOBS_WITH_DEFINITIONS}
