"""Check job results against pure-Python reference implementations."""

from collections import Counter

from rollbook.jobs import JOBS
from tests.support import expected
from tests.support.results import comparable
from tests.support.runs import parametrize_job_runs


@parametrize_job_runs(*(job for name, job in JOBS.items() if hasattr(expected, name)))
def test_result_matches_python_reference(run):
    actual_rows = Counter(tuple(map(comparable, row.values())) for row in run.rows)
    expected_rows = Counter(
        tuple(map(comparable, row))
        for row in getattr(expected, run.job.__name__)(run.given)
    )
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
