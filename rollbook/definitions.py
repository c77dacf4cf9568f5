"""Reference DuckDB SQL for job results, independent of the Spark implementation.

Each query is named after its job and stored in the ``sql`` directory next to the job's module. It
references tables by name and may use the shared CTEs in ``message_views.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or ``None`` for random, approximate or model-based jobs."""
    package = job.__module__.rpartition(".")[0]
    sql_path = package and resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not sql_path or not sql_path.is_file():
        return None
    views_sql = (resources.files("rollbook") / "message_views.sql").read_text("utf-8")
    return f"{views_sql}\nSELECT * FROM (\n{sql_path.read_text('utf-8')})"
