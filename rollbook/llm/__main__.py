"""Run a corpus job over a directory of tables: ``python -m rollbook.llm JOB --tables DIR``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollbook.llm.queries import CORPUS_JOBS
from rollbook.settings import SESSION_SETTINGS
from rollbook.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its result, or write it to a table named after the job."""
    parser = ArgumentParser(
        prog="python -m rollbook.llm", description="Corpus jobs on Spark."
    )
    parser.add_argument("job", choices=CORPUS_JOBS)
    parser.add_argument(
        "--tables", required=True, help="folder of the Parquet tables to read"
    )
    parser.add_argument("--output", help="folder for the result; else it is shown")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"rollbook {args.job}").config(
        map=SESSION_SETTINGS
    )
    result = CORPUS_JOBS[args.job](builder.getOrCreate(), args.tables)
    if args.output:
        write_table(result, args.output, args.job)
    else:
        result.show()


if __name__ == "__main__":
    main()
