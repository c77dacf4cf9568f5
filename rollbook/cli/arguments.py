"""Command-line argument definitions."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date

from rollbook.cli import commands
from rollbook.jobs import JOBS, LIVE_VIEWS, summary
from rollbook.settings import AGE_MODES, HASH_SCHEMES, Hashing, Settings
from rollbook.sources.locations import open_documents, open_profiles, open_topic


def _location_options(opener: Callable[[str], object], uri_formats: str) -> dict:
    """Return argparse options for a topic or store location, given as a URI or a directory."""

    def parse_location(location: str) -> object:
        try:
            return opener(location)
        except ValueError as exc:
            raise ArgumentTypeError(str(exc)) from exc

    return {"type": parse_location, "help": f"{uri_formats}, or a folder"}


_TOPIC_OPTIONS = _location_options(open_topic, "kafka://host:port/topic")
_PROFILE_STORE_OPTIONS = _location_options(
    open_profiles, "cassandra://host/keyspace/table, catalog://namespace/table"
)
_DOCUMENT_STORE_OPTIONS = _location_options(
    open_documents, "mongodb://host/database/collection"
)
_INTERVAL_HELP = "keep running with a batch this often, such as '30 seconds'; else stop when caught up"
_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the subcommand's handler as ``action``."""
    parser = ArgumentParser(
        prog="rollbook", description="User-profile pipelines on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary(action), description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    publish = add_command("publish", commands.publish)
    publish.add_argument(
        "--source", required=True, help="Parquet table of fetched responses"
    )
    publish.add_argument("--topic", required=True, **_TOPIC_OPTIONS)
    publish.add_argument(
        "--checkpoint", help="shared folder that remembers the published files"
    )
    publish.add_argument("--interval", help=f"with --checkpoint: {_INTERVAL_HELP}")

    ingest = add_command("ingest", commands.ingest)
    ingest.add_argument("--source", required=True, **_TOPIC_OPTIONS)
    ingest.add_argument("--profiles", **_PROFILE_STORE_OPTIONS)
    ingest.add_argument("--documents", **_DOCUMENT_STORE_OPTIONS)
    ingest.add_argument(
        "--checkpoint", required=True, help="shared folder for the saved progress"
    )
    ingest.add_argument("--interval", help=_INTERVAL_HELP)
    _add_settings_arguments(ingest)

    backfill = add_command("backfill", commands.backfill)
    backfill.add_argument("--source", required=True, **_TOPIC_OPTIONS)
    backfill.add_argument(
        "--output", required=True, help="folder for the table of clean records"
    )
    backfill.add_argument(
        "--first-day", help="first UTC day to write; else the oldest", **_DATE_OPTIONS
    )
    backfill.add_argument(
        "--last-day", help="last UTC day to write; else the newest", **_DATE_OPTIONS
    )
    _add_settings_arguments(backfill)

    dashboard = add_command("dashboard", commands.dashboard)
    dashboard.add_argument("--documents", required=True, **_DOCUMENT_STORE_OPTIONS)
    dashboard.add_argument(
        "--output", required=True, help="folder for the report tables"
    )

    follow = add_command("follow", commands.follow)
    _add_view_arguments(follow)
    follow.add_argument("--interval", help=_INTERVAL_HELP)

    show = add_command("show", commands.show)
    _add_view_arguments(show)
    show.add_argument(
        "--export", help="folder in which to write the whole result as a table"
    )

    snapshot = add_command("snapshot", commands.snapshot)
    snapshot.add_argument("--source", **_TOPIC_OPTIONS)
    snapshot.add_argument("--profiles", **_PROFILE_STORE_OPTIONS)
    snapshot.add_argument("--documents", **_DOCUMENT_STORE_OPTIONS)
    snapshot.add_argument("--output", required=True, help="new folder for the tables")

    compact = add_command("compact", commands.compact)
    compact.add_argument(
        "--profiles", required=True, help="folder of the profile table"
    )

    run = add_command("run", commands.run)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="see 'rollbook jobs'")
    run.add_argument(
        "--tables", required=True, help="folder of the Parquet tables to read"
    )
    run.add_argument(
        "--output", help="folder for all that is written; else the result is shown"
    )
    _add_job_parameters(run)
    _add_settings_arguments(run)

    jobs = add_command("jobs", commands.jobs)
    jobs.add_argument(
        "job", nargs="?", choices=JOBS, metavar="JOB", help="the one to describe"
    )
    return parser


def _add_view_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("view", choices=LIVE_VIEWS)
    parser.add_argument("--source", required=True, **_TOPIC_OPTIONS)
    parser.add_argument(
        "--output", required=True, help="shared folder for state and result"
    )
    parser.add_argument_group("for new-profiles").add_argument(
        "--profiles", **_PROFILE_STORE_OPTIONS
    )
    alerts_group = parser.add_argument_group("for erasure-alerts")
    alerts_group.add_argument("--requests", help="folder of privacy requests")
    _add_job_parameters(parser)
    _add_settings_arguments(parser)


def _add_settings_arguments(parser: ArgumentParser) -> None:
    rules = parser.add_argument_group("who is accepted")
    rules.add_argument(
        "--as-of", help="day on which ages are computed; else today", **_DATE_OPTIONS
    )
    rules.add_argument("--min-age", type=int, default=Settings.min_age)
    rules.add_argument("--age-mode", choices=AGE_MODES, default=Settings.age_mode)
    rules.add_argument(
        "--all-results", action="store_true", help="read each profile of a message"
    )
    rules.add_argument(
        "--uuid-only", action="store_true", help="drop ids that are not UUIDs"
    )

    hashing = parser.add_argument_group("how contact data is hashed")
    hashing.add_argument("--hash-scheme", choices=HASH_SCHEMES, default=Hashing.scheme)
    hashing.add_argument(
        "--hash-cost", type=int, default=Hashing.cost, help="a power of two"
    )
    hashing.add_argument(
        "--hash-columns", nargs="+", default=Hashing.columns, metavar="COLUMN"
    )


def _add_job_parameters(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's own parameters, as JSON or plain text",
    )


def _parse_parameter(assignment: str) -> tuple[str, object]:
    name, separator, raw_value = assignment.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{assignment!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value
