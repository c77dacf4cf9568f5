"""Handlers for the CLI subcommands."""

from __future__ import annotations

import inspect
import json
import shlex
from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import SparkSession

from rollbook.jobs import JOBS, LIVE_VIEWS, summary
from rollbook.plans.ingest.backfill import backfill_days
from rollbook.plans.ingest.producer import publish_responses
from rollbook.plans.ingest.snapshot import take_snapshot
from rollbook.plans.reports.dashboard import write_dashboard
from rollbook.schemas import PRIVACY_REQUEST_SCHEMA
from rollbook.settings import SESSION_SETTINGS, Hashing, Settings
from rollbook.sources.databases import CassandraProfiles
from rollbook.sources.stores import open_profile_file_store
from rollbook.sources.tables import stream_parquet, write_table
from rollbook.streaming.end_to_end import create_publish_job
from rollbook.streaming.ingest import (
    create_document_sink,
    create_ingest_job,
    create_profile_sink,
)
from rollbook.streaming.runner import StreamJob

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir", "settings")


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def publish(args: Namespace) -> None:
    """Publish fetched responses to the topic, skipping the empty ones."""
    if args.checkpoint:
        create_publish_job(
            _get_spark_session(args), args.source, args.topic, args.checkpoint
        ).run(args.interval)
    elif args.interval:
        raise UsageError("--interval needs a --checkpoint")
    else:
        publish_responses(
            _get_spark_session(args).read.parquet(args.source), args.topic
        )


def ingest(args: Namespace) -> None:
    """Stream the topic into the profile table and the analytics collection."""
    settings, sinks = _build_settings(args), []
    if args.profiles:
        is_cassandra = isinstance(args.profiles, CassandraProfiles)
        store = (
            replace(args.profiles, uuid_key=args.uuid_only)
            if is_cassandra
            else args.profiles
        )
        sinks.append(create_profile_sink(store, settings.hashing))
    if args.documents:
        sinks.append(create_document_sink(args.documents))
    if not sinks:
        raise UsageError("name a store with --profiles, --documents or both")
    messages = args.source.stream(_get_spark_session(args))
    create_ingest_job(messages, sinks, args.checkpoint, settings).run(args.interval)


def backfill(args: Namespace) -> None:
    """Backfill clean, hashed records from archived messages, overwriting only the affected days."""
    settings = _build_settings(args)
    messages = args.source.read(_get_spark_session(args))
    backfill_days(messages, args.output, settings, args.first_day, args.last_day)


def dashboard(args: Namespace) -> None:
    """Write the dashboard's three tables from one snapshot of the analytics collection."""
    write_dashboard(args.documents.read(_get_spark_session(args)), args.output)


def follow(args: Namespace) -> None:
    """Run a streaming report, monitor or filter over the topic."""
    _build_live_view(args).run(args.interval)


def show(args: Namespace) -> None:
    """Show or export the current output of a 'follow' run with the same arguments."""
    result = _build_live_view(args).result()
    if args.export:
        write_table(result, args.export, args.view)
    else:
        result.show()


def snapshot(args: Namespace) -> None:
    """Snapshot the topic and stores into a directory of tables for use with 'run'."""
    if not (args.source or args.profiles or args.documents):
        raise UsageError("name what to copy with --source, --profiles or --documents")
    take_snapshot(
        _get_spark_session(args),
        args.output,
        args.source,
        args.profiles,
        args.documents,
    )


def compact(args: Namespace) -> None:
    """Compact a profile store's batches into one and print the directories safe to delete."""
    for obsolete_dir in open_profile_file_store(args.profiles).compact(
        _get_spark_session(args)
    ):
        print(obsolete_dir)


def run(args: Namespace) -> None:
    """Run a job over a directory of tables."""
    optional_kwargs = {"output_dir": args.output, "settings": _build_settings(args)}
    result = _call_job(
        JOBS[args.job],
        [_get_spark_session(args), args.tables],
        optional_kwargs,
        dict(args.parameters),
    )
    if args.output:
        write_table(result, args.output, args.job)
    else:
        result.show()


def jobs(args: Namespace) -> None:
    """List the jobs available to 'run', or describe one job and its parameters."""
    if args.job:
        print(inspect.getdoc(JOBS[args.job]))
        for name, parameter in inspect.signature(JOBS[args.job]).parameters.items():
            if name not in _COMMON_PARAMETERS:
                print(f"  --set {name}={shlex.quote(json.dumps(parameter.default))}")
    else:
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:{width}}  {summary(job)}")


def _get_spark_session(args: Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"rollbook {args.command}")
    return builder.config(map=SESSION_SETTINGS).getOrCreate()


def _build_live_view(args: Namespace) -> StreamJob:
    settings = _build_settings(args)
    spark = _get_spark_session(args)
    optional_kwargs = {"folder": args.output, "settings": settings}
    if args.profiles:
        optional_kwargs["profiles"] = args.profiles.read(spark)
    if args.requests:
        optional_kwargs["requests"] = stream_parquet(
            spark, args.requests, PRIVACY_REQUEST_SCHEMA
        )
        optional_kwargs["backlog"] = args.source.read(spark)
    messages = args.source.stream(spark)
    return _call_job(
        LIVE_VIEWS[args.view], [messages], optional_kwargs, dict(args.parameters)
    )


def _build_settings(args: Namespace) -> Settings:
    try:
        hashing = Hashing(args.hash_scheme, args.hash_cost, tuple(args.hash_columns))
    except ValueError as exc:
        raise UsageError(str(exc)) from exc
    return Settings(
        as_of=args.as_of,
        min_age=args.min_age,
        age_mode=args.age_mode,
        all_results=args.all_results,
        uuid_only=args.uuid_only,
        hashing=hashing,
    )


def _call_job(job: Callable, inputs: list, optional_kwargs: dict, user_kwargs: dict):
    """Call a job with all ``user_kwargs`` and any ``optional_kwargs`` its signature accepts."""
    signature = inspect.signature(job)
    accepted_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in signature.parameters
    }
    try:
        bound = signature.bind(*inputs, **accepted_kwargs, **user_kwargs)
    except TypeError as exc:
        raise UsageError(f"{job.__name__}: {exc}") from exc
    return job(*bound.args, **bound.kwargs)
