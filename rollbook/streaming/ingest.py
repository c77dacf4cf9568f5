"""The main job: ingest the topic into the profile table and the analytics collection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.profiles import accepted_profiles, analytics_view
from rollbook.operators.protect import hash_latest_profiles
from rollbook.schemas import DOCUMENT_COLUMNS, PROFILE_COLUMNS, VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Hashing, Settings
from rollbook.sources import files
from rollbook.sources.scratch import cached
from rollbook.sources.stores import (
    DocumentStore,
    KeyedFileStore,
    Store,
    open_document_file_store,
    open_profile_file_store,
)
from rollbook.sources.tables import resolve_output_folder
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.runner import StreamJob, get_batch_name, has_state


@dataclass(frozen=True)
class Sink:
    """A target store, its required profile columns, and the transform applied before each write."""

    store: Store
    columns: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame]


def create_profile_sink(store: Store, hash_settings: Hashing) -> Sink:
    """Create a sink that upserts the latest version of each id, with contact data hashed."""
    return Sink(
        store,
        PROFILE_COLUMNS,
        lambda batch_df: hash_latest_profiles(batch_df, hash_settings),
    )


def create_document_sink(store: Store) -> Sink:
    """Create a sink that appends five low-risk fields of every accepted profile."""
    lineage_columns = ("topic", *VERSION_ORDER)
    return Sink(
        store,
        DOCUMENT_COLUMNS,
        lambda batch_df: analytics_view(batch_df, keep=lineage_columns),
    )


def create_ingest_job(
    messages: DataFrame, sinks: Sequence[Sink], checkpoint_dir: str, settings: Settings
) -> StreamJob:
    """Create a job that writes adult profiles with an id from a message stream to every sink.

    All sinks share one stream, so each message is parsed once, and a batch is committed only after
    every store has written it. If one write fails, the job fails, and a restart replays the same
    batch to all sinks. The job's result is the content of the first store.
    """
    spark = messages.sparkSession
    for sink in sinks:
        sink.store.create(spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_stateful = has_state(spark, checkpoint_dir)
        cache_context = cached if is_stateful or len(sinks) > 1 else nullcontext
        with cache_context(batch_df):
            if is_stateful:
                # Force evaluation so Spark commits state even if every store skips a retried batch.
                batch_df.count()
            for sink in sinks:
                sink.store.write(
                    sink.prepare(batch_df), get_batch_name(batch_df, batch_id)
                )

    columns = [name for sink in sinks for name in sink.columns]
    writer = accepted_profiles(messages, settings, columns).writeStream.foreachBatch(
        write_batch
    )
    writer = writer.option("checkpointLocation", str(checkpoint_dir))
    return StreamJob(spark, writer, lambda: sinks[0].store.read(spark))


def ingest_into_folder(
    messages: DataFrame, folder: str, settings: Settings
) -> tuple[KeyedFileStore, DocumentStore]:
    """Ingest available messages into a folder's ``profiles`` and ``documents``; return both."""
    profile_store = open_profile_file_store(files.child(folder, "profiles"))
    document_store = open_document_file_store(files.child(folder, "documents"))
    sinks = [
        create_profile_sink(profile_store, settings.hashing),
        create_document_sink(document_store),
    ]
    create_ingest_job(
        messages, sinks, files.child(folder, "checkpoint"), settings
    ).run()
    return profile_store, document_store


def ingest_profile_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic into both stores, and return the profile table.

    Streams ``profile_messages`` into ``profiles`` and ``documents``, and tracks progress in
    ``checkpoint``. Keeps the latest accepted message for each id, with phone and address hashed.
    """
    messages = open_archived_topic(data_dir).stream(spark)
    profile_store, _ = ingest_into_folder(
        messages, resolve_output_folder(spark, data_dir, output_dir), settings
    )
    return profile_store.read(spark)


def ingest_analytics_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic into the analytics collection only, and return the collection.

    Streams ``profile_messages`` into ``documents``, and tracks progress in ``checkpoint``. Appends
    a document for every accepted row, including redeliveries. Nothing is hashed because no contact
    data is read.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    sinks = [
        create_document_sink(open_document_file_store(files.child(folder, "documents")))
    ]
    messages = open_archived_topic(data_dir).stream(spark)
    return create_ingest_job(
        messages, sinks, files.child(folder, "checkpoint"), settings
    ).catch_up()


def ingest_all_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Ingest every profile in each message, and return each row with its source array position.

    Streams ``profile_messages`` into ``profiles`` and ``documents``, and tracks progress in
    ``checkpoint``. Returns one row per id. Within a message, a higher ``position`` is a newer
    version.
    """
    messages = open_archived_topic(data_dir).stream(spark)
    folder = resolve_output_folder(spark, data_dir, output_dir)
    profile_store, _ = ingest_into_folder(
        messages, folder, replace(settings, all_results=True)
    )
    output_columns = [
        "id",
        "position",
        "gender",
        "username",
        "email_domaine",
        "nationality",
        "age",
    ]
    return profile_store.read_versioned(spark).select(*output_columns)
