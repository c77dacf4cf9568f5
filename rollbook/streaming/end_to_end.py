"""End-to-end pipeline from fetched API responses to the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.ingest.producer import publish_responses
from rollbook.plans.reports.dashboard import write_dashboard
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources import files
from rollbook.sources.tables import resolve_output_folder, stream_parquet, table_path
from rollbook.sources.topics import Topic, open_archived_topic
from rollbook.streaming.ingest import ingest_into_folder
from rollbook.streaming.runner import StreamJob


def create_publish_job(
    spark: SparkSession, path: str, topic: Topic, checkpoint_dir: str
) -> StreamJob:
    """Create a job that streams a Parquet table of responses to a topic, keeping all fields.

    Delivery is at-least-once: a batch that fails partway through is sent again.
    """
    responses_df = stream_parquet(spark, path, spark.read.parquet(path).schema)
    writer = responses_df.writeStream.foreachBatch(
        lambda batch_df, _: publish_responses(batch_df, topic)
    )
    writer = writer.option("checkpointLocation", str(checkpoint_dir))
    return StreamJob(spark, writer, lambda: topic.read(spark))


def responses_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Publish fetched responses, ingest them into both stores, and build the dashboard reports.

    Streams ``api_responses`` to ``profile_messages`` and then to ``profiles`` and ``documents``.
    Progress is checkpointed in ``producer_checkpoint`` and ``checkpoint``, so a rerun with the same
    output directory processes only new responses. Returns the union of ``nationality_gender``,
    ``average_age`` and ``email_domain``, with a ``report`` column identifying each row's table.
    """
    resolved_output_dir = resolve_output_folder(spark, data_dir, output_dir)
    topic = open_archived_topic(resolved_output_dir)
    checkpoint_dir = files.child(resolved_output_dir, "producer_checkpoint")
    create_publish_job(
        spark, table_path(data_dir, "api_responses"), topic, checkpoint_dir
    ).run()
    _, document_store = ingest_into_folder(
        topic.stream(spark), resolved_output_dir, settings
    )
    return write_dashboard(document_store.read(spark), resolved_output_dir)
