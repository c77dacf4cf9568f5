"""User-level streaming views: distinct user counts, new profiles and sessions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import MICROS_PER_SECOND, micros_between, period_number
from rollbook.operators.aggregates import truncated_mean
from rollbook.operators.joins import prefilter_by_keys
from rollbook.operators.profiles import accepted_profiles
from rollbook.schemas import VERSION_ORDER
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources import files
from rollbook.sources.buckets import ensure_bucketed_table
from rollbook.sources.scratch import cached
from rollbook.sources.tables import resolve_output_folder, read_table
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.changes import ChangeLog, sum_by_key, keep_latest_by_key
from rollbook.streaming.runner import (
    StreamJob,
    create_checkpointed_writer,
    is_new_group,
    publish_changes,
    open_report_store,
    with_batch_number,
)

_DEMOGRAPHIC_COLUMNS = ("nationality", "gender", "age")

# Batches with at most this many ids push down an id filter to prune buckets and pages.
_SMALL_ID_SET_THRESHOLD = 1000


def people_counts_job(
    messages: DataFrame, folder: str, settings: Settings
) -> StreamJob:
    """Count distinct ids by the nationality and gender of their latest accepted message.

    Streaming state holds each id's current demographics, and each batch applies count deltas only
    for the ids it contains. An id's previous demographics are also available from state unless
    they have ever changed, so only those few ids are logged and looked up. Each batch depends only
    on earlier batches, so retries are idempotent.
    """
    spark = messages.sparkSession
    user_states = _summarize_versions(
        accepted_profiles(messages, settings, _DEMOGRAPHIC_COLUMNS)
    )
    counts_template = _sum_user_deltas(user_states.withColumn("step", F.lit(1)))
    merge_counts = sum_by_key(_DEMOGRAPHIC_COLUMNS, F.sum("people").alias("people"))
    counts_log = ChangeLog(
        spark, files.child(folder, "head_counts"), counts_template.schema, merge_counts
    )
    demographics_schema = user_states.select("id", "traits").schema
    demographics_log = ChangeLog(
        spark,
        files.child(folder, "movers"),
        demographics_schema,
        keep_latest_by_key(["id"]),
    )
    report_store = open_report_store(
        spark, folder, _build_user_report(counts_template).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.filter(F.col("is_new") | F.col("has_varied"))
        ) as changed_users:
            deltas = changed_users.select("traits", F.lit(1).alias("step"))
            if batch_id > 0:
                deltas = deltas.unionByName(
                    _build_retractions(changed_users, demographics_log, batch_id)
                )
            counts_log.write(_sum_user_deltas(deltas), batch_id)
            demographics_log.write(changed_users.filter("has_varied"), batch_id)
        report_store.write(
            _build_user_report(counts_log.entries(batch_id)), str(batch_id)
        )

    writer = create_checkpointed_writer(user_states, folder, "update").foreachBatch(
        write_batch
    )
    return StreamJob(
        spark, writer, lambda: report_store.read(spark).filter(F.col("people") > 0)
    )


def new_profiles_job(
    messages: DataFrame, profiles: DataFrame, folder: str, settings: Settings
) -> StreamJob:
    """List accepted ids missing from a static profile table, with their earliest attributes.

    Messages are aggregated to one row per id before the anti join, so a hot id is looked up once.
    The table's ids are bucketed once to avoid shuffling them in every batch.
    """
    spark = messages.sparkSession
    earliest = F.min_by(F.struct("nationality", "age"), F.struct(*VERSION_ORDER))
    user_activity = (
        accepted_profiles(messages, settings, ["nationality"])
        .groupBy("id")
        .agg(
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
            F.count("*").alias("messages"),
            earliest.alias("earliest"),
        )
        .select("id", "first_seen", "last_seen", "messages", "earliest.*")
    )
    change_log = ChangeLog(
        spark,
        files.child(folder, "changes"),
        user_activity.schema,
        keep_latest_by_key(["id"]),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        known_ids = ensure_bucketed_table(
            profiles.select("id"), files.child(folder, "known_ids")
        )
        with cached(batch_df):
            ids = [
                row.id
                for row in batch_df.select("id").take(_SMALL_ID_SET_THRESHOLD + 1)
            ]
            known_ids = (
                known_ids.filter(F.col("id").isin(ids))
                if len(ids) <= _SMALL_ID_SET_THRESHOLD
                else known_ids
            )
            change_log.write(
                batch_df.join(known_ids.hint("merge"), "id", "left_anti"), batch_id
            )

    writer = create_checkpointed_writer(user_activity, folder, "update").foreachBatch(
        write_batch
    )
    return StreamJob(spark, writer, change_log.read)


def sessions_job(
    messages: DataFrame, folder: str, settings: Settings, gap_seconds: int = 1800
) -> StreamJob:
    """Sessionize each id's accepted messages, splitting on inactivity longer than ``gap_seconds``.

    State holds one span per id and time slot. Slots are ``gap_seconds`` long, so messages in one
    slot always share a session. Spans are merged at read time, so a late message can merge two
    sessions without a retraction, and even a hot id has only one row per slot.
    """
    spans = (
        accepted_profiles(messages, settings, [])
        .groupBy("id", period_number("msg_time", gap_seconds).alias("slot"))
        .agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            F.count("*").alias("messages"),
        )
    )
    job = publish_changes(spans, ["id", "slot"], folder)
    return replace(job, result=lambda: _merge_session_spans(job.result(), gap_seconds))


def live_people_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and count distinct users by their current nationality and gender.

    Streams ``profile_messages``, stores state in ``checkpoint``, ``head_counts`` and ``movers``,
    and publishes to ``report``. Returns each group's current ``people`` count and truncated mean
    age.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return people_counts_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()


def stream_new_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and list the users missing from the profile table.

    Streams ``profile_messages`` against ``stored_profiles``, stores state in ``checkpoint`` and
    ``known_ids``, and publishes to ``changes``. Returns one row per new id: its first and last seen
    times, its message count, and the nationality and age from its earliest message.
    """
    messages = open_archived_topic(data_dir).stream(spark)
    stored_profiles = read_table(spark, data_dir, "stored_profiles")
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return new_profiles_job(messages, stored_profiles, folder, settings).catch_up()


def stream_profile_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Stream the topic and group each user's messages into sessions.

    Streams ``profile_messages``, stores state in ``checkpoint`` and publishes to ``changes``.
    Returns one row per session, with its start time, end time and ``messages`` count. A session
    ends after more than 30 minutes of inactivity.
    """
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return sessions_job(
        open_archived_topic(data_dir).stream(spark), folder, settings
    ).catch_up()


def _summarize_versions(versions: DataFrame) -> DataFrame:
    """Return each id's latest and first-seen demographics, and whether it has changed or is new."""
    demographics = F.struct(*_DEMOGRAPHIC_COLUMNS)
    return (
        with_batch_number(versions)
        .groupBy("id")
        .agg(
            F.max_by(demographics, F.struct(*VERSION_ORDER)).alias("traits"),
            F.min_by(demographics, "batch_number").alias("first_traits"),
            (F.min(demographics) != F.max(demographics)).alias("has_varied"),
            is_new_group().alias("is_new"),
        )
    )


def _build_retractions(
    changed_users: DataFrame, demographics_log: ChangeLog, batch_id: int
) -> DataFrame:
    """Return a -1 delta for the group that each existing id belonged to before this batch."""
    existing_users = changed_users.filter(~F.col("is_new")).select("id", "first_traits")
    logged_demographics = demographics_log.fold(
        prefilter_by_keys(
            demographics_log.entries(batch_id - 1), existing_users.select("id")
        )
    )
    previous_demographics = F.coalesce("traits", "first_traits").alias("traits")
    return existing_users.join(logged_demographics, "id", "left").select(
        previous_demographics, F.lit(-1).alias("step")
    )


def _sum_user_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.select("traits.*", "step")
        .groupBy(*_DEMOGRAPHIC_COLUMNS)
        .agg(F.sum("step").alias("people"))
    )


def _build_user_report(user_counts: DataFrame) -> DataFrame:
    """Compute the user count and mean age by nationality and gender.

    Zero-count groups are kept because an empty result would not overwrite the previous report.
    """
    groups = user_counts.dropna(subset=["nationality", "gender"]).groupBy(
        "nationality", "gender"
    )
    average_age = truncated_mean(F.col("age"), weight="people")
    return groups.agg(F.sum("people").alias("people"), average_age.alias("average_age"))


def _merge_session_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    user_window = Window.partitionBy("id").orderBy("slot")
    idle_micros = micros_between(F.lag("last_time").over(user_window), "first_time")
    return (
        spans.withColumn("after_gap", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("session", F.count_if("after_gap").over(user_window))
        .groupBy("id", "session")
        .agg(
            F.min("first_time").alias("session_start"),
            F.max("last_time").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
