"""Alerts for profiles that reappear on the topic shortly after an erasure request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    period_number,
)
from rollbook.functions.fields import normalize_text
from rollbook.operators.copies import deduplicate_within_batches
from rollbook.operators.joins import find_hot_keys, sample_for_skew, with_salt
from rollbook.operators.profiles import accepted_profiles
from rollbook.plans.privacy.erasure import filter_erasure_requests
from rollbook.schemas import MESSAGE_SCHEMA, MESSAGE_KEY, PRIVACY_REQUEST_SCHEMA
from rollbook.settings import SAMPLE_SETTINGS, Settings
from rollbook.sources.tables import (
    is_table_committed,
    resolve_output_folder,
    read_table,
    stream_parquet,
    table_path,
    write_table,
)
from rollbook.sources.topics import open_archived_topic
from rollbook.streaming.runner import StreamJob, publish_rows

# Each period spans this many watch windows, so few requests need state in two periods.
_WATCHES_PER_PERIOD = 4

_SUBJECT_KEY = ["profile_id"]


def erasure_alerts_job(
    messages: DataFrame,
    requests: DataFrame,
    folder: str,
    settings: Settings,
    watch_hours: int = 168,
    backlog: DataFrame | None = None,
) -> StreamJob:
    """Append one alert per erasure request and matching accepted message in its watch window.

    This is a stream-stream join: either side may arrive first, so both are buffered in state. The
    join key is the profile id, a time period and a salt, so a request is compared only with
    messages close to it in time. ``watch_hours`` must not change for an existing checkpoint.

    Args:
        backlog: Historical messages used to detect skew. Hot ids get up to one salt value per
            task, and only their requests are replicated. The salts are computed on the first run
            and persisted.
    """
    hot_keys = _load_or_create_hot_key_salts(
        messages.sparkSession, backlog, folder, settings
    )
    watch_micros = watch_hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    period_seconds = watch_hours * SECONDS_PER_HOUR * _WATCHES_PER_PERIOD

    events = accepted_profiles(messages, settings, []).select(
        normalize_text("id").alias("profile_id"), *MESSAGE_KEY, "msg_time"
    )
    events = with_salt(
        deduplicate_within_batches(events, MESSAGE_KEY),
        _SUBJECT_KEY,
        hot_keys,
        F.hash(*MESSAGE_KEY),
    )
    events = events.withColumn("period", period_number("msg_time", period_seconds))

    watch_end = F.timestamp_micros(F.unix_micros("requested_at") + watch_micros)
    periods = F.sequence(
        period_number("requested_at", period_seconds),
        period_number(watch_end, period_seconds),
    )
    salted_requests = with_salt(
        deduplicate_within_batches(filter_erasure_requests(requests), ["request_id"]),
        _SUBJECT_KEY,
        hot_keys,
        None,
    )
    salted_requests = salted_requests.withColumn("period", F.explode(periods))

    delay_micros = micros_between("requested_at", "msg_time")
    delay_seconds = F.floor(delay_micros / MICROS_PER_SECOND).alias("delay_seconds")
    alerts = (
        events.join(salted_requests, ["profile_id", "period", "_lane"])
        .filter(delay_micros.between(0, watch_micros))
        .select("request_id", *MESSAGE_KEY, "profile_id", delay_seconds)
        .dropDuplicates(["request_id", *MESSAGE_KEY])
    )
    return publish_rows(alerts, folder, "erasure_alerts")


def stream_messages_after_erasure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = SAMPLE_SETTINGS,
) -> DataFrame:
    """Alert on profiles that reappear on the topic within a week of an erasure request.

    Streams ``profile_messages`` and ``privacy_requests``, stores state in ``checkpoint`` and
    ``lanes``, and appends to ``erasure_alerts``. Returns one row per request and accepted message,
    with the ``delay_seconds`` between them. Id matching ignores case and surrounding spaces.
    """
    topic = open_archived_topic(data_dir)
    requests = stream_parquet(
        spark, table_path(data_dir, "privacy_requests"), PRIVACY_REQUEST_SCHEMA
    )
    folder = resolve_output_folder(spark, data_dir, output_dir)
    messages = topic.stream(spark)
    backlog = topic.read(spark)
    return erasure_alerts_job(
        messages, requests, folder, settings, backlog=backlog
    ).catch_up()


def _load_or_create_hot_key_salts(
    spark: SparkSession, backlog: DataFrame | None, folder: str, settings: Settings
) -> DataFrame:
    """Load or create the hot-key salts. State is keyed by salt, so they must survive restarts."""
    if not is_table_committed(spark, folder, "lanes"):
        sample = (
            spark.createDataFrame([], MESSAGE_SCHEMA)
            if backlog is None
            else sample_for_skew(backlog)
        )
        profile_ids = accepted_profiles(sample, settings, []).select(
            normalize_text("id").alias("profile_id")
        )
        write_table(find_hot_keys(profile_ids, _SUBJECT_KEY), folder, "lanes")
    return read_table(spark, folder, "lanes")
