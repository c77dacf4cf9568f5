"""Parse raw messages into flat profiles. All steps are shuffle-free, for batch and streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import age_years, parse_date, utc_midnight
from rollbook.functions.fields import email_domain, full_address, full_name, is_uuid
from rollbook.functions.payloads import decode_payload, parse_envelope
from rollbook.schemas import (
    DECLARED_LEAVES,
    DOCUMENT_COLUMNS,
    PROFILE_COLUMNS,
    VERSION_ORDER,
    build_profile_schema,
)
from rollbook.settings import Settings

# Reasons for rejecting a message, in order of precedence.
REJECTION_REASONS = (
    "empty",
    "malformed",
    "no_profile",
    "no_id",
    "bad_birthday",
    "under_age",
)

# Maps each flat column to the nested profile fields it is derived from.
_SOURCE_FIELDS = {
    "id": ["login.uuid"],
    "gender": ["gender"],
    "fullname": ["name.first", "name.last"],
    "username": ["login.username"],
    "email_domaine": ["email"],
    "phone": ["phone"],
    "fulladdress": [
        field for field in DECLARED_LEAVES if field.startswith("location.")
    ],
    "nationality": ["nat"],
    "birthday": ["dob.date"],
    "age": ["dob.date"],
    "inscription": ["registered.date"],
    "email": ["email"],
    "supplied_age": ["dob.age"],
    "newsletter": ["consent.newsletter"],
    "terms": ["consent.terms"],
}
_DERIVED_COLUMN_BUILDERS = {
    "fullname": full_name,
    "email_domaine": email_domain,
    "fulladdress": full_address,
}


def drop_empty(messages: DataFrame) -> DataFrame:
    """Drop messages whose value is null or empty."""
    return messages.filter(F.length("msg_value") > 0)


def filter_by_date_range(
    messages: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter messages to an inclusive UTC date range. ``None`` leaves that end unbounded."""
    if start_date is not None:
        messages = messages.filter(F.col("msg_time") >= utc_midnight(F.lit(start_date)))
    if end_date is not None:
        messages = messages.filter(
            F.col("msg_time") < utc_midnight(F.date_add(F.lit(end_date), 1))
        )
    return messages


def with_envelope(
    messages: DataFrame, leaves: Iterable[str] = DECLARED_LEAVES
) -> DataFrame:
    """Add the parsed message as ``envelope``, reading only the given profile leaf fields."""
    # The generator blocks predicate pushdown, which would otherwise repeat the parse per filter.
    return messages.withColumn(
        "envelope", F.explode(F.array(_envelope_column(tuple(leaves))))
    )


def first_profile(results: Column | str) -> Column:
    """Return the first element of an array of profiles, or null if there is none."""
    return F.get(results, 0)


def explode_profiles(
    messages: DataFrame,
    leaves: Iterable[str] = DECLARED_LEAVES,
    all_results: bool = False,
) -> DataFrame:
    """Extract each message's first ``profile`` and ``position``, or all with ``all_results``."""
    results = F.col("envelope.results")
    exploded = F.posexplode(results if all_results else F.array(first_profile(results)))
    profiles = with_envelope(messages, leaves).select(
        *messages.columns, exploded.alias("position", "profile")
    )
    return profiles.filter(F.col("profile").isNotNull())


def flatten_profiles(
    df: DataFrame, settings: Settings, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Flatten the ``profile`` struct into top-level columns. String values are not normalized."""
    flat_cols = {name: _flat_column(name, settings) for name in dict.fromkeys(columns)}
    return df.withColumns(flat_cols).drop("profile")


def read_profiles(
    messages: DataFrame, settings: Settings, columns: Sequence[str]
) -> DataFrame:
    """Parse messages into flat profiles with source topic metadata, without validating them."""
    profiles = explode_profiles(
        messages, _get_source_fields(columns), settings.all_results
    )
    return flatten_profiles(
        profiles.select("topic", *VERSION_ORDER, "profile"), settings, columns
    )


def filter_valid_ids(profiles: DataFrame, uuid_only: bool = False) -> DataFrame:
    """Keep profiles with a non-null id. With ``uuid_only``, require a UUID and lowercase it."""
    return profiles.withColumn("id", _valid_id_or_null(uuid_only)).filter(
        F.col("id").isNotNull()
    )


def filter_by_min_age(profiles: DataFrame, min_age: int = 18) -> DataFrame:
    """Keep profiles with a known age of at least ``min_age``. There is no upper limit."""
    return profiles.filter(F.col("age") >= min_age)


def accepted_profiles(
    messages: DataFrame, settings: Settings, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Return unhashed profiles that pass the id and age checks, with source topic metadata.

    ``id`` and ``age`` are always included. Requesting fewer other columns makes parsing cheaper.
    """
    profiles = read_profiles(messages, settings, [*columns, "id", "age"])
    return filter_by_min_age(
        filter_valid_ids(profiles, settings.uuid_only), settings.min_age
    )


def with_rejection_reason(messages: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``id`` of each message's first profile and its rejection ``reason``, if any."""
    columns = ("id", "age")
    parsed = with_envelope(messages, _get_source_fields(columns))
    parsed = parsed.withColumn("profile", first_profile("envelope.results"))
    flattened = flatten_profiles(parsed, settings, columns)
    flattened = flattened.withColumn("id", _valid_id_or_null(settings.uuid_only))
    rejection_rules = {
        "empty": F.coalesce(F.length("msg_value"), F.lit(0)) == 0,
        "malformed": F.col("envelope").isNull(),
        "no_profile": first_profile("envelope.results").isNull(),
        "no_id": F.col("id").isNull(),
        "bad_birthday": F.col("age").isNull(),
        "under_age": F.col("age") < settings.min_age,
    }
    reason = F.coalesce(
        *(F.when(rejection_rules[name], name) for name in REJECTION_REASONS)
    )
    return flattened.select(*messages.columns, "id", reason.alias("reason"))


def analytics_view(profiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the five low-risk columns that reports need, plus any listed in ``keep``."""
    return profiles.select(*DOCUMENT_COLUMNS, *keep)


def filter_by_values(df: DataFrame, column: str, *values: str) -> DataFrame:
    """Keep rows where the column exactly matches one of the values."""
    return df.filter(F.col(column).isin(*values))


@lru_cache
def _envelope_column(leaves: tuple[str, ...]) -> Column:
    """Build the envelope parsing expression. Cached because it takes hundreds of JVM calls."""
    return parse_envelope(
        decode_payload(F.col("msg_value")), build_profile_schema(leaves)
    )


def _get_source_fields(columns: Iterable[str]) -> list[str]:
    return [field for name in columns for field in _SOURCE_FIELDS[name]]


def _flat_column(name: str, settings: Settings) -> Column:
    source_cols = [F.col(f"profile.{field}") for field in _SOURCE_FIELDS[name]]
    if name == "age":
        return age_years(parse_date(*source_cols), settings.as_of, settings.age_mode)
    return (
        _DERIVED_COLUMN_BUILDERS[name](*source_cols)
        if name in _DERIVED_COLUMN_BUILDERS
        else source_cols[0]
    )


def _valid_id_or_null(uuid_only: bool) -> Column:
    return F.when(is_uuid(F.col("id")), F.lower("id")) if uuid_only else F.col("id")
