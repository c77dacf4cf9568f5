"""Column expressions derived from profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UUID_PATTERN = r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"


def full_name(first: Column, last: Column) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return F.concat(first, F.lit(" "), last)


def full_address(*parts: Column) -> Column:
    """Concatenate address parts with commas; null if any is null, to avoid an incorrect address."""
    delimited_parts = [
        item for part in parts for item in (F.lit(", "), part.cast("string"))
    ]
    return F.concat(*delimited_parts[1:])


def email_domain(email: Column) -> Column:
    """Extract the text after the first ``@``, up to the next ``@`` or the end; null without one."""
    return F.get(F.split(email, "@"), 1)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return F.lower(F.trim(text))


def is_uuid(text: Column) -> Column:
    """Check whether the entire string matches the 8-4-4-4-12 hex format, ignoring case."""
    return text.rlike(_UUID_PATTERN)


def age_band(age: Column, width: int = 10) -> Column:
    """Round an age down to a multiple of ``width``."""
    return F.try_subtract(age, F.pmod(age, F.lit(width)))


def registration_year(registration_date: Column | str) -> Column:
    """Extract the year from an ISO registration date as a string, exactly as stored."""
    return F.substring(registration_date, 1, 4)


def object_id(timestamp: Column | str, suffix: Column) -> Column:
    """Build a 24-digit hex ObjectId from a timestamp in Unix seconds and a 64-bit integer suffix."""
    return F.format_string(
        "%08x%016x", F.pmod(F.unix_seconds(timestamp), F.lit(2**32)), suffix
    )


def object_id_timestamp(key: Column | str) -> Column:
    """Extract the timestamp from an ObjectId's first eight hex digits; null if they are missing."""
    hex_seconds = F.regexp_substr(key, F.lit("^[0-9a-fA-F]{8}"))
    return F.timestamp_seconds(F.conv(hex_seconds, 16, 10).cast("long"))
