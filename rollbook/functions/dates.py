"""Date and age expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365

_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any time or zone; null if missing or invalid."""
    return F.regexp_extract(text, _DATE_PREFIX_PATTERN, 0).try_cast("date")


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(period_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def today(as_of: date | None) -> Column:
    """Return ``as_of`` if set, otherwise the current UTC date, re-evaluated per micro-batch."""
    return utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)


def days_since(day: Column, as_of: date | None) -> Column:
    """Return the number of days from ``day`` to ``as_of``; negative if ``day`` is later."""
    return F.datediff(today(as_of), day)


def age_years(
    birth_date: Column, as_of: date | None = None, mode: str = "rounded"
) -> Column:
    """Compute the age in years on ``as_of`` from ``birth_date``.

    The ``rounded`` age reaches 18 at about seventeen and a half. Use ``calendar``, the number of
    completed years, for legal age limits.
    """
    if mode == "rounded":
        return F.rint(days_since(birth_date, as_of) / DAYS_PER_YEAR).cast("int")
    if mode == "calendar":
        years = F.year(today(as_of)) - F.year(birth_date)
        return years - (anniversary(birth_date, years) > today(as_of)).cast("int")
    raise ValueError(f"unknown age mode {mode!r}")


def anniversary(day: Column, years: Column | int) -> Column:
    """Add ``years`` to a date; 29 February maps to 1 March in non-leap years."""
    return F.date_add(
        F.add_months(F.trunc(day, "month"), years * 12), F.dayofmonth(day) - 1
    )
