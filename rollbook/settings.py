"""Deployment settings for profile validation and contact data hashing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from importlib.util import find_spec

AGE_MODES = ("rounded", "calendar")
HASH_SCHEMES = ("scrypt", "bcrypt")

# Spark session configuration applied by the CLI. None of these options affects results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark's default timestamp encoding has no statistics, so date filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two options let all steps and streams of a job share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


@dataclass(frozen=True)
class Hashing:
    """Settings for replacing sensitive columns with salted one-way hashes.

    Attributes:
        scheme: ``scrypt``, or ``bcrypt`` if that package is installed on every executor.
        cost: The work factor, a power of two: N for scrypt, the iteration count for bcrypt.
        columns: The columns to hash.
    """

    scheme: str = "scrypt"
    cost: int = 16384
    columns: tuple[str, ...] = ("phone", "fulladdress")

    def __post_init__(self) -> None:
        if self.scheme not in HASH_SCHEMES:
            raise ValueError(
                f"unknown hash scheme {self.scheme!r}; choose from {HASH_SCHEMES}"
            )
        if self.scheme == "bcrypt" and find_spec("bcrypt") is None:
            raise ValueError(
                "hash scheme 'bcrypt' needs the bcrypt package, which is missing"
            )
        if self.cost < 2 or self.cost.bit_count() != 1:
            raise ValueError(
                f"the hash cost must be a power of two above 1, not {self.cost}"
            )


@dataclass(frozen=True)
class Settings:
    """Settings for transforming messages into stored profiles.

    Attributes:
        as_of: The reference date for computing ages; the current UTC date if ``None``.
        min_age: The minimum accepted age.
        age_mode: ``rounded`` divides the age in days by 365 and rounds to the nearest year, which
            accepts people up to half a year early. ``calendar`` counts completed years.
        all_results: Read every profile in a message, not only the first.
        uuid_only: Accept only well-formed UUIDs as ids, and lower-case them.
        hashing: Hash settings for contact data.
    """

    as_of: date | None = None
    min_age: int = 18
    age_mode: str = "rounded"
    all_results: bool = False
    uuid_only: bool = False
    hashing: Hashing = Hashing()

    def __post_init__(self) -> None:
        if self.age_mode not in AGE_MODES:
            raise ValueError(
                f"unknown age mode {self.age_mode!r}; choose from {AGE_MODES}"
            )


# Defaults for jobs that run on a directory of tables: a fixed date for reproducible results, and
# a hash cost suitable for sample data only. The CLI never uses these.
SAMPLE_SETTINGS = Settings(as_of=date(2024, 1, 31), hashing=Hashing(cost=16))
