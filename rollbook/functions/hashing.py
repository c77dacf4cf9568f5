"""Slow, salted one-way hashes. Spark has none built in, so these are Arrow-batched UDFs.

Each hash embeds the parameters needed to verify it: ``scrypt$N$r$p$salt$digest`` with salt and
digest in lowercase hex, or ``bcrypt-sha256`` followed by a standard bcrypt hash.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import logging
import os
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from rollbook.settings import Hashing

log = logging.getLogger(__name__)

SCRYPT_PREFIX = "scrypt$"
BCRYPT_PREFIX = "bcrypt-sha256"

_SCRYPT_PATTERN = r"\Ascrypt\$([0-9]+)\$[0-9]+\$[0-9]+\$[0-9a-f]{32}\$[0-9a-f]{64}\z"
_BCRYPT_PATTERN = r"\Abcrypt-sha256\$2[aby]\$([0-9]{2})\$[./A-Za-z0-9]{53}\z"
_BLOCK_SIZE = 8
_PARALLELISM = 1
_SALT_BYTES = 16
_DIGEST_BYTES = 32
_MAX_MEMORY = 2**31 - 1
_MIN_RECOMMENDED_COST = 1024


def salted_hash(text: Column, hashing: Hashing) -> Column:
    """Hash the full string with a fresh random salt, preserving nulls."""
    _warn_once_if_low_cost(hashing.cost)
    hash_fn = _scrypt_hash if hashing.scheme == "scrypt" else _bcrypt_hash
    cost = hashing.cost

    @F.pandas_udf(StringType())
    def hash_texts(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda clear: hash_fn(clear.encode(), cost), na_action="ignore"
        )

    return hash_texts.asNondeterministic()(text)


def verify_hash(text: Column, stored: Column) -> Column:
    """Check text against a stored hash; null if the text is null or the hash is null or invalid."""

    @F.pandas_udf(BooleanType())
    def verify_texts(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series(map(_verify, texts, hashes), dtype="boolean")

    return verify_texts(text, F.when(hash_cost(stored).isNotNull(), stored))


def hash_cost(stored: Column) -> Column:
    """Extract the work factor from a stored hash; null if the hash is malformed."""
    scrypt_cost = F.regexp_extract(stored, _SCRYPT_PATTERN, 1).try_cast("double")
    bcrypt_exponent = F.regexp_extract(stored, _BCRYPT_PATTERN, 1).try_cast("int")
    return F.coalesce(scrypt_cost, F.pow(2, bcrypt_exponent))


@cache
def _warn_once_if_low_cost(cost: int) -> None:
    if cost < _MIN_RECOMMENDED_COST:
        log.warning("a hash cost of %d suits sample data only", cost)


def _scrypt_digest(clear: bytes, salt: bytes, n: int, r: int, p: int) -> str:
    digest = hashlib.scrypt(
        clear, salt=salt, n=n, r=r, p=p, dklen=_DIGEST_BYTES, maxmem=_MAX_MEMORY
    )
    return digest.hex()


def _scrypt_hash(clear: bytes, cost: int) -> str:
    salt = os.urandom(_SALT_BYTES)
    digest = _scrypt_digest(clear, salt, cost, _BLOCK_SIZE, _PARALLELISM)
    return f"{SCRYPT_PREFIX}{cost}${_BLOCK_SIZE}${_PARALLELISM}${salt.hex()}${digest}"


def _bcrypt_prehash(clear: bytes) -> bytes:
    """Pre-hash the plaintext with SHA-256, since bcrypt reads at most 72 bytes."""
    return base64.b64encode(hashlib.sha256(clear).digest())


def _bcrypt_hash(clear: bytes, cost: int) -> str:
    import bcrypt

    salt = bcrypt.gensalt(cost.bit_length() - 1)
    return BCRYPT_PREFIX + bcrypt.hashpw(_bcrypt_prehash(clear), salt).decode()


def _verify(text: str | None, stored: str | None) -> bool | None:
    if pd.isna(text) or pd.isna(stored):
        return None
    try:
        if stored.startswith(BCRYPT_PREFIX):
            import bcrypt

            expected_hash = stored.removeprefix(BCRYPT_PREFIX).encode()
            return bcrypt.checkpw(_bcrypt_prehash(text.encode()), expected_hash)
        _, n, r, p, salt, expected_digest = stored.split("$")
        actual_digest = _scrypt_digest(
            text.encode(), bytes.fromhex(salt), int(n), int(r), int(p)
        )
        return hmac.compare_digest(actual_digest, expected_digest)
    except (ValueError, TypeError, OverflowError):
        # The stored cost parameters are invalid for the algorithm.
        return None
