"""Builders for test rows and tables. All names, numbers and passwords are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from rollbook import schemas

BASE_TIME = datetime(2024, 1, 10, tzinfo=timezone.utc)

# Sentinel for a missing key, as opposed to a key with a null value.
ABSENT = object()

# Valid JSON values that parsers often reject.
DEEPLY_NESTED_JSON = '[{"a":' * 600 + "1" + "}]" * 600
OVERSIZED_INTEGER_JSON = "7" * 5000
EDGE_CASE_JSON_VALUES = [
    DEEPLY_NESTED_JSON,
    OVERSIZED_INTEGER_JSON,
    '{"a": 1, "a": 2}',
    json.dumps({"k" * 60_000: 1}),
]

_API_PROFILE_TYPE = to_arrow_type(
    schemas.build_profile_schema([*schemas.DECLARED_LEAVES, "login.password"])
)
_RESPONSE_BODY_TYPE = pa.struct(
    {"results": pa.list_(_API_PROFILE_TYPE), "error": pa.string()}
)

SCHEMAS = {
    "profile_messages": to_arrow_schema(schemas.MESSAGE_SCHEMA),
    "api_responses": pa.schema(
        {
            "response_id": pa.int64(),
            "fetched_at": pa.timestamp("us", "UTC"),
            "http_status": pa.int32(),
            "body": _RESPONSE_BODY_TYPE,
        }
    ),
    "stored_profiles": to_arrow_schema(schemas.PROFILE_SCHEMA),
    "analytics_docs": pa.schema(
        [("object_id", pa.string()), *to_arrow_schema(schemas.DOCUMENT_SCHEMA)]
    ),
    "collection_dump": pa.schema({"line_id": pa.int64(), "doc_json": pa.string()}),
    "privacy_requests": to_arrow_schema(schemas.PRIVACY_REQUEST_SCHEMA),
    "reviewed_pairs": pa.schema(
        {
            "pair_id": pa.int64(),
            "id_a": pa.string(),
            "id_b": pa.string(),
            "same_person": pa.bool_(),
        }
    ),
}


def uuid(number: int) -> str:
    """Return a deterministic UUID for a profile number."""
    return f"abcdef00-0000-4000-8000-{number:012d}"


def make_timestamp(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(minutes=minutes, **timedelta_kwargs)


def profile(number: int = 1, **changes: object) -> dict:
    """Build a nested profile. Override fields with ``__``-separated paths, such as ``dob__date``."""
    record = {
        "gender": "female",
        "name": {"title": "Dr", "first": "Zoé", "last": "Marlow"},
        "location": {
            "street": {"number": 12, "name": "Quai Neuf"},
            "city": "Sion",
            "state": "Valais",
            "country": "Switzerland",
            "postcode": "1950",
        },
        "email": f"zoe{number}@mail.example",
        "login": {
            "uuid": uuid(number),
            "username": f"zoe{number}",
            "password": "made-up-secret",
        },
        "dob": {"date": "1984-03-15T12:00:00.000Z", "age": 39},
        "registered": {"date": "2019-06-01T08:30:00.000Z", "age": 4},
        "phone": f"555-{number:04d}",
        "cell": "555-9999",
        "nat": "CH",
    }
    for path, value in changes.items():
        *parent_keys, key = path.split("__")
        parent = record
        for parent_key in parent_keys:
            parent = parent.setdefault(parent_key, {})
        if value is ABSENT:
            del parent[key]
        else:
            parent[key] = value
    return record


def envelope(*profiles: object) -> bytes:
    """Serialize profiles into a JSON message payload."""
    body = {"results": profiles, "info": {"version": "2.0"}}
    return json.dumps(body, ensure_ascii=False).encode()


def make_message(
    value: bytes | None,
    offset: int,
    timestamp: datetime = BASE_TIME,
    partition: int = 0,
) -> dict:
    """Build a message row for the ``profiles`` topic."""
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "profiles",
        "msg_time": timestamp,
        "msg_time_type": 0,
        "msg_key": None,
        "msg_value": value,
    }


def create_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing fields with null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def create_messages_df(spark: SparkSession, *payloads: bytes | None) -> DataFrame:
    """Create a DataFrame with one message per payload and offsets starting at 0."""
    messages = [
        make_message(payload, offset) for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, "profile_messages", messages)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> Path:
    """Append rows to a table in ``data_dir`` as one new Parquet file and return the table path."""
    path = data_dir / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    filename = f"part-{len(list(path.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path / f"_{filename}")
    (path / f"_{filename}").rename(path / filename)
    return path


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> Path:
    """Append one Parquet file to each table and return ``data_dir``."""
    for table, rows in tables.items():
        append_parquet_file(data_dir, table, rows)
    return data_dir


def read_rows(path: Path) -> list[dict]:
    """Read rows from a Parquet file or directory without Spark."""
    return ds.dataset(path, partitioning="hive").to_table().to_pylist()
