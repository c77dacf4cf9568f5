"""Row-by-row Python reference implementation of the business rules, used to verify the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import date
from operator import itemgetter

TODAY = date(2024, 1, 31)
NOT_JSON = object()

_INTEGER_LEAVES = ("location.street.number", "dob.age", "registered.age")
_ADDRESS_FIELDS = (
    "street.number",
    "street.name",
    "city",
    "state",
    "country",
    "postcode",
)


def parse_payload(payload: bytes | None) -> object:
    """Parse a payload as JSON, returning ``NOT_JSON`` if it is missing or invalid."""
    try:
        return json.loads((payload or b"").decode())
    except ValueError:
        return NOT_JSON


def get_nested(node: object, path: str) -> object:
    """Return the value at a dotted path, or ``None`` if the path does not exist."""
    for key in path.split("."):
        node = node.get(key) if isinstance(node, dict) else None
    return node


def get_results(body: object) -> list:
    """Return the body's ``results``, or an empty list if that field is missing or not a list."""
    results = get_nested(body, "results")
    return results if isinstance(results, list) else []


def first(body: object) -> dict | None:
    """Return the body's first result if it is a JSON object, otherwise ``None``."""
    return next(
        (result for result in get_results(body)[:1] if isinstance(result, dict)), None
    )


def get_typed_leaf(profile: dict | None, path: str) -> str | int | None:
    """Return a leaf field as its schema type, or ``None`` if it is missing or incompatible."""
    value = get_nested(profile, path)
    if path in _INTEGER_LEAVES:
        return value if type(value) is int and -(2**31) <= value < 2**31 else None
    if value is None or isinstance(value, dict | list):
        return None
    return value if isinstance(value, str) else json.dumps(value)


def day(text: str | None) -> date | None:
    """Parse a leading ``YYYY-MM-DD`` date, returning ``None`` if it is missing or invalid."""
    try:
        return date(
            *map(int, re.match(r"(\d{4})-(\d\d)-(\d\d)", text, re.ASCII).groups())
        )
    except (AttributeError, TypeError, ValueError):
        return None


def flat(profile: dict | None) -> dict:
    """Flatten a nested profile into the profile table's columns, with contact data in plaintext."""

    def concat_fields(separator: str, paths: Iterable[str]) -> str | None:
        parts = [get_typed_leaf(profile, path) for path in paths]
        return None if None in parts else separator.join(map(str, parts))

    birth_date = day(get_typed_leaf(profile, "dob.date"))
    email = get_typed_leaf(profile, "email") or ""
    return {
        "id": get_typed_leaf(profile, "login.uuid"),
        "gender": get_typed_leaf(profile, "gender"),
        "fullname": concat_fields(" ", ["name.first", "name.last"]),
        "username": get_typed_leaf(profile, "login.username"),
        "email_domaine": email.split("@")[1] if "@" in email else None,
        "phone": get_typed_leaf(profile, "phone"),
        "fulladdress": concat_fields(
            ", ", [f"location.{field}" for field in _ADDRESS_FIELDS]
        ),
        "nationality": get_typed_leaf(profile, "nat"),
        "birthday": get_typed_leaf(profile, "dob.date"),
        "age": birth_date and int(((TODAY - birth_date).days + 182) // 365),
        "inscription": get_typed_leaf(profile, "registered.date"),
    }


def identified_records(messages: list[dict]) -> list[dict]:
    """Return messages whose first profile has an ID, oldest first, with its flattened columns."""
    sorted_messages = sorted(
        messages, key=itemgetter("msg_time", "msg_partition", "msg_offset")
    )
    flattened = (
        row | flat(first(parse_payload(row["msg_value"]))) for row in sorted_messages
    )
    return [row for row in flattened if row["id"] is not None]


def accepted_records(messages: list[dict]) -> list[dict]:
    """Return messages accepted by the ingest job, oldest first, with flattened profile columns."""
    return [row for row in identified_records(messages) if (row["age"] or 0) >= 18]


def group_rows(rows: Iterable[dict], *keys: str) -> dict[object, list[dict]]:
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[itemgetter(*keys)(row)].append(row)
    return dict(groups)


def scrypt(
    clear: str, cost: int = 16, salt: str = "00" * 16, r: int = 8, p: int = 1
) -> str:
    """Hash plaintext with scrypt and return the result in the storage format."""
    digest = hashlib.scrypt(
        clear.encode(), salt=bytes.fromhex(salt), n=cost, r=r, p=p, dklen=32
    )
    return f"scrypt${cost}${r}${p}${salt}${digest.hex()}"


def parse_hash_parameters(stored: str | None) -> dict | None:
    """Return the cost parameters and salt of a stored hash, or ``None`` if it is malformed."""
    match = re.fullmatch(
        r"scrypt\$(\d+)\$(\d+)\$(\d+)\$([0-9a-f]{32})\$[0-9a-f]{64}", stored or ""
    )
    if not match:
        return None
    return {
        "cost": int(match[1]),
        "r": int(match[2]),
        "p": int(match[3]),
        "salt": match[4],
    }


def is_hash_of(stored: str | None, clear: str | None) -> bool:
    """Return whether the stored hash matches the plaintext, or both are null."""
    if stored is None or clear is None:
        return stored is clear
    parameters = parse_hash_parameters(stored)
    return parameters is not None and scrypt(clear, **parameters) == stored


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    previous_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
        previous_row = row
    return previous_row[-1]
