"""Small edge-case test tables. All data, including the malformed payloads, is synthetic."""

from __future__ import annotations

import json
import random

from tests.support import by_hand
from tests.support.rows import (
    ABSENT,
    make_timestamp,
    envelope,
    make_message,
    profile,
    uuid,
)

# Hot key: this profile accounts for a third of the messages and has both erasure and access requests.
HOT_PROFILE_NUMBER = 500

_BIRTHDAYS = [
    *(
        None,
        "",
        "unknown",
        "2001-02-30",
        "15/03/1984",
        "1984-3-15",
        " 1984-03-15",
        "2030-01-01",
    ),
    *("1900-01-01", "2004-02-29T23:00:00-05:00", "1990-01-31", "1990-02-01"),
    *("2006-01-31", "2006-02-01", "2006-08-05", "2006-08-06"),
]
_IDS = [None, "", "not-a-uuid", uuid(1).upper(), f" {uuid(1)} ", f"{uuid(2)}\n"]
_EMAILS = [None, "x", "x@", "a@b@c", "A@MAIL.example", " a@mail.example "]

# Profile overrides in which every leaf field still matches its schema type.
_EDGE_CASE_VALUES = [
    *({"dob__date": birthday} for birthday in _BIRTHDAYS),
    *({"login__uuid": id_} for id_ in _IDS),
    *({"email": email} for email in _EMAILS),
    *({"gender": gender} for gender in (None, "", "male", "Male", "male ", "other")),
    *({"nat": nat} for nat in (None, "", "ch", " CH", "FR")),
    *({"phone": phone} for phone in (None, "", "000-000-0000", "0000", "none", "none")),
    *({"dob__age": age} for age in (None, 17, -(2**31), 2**31 - 1)),
    *(
        {section: None}
        for section in ("name", "location", "login", "dob", "registered")
    ),
    {"name__last": None},
    {"name__first": '😀 "quoted"\n', "name__last": "  "},
    {"location__state": None},
    {"location__postcode": "0123", "location__street__name": "long " * 500},
]

# Profile overrides that deviate from the schema and can only be represented as raw JSON.
_EDGE_CASE_SHAPES = [
    *(
        {"location__street__number": number}
        for number in ("12b", "12", 12.5, 2**31, True)
    ),
    *({"dob__age": age} for age in ("old", 39.5)),
    {"location__postcode": 1950, "phone": 5550100},
    {"name": "Zoé Marlow"},
    {"location": ["Sion"]},
    *(
        {"login": ABSENT, "username": name, "password": "made-up-secret"}
        for name in ("zoe0", "nobody", 7)
    ),
    {
        "login": ABSENT,
        "username": "zoe100",
        "address": {"street": "Quai Neuf", "postcode": "0123"},
    },
    {
        "login": ABSENT,
        "username": "zoe100",
        "email": None,
        "dob": None,
        "password": "made-up-secret",
    },
    {"login": {"password": "made-up-secret"}, "email": " "},
    {"login": ABSENT, "password": "made-up-secret"},
    {"login__password": ABSENT, "tags": ["a", None, [1.5], {}], "": {"a.b": False}},
    {
        "id__value": "ZZ-1",
        "location__coordinates__latitude": "1.50",
        "login__md5": "00",
    },
]

_MALFORMED_PAYLOADS = [
    *(None, b"", b" \n", b"<html>down</html>", b"\x1f\x8b\x08\xff"),
    *(b'"ping"', b"0", b"null", b"true", b"[]", b"{}", b'{"error": "try later"}'),
    *(b'{"results": null}', b'{"results": "none"}', envelope()),
    envelope(profile(90))[:-20],
    envelope(profile(91)) + b" and more",
    envelope(profile(92)) * 2,
    b"[" + envelope(profile(93)) + b"]",
    envelope(profile(94)).replace(b'"', b"'"),
    envelope(profile(95)).decode().encode("latin-1"),
    json.dumps({"results": profile(96)}).encode(),
]


def build_tables() -> dict[str, list[dict]]:
    """Build the rows for every table, keyed by table name."""
    return {
        "profile_messages": messages(),
        "api_responses": _responses(),
        "stored_profiles": _stored_profiles(),
        "analytics_docs": _documents(),
        "collection_dump": _dump_lines(),
        "privacy_requests": requests(),
        "reviewed_pairs": _pairs(),
    }


def messages() -> list[dict]:
    """Build topic messages: malformed payloads, edge cases, updates, linked profiles and duplicates."""
    edge_cases = [
        profile(i, **overrides)
        for i, overrides in enumerate(_EDGE_CASE_VALUES + _EDGE_CASE_SHAPES)
    ]
    linked_profiles = [
        profile(
            300 + n * 7 % 24, email=f"{n // 2}@link.example", phone=f"7-{(n + 1) // 2}"
        )
        for n in range(24)
    ]
    payloads = [
        *_MALFORMED_PAYLOADS,
        *map(envelope, edge_cases + linked_profiles),
        b"\n "
        + json.dumps({"results": [profile(100)]}, indent=2, sort_keys=True).encode(),
        envelope(None, profile(101)),
        envelope(7, "text", [], profile(102)),
        envelope(
            profile(103),
            7,
            profile(103, nat="FR"),
            profile(104, dob__date="2020-01-01"),
        ),
        envelope(
            profile(105),
            profile(HOT_PROFILE_NUMBER, email="other@mail.example"),
            profile(HOT_PROFILE_NUMBER),
        ),
    ]
    rows = [
        make_message(
            payload, 2**32 + i * 900, make_timestamp(i * 37 % 101 * 290 - 9000), i % 2
        )
        for i, payload in enumerate(payloads)
    ]
    rows += _versions() + _hot_key_messages()
    resent_rows = [
        row | {"msg_partition": 9, "msg_offset": n} for n, row in enumerate(rows[::29])
    ]
    return rows + resent_rows + rows[::13]


def requests() -> list[dict]:
    """Build privacy requests with unknown, malformed and duplicate IDs and varied phone claims."""
    cases = [
        *((uuid(i), "access", f"555-{i:04d}") for i in range(16)),
        *(
            (uuid(1), "rectify", claimed_phone)
            for claimed_phone in (None, "", "5550001", "555-0001")
        ),
        *((id_, kind, None) for id_ in _IDS for kind in ("erase", "ACCESS")),
        *(
            (uuid(HOT_PROFILE_NUMBER), kind, None)
            for kind in ("erase", "ERASE", "access", " erase", None)
        ),
        *(
            (uuid(n), kind, "1")
            for n in (101, 104, 200, 603, 999)
            for kind in ("erase", "access")
        ),
    ]
    rows = [
        {
            "request_id": i,
            "profile_id": id_,
            "kind": kind,
            "claimed_phone": claimed_phone,
        }
        | {
            "requested_at": make_timestamp(
                i % 2 * 45 if id_ == uuid(HOT_PROFILE_NUMBER) else 0
            )
        }
        for i, (id_, kind, claimed_phone) in enumerate(cases)
    ]
    return rows + rows[::3]


def _versions() -> list[dict]:
    """Build profile updates with timestamp ties, late arrivals, reverted values and boundary times."""
    opt_in, opt_out = (
        {"newsletter": consent, "terms": 3.5} for consent in (True, False)
    )
    versions = [
        (make_timestamp(microseconds=-1), profile(200, consent=opt_in)),
        (make_timestamp(0), profile(200, nat="FR", gender="male")),
        (make_timestamp(0), profile(200, nat="DE")),
        (make_timestamp(30), profile(200, consent=opt_out)),
        (make_timestamp(60, microseconds=1), profile(200)),
        (make_timestamp(hours=168), profile(200, nat="IT")),
        (
            make_timestamp(hours=168, microseconds=1),
            profile(200, phone=None, login__username=None),
        ),
        (make_timestamp(days=9), profile(200, dob__date="2020-01-01", nat="XX")),
        (make_timestamp(days=-6), profile(200, nat="ES")),
        (make_timestamp(1), profile(201, consent=opt_out)),
        (make_timestamp(1), profile(202, consent=opt_out, nat="NO")),
        (make_timestamp(2), profile(202, consent=opt_in, nat=None)),
        (make_timestamp(1), profile(203, consent=opt_in)),
        (make_timestamp(2), profile(203, consent=opt_out, dob=None)),
        (make_timestamp(1), profile(603, consent=opt_in)),
    ]
    return [
        make_message(envelope(version), 2**14 - 4 + i, timestamp, 3 - i % 2)
        for i, (timestamp, version) in enumerate(versions)
    ]


def _hot_key_messages() -> list[dict]:
    nationalities = ["CH"] * 45 + ["FR", "CH", None, None, "FR"] * 7
    return [
        make_message(
            envelope(profile(HOT_PROFILE_NUMBER, nat=nat)),
            offset,
            make_timestamp(offset * 20 + offset // 9 * 11),
            4,
        )
        for offset, nat in enumerate(nationalities)
    ]


def _responses() -> list[dict]:
    bodies = [
        *(
            None,
            {"error": "try later"},
            {"results": []},
            {"results": [None, profile(1)]},
            None,
        ),
        *[{"results": [profile(1), profile(2)]}] * 2,
        *(
            {"results": [profile(n, **overrides)]}
            for n, overrides in enumerate(_EDGE_CASE_VALUES)
        ),
    ]
    return [
        {
            "response_id": i,
            "fetched_at": make_timestamp(i),
            "http_status": 200,
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def _stored_profiles() -> list[dict]:
    def make_row(profile_number: int, **overrides: object) -> dict:
        row = by_hand.flat(profile(profile_number))
        hashed_contacts = {
            column: by_hand.scrypt(row[column]) for column in ("phone", "fulladdress")
        }
        return row | hashed_contacts | overrides

    phones = [
        *(
            None,
            by_hand.scrypt("555-0001"),
            by_hand.scrypt("555-0002", cost=4),
            "555-0003",
            "",
        ),
        *(
            "[B@1f3a9c",
            by_hand.scrypt("555-0006")[:-1],
            by_hand.scrypt("555-0007").upper(),
        ),
        *(
            by_hand.scrypt("555-0008", cost=32, r=2, p=2),
            by_hand.scrypt("another number"),
        ),
    ]
    names = [
        None,
        "",
        " ",
        "ZOÉ MARLOW ",
        "Zoe Marlow",
        "Zoé Marlowes",
        "Oé Malrow",
        "😀",
        "ab",
    ]
    return [
        *(make_row(i, phone=phone) for i, phone in enumerate(phones)),
        *(
            make_row(20 + n, fullname=name, fulladdress=name)
            for n, name in enumerate(names)
        ),
        *(
            make_row(40 + n, birthday=birthday, age=n or None)
            for n, birthday in enumerate(_BIRTHDAYS)
        ),
        *(
            make_row(600 + n, inscription=registration_date, nationality="FR")
            for n, registration_date in enumerate(_BIRTHDAYS)
        ),
        *(make_row(0, id=id_, nationality=None, gender=None) for id_ in _IDS[1:]),
        make_row(100),
        make_row(
            HOT_PROFILE_NUMBER,
            birthday="2004-02-29",
            inscription="2022-02-28",
            nationality=" ch",
        ),
        make_row(
            700, birthday="2004-02-29", inscription="2022-03-01", email_domaine=None
        ),
        make_row(701, inscription="2020-06-30"),
        {"id": uuid(702)},
    ]


def _documents() -> list[dict]:
    choose = random.Random(0).choice
    typo_counts = {"post": 9, "pots": 4, "pot": 4, "po": 2, "p": 1}
    domains = [None, "", " ", "MAIL.example ", "mäil.example", *["mail.example"] * 200]
    domains += [
        f"{name}.example" for name, count in typo_counts.items() for _ in range(count)
    ]
    registration_dates = [*_BIRTHDAYS, "2019-06-01T08:30:00.000Z"]
    registration_dates += [f"2019-07-{day:02d}" for day in range(1, 29)]
    rows = [
        {
            "age": choose([None, -1, 999, 18, 110, *range(30, 46)]),
            "gender": choose([None, "", "Male", *["male", "female", "female"] * 4]),
            "email_domaine": domain,
            "inscription": choose(registration_dates),
            "nationality": choose([None, "", "ch", "FR", "FR", *["CH"] * 8]),
        }
        for domain in domains
    ]
    rows += [{}, {"gender": "other", "nationality": "😀", "age": -21}, *[rows[7]] * 90]
    rows += [{"gender": "other", "nationality": "Ａ"}, *_stored_profiles()]
    rows += [
        row | {"email_domaine": "earlier.example"}
        for row in rows
        if row.get("id") == uuid(HOT_PROFILE_NUMBER)
    ]
    cutoff = 1_643_587_200
    object_ids = [
        "",
        "no-time",
        "61f7260",
        f"{cutoff - 1:08x}",
        f"{cutoff:08X}",
        "ffffffff",
    ]
    object_ids += [
        f"{cutoff + (n - 100) * 50_000:08x}{n:016x}" for n in range(len(rows))
    ]
    return [row | {"object_id": object_id} for row, object_id in zip(rows, object_ids)]


def _dump_lines() -> list[dict]:
    def make_line(object_id: object, **fields: object) -> str:
        return json.dumps({"_id": {"$oid": object_id}, "gender": "male", **fields})

    ages = [
        41,
        41.0,
        41.5,
        "41",
        "041",
        "-41",
        " 41",
        "adult",
        "",
        None,
        True,
        [41],
        -3,
        2**31,
    ]
    lines = [
        *(
            None,
            "",
            "null",
            "[]",
            "{}",
            '{"_id": "plain"}',
            make_line("cut")[:-3],
            make_line("more") + "x",
        ),
        *(make_line(f"key{i}", age=age) for i, age in enumerate(ages)),
        *(make_line(object_id) for object_id in (None, 7, "", "KEY1")),
        make_line(
            "twice",
            nationality="CH",
            weight=1,
            count=1,
            nothing=None,
            tags=[],
            checked=True,
        ),
        make_line(
            "twice",
            gender=None,
            weight=1.5,
            count=10**30,
            digits="12",
            note="long " * 2000,
        ),
        '{"_id": {"$oid": "exponent"}, "age": 4e1, "power": 1e2}',
        '{"Age": 1, "line_id": "x", "": true, "a.b `c`": "[quoted]", "tags": "[x]"}',
    ]
    return [{"line_id": i, "doc_json": text} for i, text in enumerate(lines)]


def _pairs() -> list[dict]:
    matches = [(uuid(i), uuid(100), True) for i in range(10)]
    non_matches = [(uuid(40 + i), uuid(27), False) for i in range(10)]
    unlabeled = [
        (uuid(1), uuid(24), None),
        (uuid(24), uuid(1), None),
        (uuid(702), uuid(20), None),
    ]
    pairs = [
        *matches,
        *non_matches,
        *unlabeled,
        unlabeled[0],
        (uuid(1), "no longer stored", None),
    ]
    transitive_pairs = [
        (702, 600, True),
        (600, 701, True),
        (20, 21, True),
        (21, 22, True),
        (22, 20, False),
    ]
    pairs += [
        (uuid(a), uuid(b), same_person)
        for a, b, same_person in [
            *transitive_pairs,
            (23, 23, True),
            (24, 999, True),
            (25, 999, True),
        ]
    ]
    return [
        {"pair_id": i, "id_a": id_a, "id_b": id_b, "same_person": same_person}
        for i, (id_a, id_b, same_person) in enumerate(pairs)
    ]
