"""Tests for JSON payload parsing and serialization. All malformed payloads are synthetic."""

import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.functions import payloads
from rollbook.schemas import DECLARED_LEAVES, build_profile_schema
from tests.support import by_hand, rows
from tests.support.results import evaluate
from tests.support.rows import (
    EDGE_CASE_JSON_VALUES,
    DEEPLY_NESTED_JSON,
    OVERSIZED_INTEGER_JSON,
)

INVALID_JSON = [
    *(
        None,
        "",
        " ",
        "{",
        '{"results": [{"nat": "CH"}]',
        "{'results': []}",
        '{"results": [],}',
    ),
    *('{"results": []} x', '{"results": []}{}', '{"results": []}, {}', '{"size": NaN}'),
    '{"results": [{"dob": {"age": "old"}}]} x',
    '{"results": [{"dob": {"age": "old"}}, {"nat": ',
    '{"results": []}],"ended":true}',
    '{"results": []}],"more":[1',
]


def parsed_envelope():
    return payloads.parse_envelope(
        F.col("value"), build_profile_schema(["nat", "dob.age"])
    )


def test_decode_payload_accepts_only_utf8(any_mode):
    cases = {"é".encode(): "é", b"": "", "é".encode("latin-1"): None, None: None}
    actual = evaluate(
        any_mode, payloads.decode_payload(F.col("value")), cases, pa.binary()
    )
    assert actual == list(cases.values())


def test_invalid_json_parses_to_null(any_mode):
    is_parsed = (
        parsed_envelope().isNotNull()
        | payloads.parse_variant(F.col("value")).isNotNull()
    )
    actual = dict(zip(INVALID_JSON, evaluate(any_mode, is_parsed, INVALID_JSON)))
    assert actual == dict.fromkeys(INVALID_JSON, False)


def test_fuzzed_payloads_match_python_parser(spark):
    rng, values = random.Random(0), []
    for _ in range(3000):
        invalid_profile = rng.choice(
            [None, 7, rows.profile(dob__age="old"), rows.profile(dob=[])]
        )
        value = bytearray(
            rows.envelope(*rng.sample([invalid_profile, rows.profile()], 2))
        )
        offset = rng.randrange(len(value) + 1)
        value[offset : offset + rng.randrange(2)] = rng.choices(
            b'"{}[],:\\0 \n\xff', k=1
        )
        values.append(bytes(value))
    parsed = payloads.parse_envelope(
        payloads.decode_payload(F.col("value")), build_profile_schema()
    )
    for value, actual in zip(values, evaluate(spark, parsed, values, pa.binary())):
        expected = by_hand.parse_payload(value)
        assert (actual is None) == (expected is by_hand.NOT_JSON), value
        assert by_hand.flat(by_hand.first(actual)) == by_hand.flat(
            by_hand.first(expected)
        ), value


def test_envelope_must_be_an_object(spark):
    texts = ["null", "0", '"ping"', '""', "[]", '[{"results": []}]']
    assert evaluate(spark, parsed_envelope(), texts) == [None] * len(texts)


def test_type_mismatch_does_not_affect_sibling_fields_or_elements(any_mode):
    results = [
        {"dob": {"age": 1.5}, "nat": 7},
        3,
        None,
        "",
        {"dob": "old", "nat": "CH"},
        {},
    ]
    (actual,) = evaluate(
        any_mode, parsed_envelope()["results"], [json.dumps({"results": results})]
    )
    assert actual == [
        {"nat": "7", "dob": {"age": None}},
        *[None] * 3,
        {"nat": "CH", "dob": None},
        {"nat": None, "dob": None},
    ]


def test_json_kind_returns_value_type(spark):
    cases = {
        " {}": "object",
        "\n[]": "array",
        '""': "string",
        "-1": "number",
        "null": "null",
    }
    cases |= {"true": "boolean", "false": "boolean", None: None}
    assert evaluate(spark, payloads.json_kind(F.col("value")), cases) == list(
        cases.values()
    )


def test_encode_envelope_preserves_null_fields(spark):
    texts = evaluate(spark, payloads.encode_envelope(F.struct("value")), ['"é"', None])
    assert list(map(json.loads, texts)) == [{"value": '"é"'}, {"value": None}]


@pytest.mark.parametrize(
    "leaves", [["login.uuid"], DECLARED_LEAVES], ids=["one", "all"]
)
def test_parses_valid_json_with_type_mismatches_and_edge_case_siblings(
    any_mode, leaves
):
    leaf_cases = [
        '"nat": "CH"',
        '"location": {"street": {"number": "12b"}}',
        f'"gender": {DEEPLY_NESTED_JSON}',
    ]
    login = '"login": {"uuid": "u"}'
    texts = [
        f'{{"info": {sibling}, "results": [{{{leaf}, "x": {sibling}, {login}}}{suffix}]}}'
        for sibling in EDGE_CASE_JSON_VALUES
        for leaf in leaf_cases
        for suffix in ("", ", 7")
    ]
    parsed = payloads.parse_envelope(F.col("value"), build_profile_schema(leaves))
    assert evaluate(any_mode, parsed["results"][0]["login"]["uuid"], texts) == [
        "u"
    ] * len(texts)
    assert evaluate(any_mode, parsed, [text[:-1] for text in texts]) == [None] * len(
        texts
    )


def test_string_field_rejects_objects_and_arrays_but_accepts_json_like_strings(
    any_mode,
):
    values = [
        {"password": "made up"},
        ["made up"],
        {},
        '{"a": 1}',
        "[x",
        "_",
        "#00",
        "",
        True,
        1.5,
    ]
    texts = [
        json.dumps({"results": [{"nat": value}, '{"nat": "CH"}']}) for value in values
    ]
    texts += [json.dumps({"results": [{"nat": value}, None]}) for value in values]
    expected = [None, None, None, *values[3:8], "true", "1.5"] * 2
    actual = evaluate(any_mode, parsed_envelope()["results"], texts)
    assert actual == [[{"nat": value, "dob": None}, None] for value in expected]


def test_json_validation_and_path_extraction_handle_edge_cases(spark):
    texts = [
        *EDGE_CASE_JSON_VALUES,
        "null",
        ' "" ',
        *INVALID_JSON,
        "1, 2",
        '1, "b": 2',
        DEEPLY_NESTED_JSON[1:],
    ]
    actual = evaluate(spark, payloads.is_json(F.col("value")), texts)
    assert actual == [True] * (len(EDGE_CASE_JSON_VALUES) + 2) + [False] * (
        len(INVALID_JSON) + 3
    )
    documents = [
        f'{{"x": {value}, "y": "{OVERSIZED_INTEGER_JSON}", "z": [-{OVERSIZED_INTEGER_JSON}]}}'
        for value in EDGE_CASE_JSON_VALUES
    ]
    paths = F.array(
        *(payloads.get_json_text(F.col("value"), path) for path in ("$.y", "$.z[0]"))
    )
    assert evaluate(spark, paths, documents) == [
        [OVERSIZED_INTEGER_JSON, f"-{OVERSIZED_INTEGER_JSON}"]
    ] * len(EDGE_CASE_JSON_VALUES)


def test_object_fields_returns_last_value_and_type_per_key(any_mode):
    text = f'{{"a": 1, "a": "[2]", "b": {{"_": "é", "_": 1}}, "c": {DEEPLY_NESTED_JSON}, "d": {OVERSIZED_INTEGER_JSON}, '
    text += '"e": 1e999, "f": null}'
    fields, *others = evaluate(
        any_mode, payloads.object_fields(F.col("value")), [text, "{}", "[]"]
    )
    assert others == [[], None]
    assert sorted(tuple(entry.values()) for entry in fields) == [
        ("a", "string", "[2]"),
        ("b", "object", '{"_": "é", "_": 1}'),
        ("c", "array", DEEPLY_NESTED_JSON),
        ("d", "integer", OVERSIZED_INTEGER_JSON),
        ("e", "double", "1e999"),
        ("f", "null", None),
    ]
