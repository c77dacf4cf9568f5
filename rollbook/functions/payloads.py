"""Parse and serialize JSON payloads. Malformed input returns null instead of raising.

Most payloads need a single typed parse. That parse cannot distinguish a string from a serialized
object and rejects some valid JSON, so the few affected payloads use a slower fallback, also in the
JVM. Payloads are readable regardless of nesting depth or the length of numbers, strings and keys.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

# Spark's parsers ignore trailing content after a value. To detect it, the input is wrapped in
# sentinels that a producer cannot guess, and is valid only if exactly one value lies between them.
_START = secrets.token_hex(8)
_END = secrets.token_hex(8)

# The first character of a JSON value determines its type; anything not listed here is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

# The fallback parse prefixes every string and key with the first tag, so strings stay identifiable
# when values are read as text. The second tag marks a hex-encoded object or array.
_WAS_STRING, _WAS_NESTED = "_", "#"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_BRACKET_OR_CONTENT_PATTERN = (
    r'[\[\]{}]|(?:[^"\[\]{}]++|"' + _STRING_BODY_PATTERN + ")++"
)

# Keys and numbers too long for the JVM parsers under any options. The number pattern captures the
# preceding text in group 1 and the number in group 2.
_OVERSIZED_KEY_PATTERN = r'(?<!\\)"(?:[^"\\\x00-\x1f]|\\.){20000,}+"(?=\s*:)'
_OVERSIZED_NUMBER_PATTERN = (
    r'\G((?:"'
    + _STRING_BODY_PATTERN
    + r'|[^"\d-]++|[\d.eE+-]{1,900}+(?![\d.eE+-]))*+)([\d.eE+-]++)'
)

# Spark cannot extract values nested much deeper than this.
_MAX_NESTING_DEPTH = 900


def decode_payload(value: Column) -> Column:
    """Decode a message value to a string; null if it is not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def encode_envelope(body: Column) -> Column:
    """Serialize a nested record to JSON, including null fields."""
    return F.to_json(body, {"ignoreNullFields": "false"})


def parse_variant(text: Column) -> Column:
    """Parse text as a variant, keeping all fields; null unless it is exactly one JSON value.

    Variants do not support duplicate keys, extreme nesting or huge numbers, so such JSON also
    returns null. ``is_json`` and ``get_json_text`` can still read it.
    """

    def unwrap(wrapper: Column) -> Column:
        is_valid = F.try_variant_get(wrapper, "$[1]", "string") == _END
        return F.when(is_valid, F.try_variant_get(wrapper, "$[0]", "variant"))

    return _evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), unwrap
    )


def parse_typed(text: Column, schema: DataType) -> Column:
    """Parse text with a schema; null unless it is exactly one JSON value matching that schema."""
    wrapper_schema = (
        StructType().add("marked", MapType(StringType(), schema)).add("fault", "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"marked":{{"{_START}":'), text, F.lit(f',"{_END}":null}}}}')
    )

    def unwrap(wrapper: Column) -> Column:
        sentinel_map = wrapper["marked"]
        is_valid = wrapper["fault"].isNull() & (
            F.map_keys(sentinel_map) == F.lit([_START, _END])
        )
        return F.when(is_valid, sentinel_map[_START])

    return _evaluate_once(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def parse_envelope(text: Column, profile_schema: StructType) -> Column:
    """Parse a message as ``struct<results: array<profile>>``; null unless exactly one JSON object.

    Leaves of the wrong type and non-object array elements become null without affecting their
    siblings. String leaves accept numbers and booleans as text, but never objects or arrays, which
    could contain arbitrary data. For duplicate keys, the last value is used.
    """

    def may_have_nested_leaf(element: Column) -> Column:
        leaves = F.array(*_iter_string_leaves(element, profile_schema))
        return F.exists(leaves, lambda leaf: F.ascii(leaf).isin(ord("{"), ord("[")))

    def null_if_ambiguous(envelope: Column) -> Column:
        return F.when(
            F.exists(envelope["results"], may_have_nested_leaf), None
        ).otherwise(envelope)

    def parse_element(element: Column) -> Column:
        parsed = F.from_json(
            element, _tagged_schema(profile_schema), _STRICT_JSON_OPTIONS
        )
        return F.when(
            element.startswith("{"),
            _evaluate_once(parsed, lambda row: _untag_value(row, profile_schema)),
        )

    def parse_fallback(tagged: Column) -> Column:
        results_schema = StructType().add(
            f"{_WAS_STRING}results", ArrayType(StringType())
        )
        elements = F.from_json(
            _limit_json_depth(tagged, _MAX_NESTING_DEPTH),
            results_schema,
            _STRICT_JSON_OPTIONS,
        )[results_schema.names[0]]
        envelope = F.struct(F.transform(elements, parse_element).alias("results"))
        return F.when(tagged.isNotNull(), envelope)

    typed = parse_typed(text, StructType().add("results", ArrayType(profile_schema)))
    return F.coalesce(
        _evaluate_once(typed, null_if_ambiguous),
        _evaluate_once(_tag_object_strings(text), parse_fallback),
    )


def object_fields(text: Column) -> Column:
    """Return the ``field``, ``kind`` and ``value`` per key; null unless the text is one JSON object.

    For duplicate keys, the last value is used. Kinds match ``json_kind``, except that numbers are
    ``integer`` if they have no fraction or exponent and ``double`` otherwise. The value is the
    content of a string, or the JSON text of any other non-null value.
    """

    def describe_entry(entry: Column) -> Column:
        raw_value = entry["value"]
        is_string = raw_value.startswith(_WAS_STRING)
        content = F.substr(raw_value, F.lit(2))
        nested_json = F.when(
            raw_value.startswith(_WAS_NESTED), F.unhex(content).cast("string")
        )
        json_text = F.regexp_replace(
            nested_json.otherwise(raw_value),
            f'"{_WAS_STRING}({_STRING_BODY_PATTERN})',
            '"$1',
        )
        # Numbers that overflow a double are returned as a quoted "Infinity" or "-Infinity".
        json_text = F.regexp_replace(json_text, r'\A"(-?)Infinity"\z', "$11e999")
        number_kind = F.when(raw_value.rlike(r"\A-?[0-9]+\z"), "integer").otherwise(
            "double"
        )
        kind = F.when(raw_value.isNull(), "null").when(is_string, "string")
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"),
            kind.otherwise(json_kind(json_text, number_kind)).alias("kind"),
            F.when(is_string, content).otherwise(json_text).alias("value"),
        )

    def deduplicate_keys(members: Column) -> Column:
        keys = F.reverse(F.map_keys(members))
        entries = F.reverse(F.map_entries(members))
        deduplicated = F.filter(
            entries, lambda entry, i: F.array_position(keys, entry["key"]) == i + 1
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
        ).otherwise(entries)

    def parse_members(tagged: Column) -> Column:
        return F.from_json(
            _limit_json_depth(tagged, 1),
            MapType(StringType(), StringType()),
            _STRICT_JSON_OPTIONS,
        )

    return F.transform(
        _evaluate_once(
            _evaluate_once(_tag_object_strings(text), parse_members), deduplicate_keys
        ),
        describe_entry,
    )


def is_json(text: Column) -> Column:
    """Check for exactly one JSON value; nothing else parses both after a key and inside an array."""
    wrapped = (
        F.format_string(template, text) for template in ('{"a":%s}', '{"a":[%s]}')
    )
    as_member, as_element = map(_json_object_or_null, wrapped)
    return text.isNotNull() & as_member.isNotNull() & as_element.isNotNull()


def get_json_text(document: Column, path: str) -> Column:
    """Extract the value at a JSON path from any valid JSON as a string; null if missing or null."""
    sanitized = F.regexp_replace(
        _replace_oversized_keys(document), _OVERSIZED_NUMBER_PATTERN, '$1"$2"'
    )
    return F.get_json_object(
        _evaluate_once(
            sanitized, lambda text: _limit_json_depth(text, _MAX_NESTING_DEPTH)
        ),
        path,
    )


def is_string_at(document: Column, path: str) -> Column:
    """Check whether valid JSON has a string at a path of dotted keys and array indices."""
    value = get_json_text(_tag_strings(document), path.replace(".", f".{_WAS_STRING}"))
    return value.startswith(_WAS_STRING).eqNullSafe(True)


def json_kind(text: Column, number_kind: Column | str = "number") -> Column:
    """Return the type of valid JSON text: object, array, string, boolean, null or ``number_kind``."""
    kind_by_char = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    kind = F.coalesce(
        F.try_element_at(kind_by_char, _first_non_space_char(text)), F.lit(number_kind)
    )
    return F.when(text.isNotNull(), kind)


def _replace_oversized_keys(text: Column) -> Column:
    return F.regexp_replace(
        text, _OVERSIZED_KEY_PATTERN, '"(a key of 20000 characters or more)"'
    )


def _json_object_or_null(text: Column) -> Column:
    """Return the text if it is one JSON object. An empty-schema parse fails only on bad syntax."""

    def null_if_invalid(sanitized: Column) -> Column:
        return F.when(parse_typed(sanitized, StructType()).isNotNull(), sanitized)

    return _evaluate_once(_replace_oversized_keys(text), null_if_invalid)


def _tag_strings(document: Column) -> Column:
    return F.regexp_replace(document, f'"({_STRING_BODY_PATTERN})', f'"{_WAS_STRING}$1')


def _tag_object_strings(text: Column) -> Column:
    return _tag_strings(_json_object_or_null(text))


def _tagged_schema(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return StructType(
        [
            StructField(_WAS_STRING + f.name, _tagged_schema(f.dataType))
            for f in data_type
        ]
    )


def _untag_value(value: Column, data_type: DataType) -> Column:
    """Strip the tags from a value parsed from tagged JSON and return it as ``data_type``."""
    if isinstance(data_type, StringType):
        scalar = F.when(~value.rlike(r"\A[\[{]"), value)
        return F.when(
            value.startswith(_WAS_STRING), value.substr(2, 2**31 - 2)
        ).otherwise(scalar)
    if isinstance(data_type, StructType):
        fields = (
            _untag_value(value[_WAS_STRING + f.name], f.dataType).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def _iter_string_leaves(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, StringType):
        yield value
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_string_leaves(value[field.name], field.dataType)


def _limit_json_depth(document: Column, max_depth: int) -> Column:
    """Hex-encode values nested beyond ``max_depth`` in valid JSON that may be too deep for Spark."""

    def consume_token(state: Column, token: Column) -> Column:
        level_delta = (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        level = state["level"] + level_delta
        end = state["end"] + F.length(token)
        written, text = state["written"], state["text"]
        nested_hex = F.hex(document.substr(written + 1, end - written))
        fragment = F.when(
            state["level"] > max_depth,
            F.format_string(f'"{_WAS_NESTED}%s"', nested_hex),
        )
        flushed_state = make_state(
            level, end, end, F.concat(text, fragment.otherwise(token))
        )
        return F.when(
            level > max_depth, make_state(level, end, written, text)
        ).otherwise(flushed_state)

    def make_state(*values: object) -> Column:
        names = ("level", "end", "written", "text")
        return F.struct(
            *(F.lit(value).alias(name) for value, name in zip(values, names))
        )

    tokens = F.regexp_extract_all(document, F.lit(_BRACKET_OR_CONTENT_PATTERN), 0)
    may_be_too_deep = F.regexp_count(document, F.lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    depth_limited = F.aggregate(tokens, make_state(0, 0, 0, ""), consume_token)["text"]
    return F.when(may_be_too_deep, depth_limited).otherwise(document)


def _first_non_space_char(text: Column) -> Column:
    return F.left(F.btrim(text, F.lit(" \t\r\n")), F.lit(1))


def _evaluate_once(expr: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to ``expr``, evaluating ``expr`` once however often ``fn`` references it."""
    return F.get(F.transform(F.array(expr), fn), 0)
