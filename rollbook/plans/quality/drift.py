"""Schema drift detection for profile service payloads: new fields and type changes."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, starmap

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.profiles import drop_empty
from rollbook.schemas import DECLARED_LEAVES
from rollbook.sources.tables import read_table

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PATH_STATS_SCHEMA = (
    "path string, json_type string, messages long, first_micros long, last_micros long"
)

# The structure of a JSON value: a type name for a scalar, (key, shape) pairs for an object, or
# the element shapes for an array.
Shape = str | tuple | frozenset | list

_JSON_TOKEN_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[^"\[\]{}]+|.', re.DOTALL)


def summarize_json_paths(messages: DataFrame) -> DataFrame:
    """Count messages per scalar JSON path and type, with first/last seen times and a declared flag.

    No built-in function traverses arbitrarily nested JSON, so this uses ``mapInArrow``. The Python
    step pre-aggregates each Arrow batch instead of emitting one row per value.
    """
    payloads = drop_empty(messages).select(
        "msg_value", F.unix_micros("msg_time").alias("micros")
    )
    declared_paths = [f"results[].{leaf}" for leaf in DECLARED_LEAVES]
    return (
        payloads.mapInArrow(_count_paths, _PATH_STATS_SCHEMA)
        .groupBy("path", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.timestamp_micros(F.min("first_micros")).alias("first_seen"),
            F.timestamp_micros(F.max("last_micros")).alias("last_seen"),
        )
        .withColumn("declared", F.col("path").isin(declared_paths))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field path and type on the topic, when it was seen, and whether it is declared.

    Reads ``profile_messages``. Returns one row per scalar ``path`` and ``json_type``, where ``[]``
    in a path denotes any array element, as in ``results[].name.first``.
    """
    return summarize_json_paths(read_table(spark, data_dir, "profile_messages"))


def _count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield path statistics per batch, extracting paths once per shape since most shapes repeat."""
    # Python accepts NaN and Infinity, which are invalid JSON; parse_constant=int rejects them.
    # Integers are parsed as floats because only the type matters and float has no digit limit.
    decoder = json.JSONDecoder(parse_constant=int, parse_int=float)
    for batch in batches:
        timestamps_by_shape = defaultdict(list)
        for payload, micros in zip(
            batch["msg_value"].to_pylist(), batch["micros"].to_pylist()
        ):
            timestamps_by_shape[_infer_payload_shape(payload, decoder)].append(micros)
        spans_by_path = defaultdict(list)
        for shape, timestamps in timestamps_by_shape.items():
            span = (len(timestamps), min(timestamps), max(timestamps))
            for typed_path in _extract_typed_paths(shape):
                spans_by_path[typed_path].append(span)
        if spans_by_path:
            yield pa.RecordBatch.from_pylist(
                list(starmap(_build_path_stats, spans_by_path.items()))
            )


def _build_path_stats(
    typed_path: tuple[str, str], spans: list[tuple[int, int, int]]
) -> dict:
    path, json_type = typed_path
    counts, first_timestamps, last_timestamps = zip(*spans)
    return {
        # A key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
        "path": path.encode(errors="replace").decode(),
        "json_type": json_type,
        "messages": sum(counts),
        "first_micros": min(first_timestamps),
        "last_micros": max(last_timestamps),
    }


def _infer_payload_shape(payload: bytes, decoder: json.JSONDecoder) -> Shape:
    """Return the payload's shape, or an empty shape if it is not a valid JSON object."""
    try:
        text = payload.decode()
        try:
            document = decoder.decode(text)
            return _infer_shape(document) if isinstance(document, dict) else ()
        except RecursionError:
            return _infer_shape_iteratively(text, decoder)
    except ValueError:
        return ()


def _infer_shape_iteratively(text: str, decoder: json.JSONDecoder) -> Shape:
    """Infer a flattened shape with the same paths as ``_infer_shape``, without recursion.

    Each object or array is decoded at its closing token, then replaced in its parent by a
    placeholder: a single-element array holding its index in ``shapes``.
    """
    shapes: list[Shape] = []
    token_stack: list[list[str]] = [[]]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        if token in ("{", "["):
            token_stack.append([])
        token_stack[-1].append(token)
        if token in ("}", "]") and len(token_stack) > 1:
            node = decoder.decode("".join(token_stack.pop()))
            children = node.values() if token == "}" else node
            child_shapes = [
                _JSON_TYPES.get(type(child)) or shapes[int(child[0])]
                for child in children
            ]
            token_stack[-1].append(f"[{len(shapes)}]")
            shapes.append(
                tuple(zip(node, child_shapes)) if token == "}" else child_shapes
            )
    (root_index,) = decoder.decode("".join(chain.from_iterable(token_stack)))
    return (
        tuple(_extract_typed_paths(shapes[-1]))
        if isinstance(shapes[int(root_index)], tuple)
        else ()
    )


def _infer_shape(node: dict | list) -> Shape:
    if isinstance(node, list):
        return frozenset(
            [_JSON_TYPES.get(type(child)) or _infer_shape(child) for child in node]
        )
    child_shapes = [
        _JSON_TYPES.get(type(child)) or _infer_shape(child) for child in node.values()
    ]
    return tuple(zip(node, child_shapes))


def _extract_typed_paths(root_shape: Shape) -> set[tuple[str, str]]:
    typed_paths, stack = set(), list(root_shape)
    while stack:
        path, shape = stack.pop()
        if isinstance(shape, str):
            typed_paths.add((path, shape))
        elif isinstance(shape, tuple):
            stack += [(f"{path}.{key}", child) for key, child in shape]
        else:
            stack += [(f"{path}[]", child) for child in shape]
    return typed_paths
