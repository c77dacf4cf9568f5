"""Read a schemaless JSON Lines export of a document collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.payloads import object_fields
from rollbook.operators.aggregates import get_latest_records
from rollbook.schemas import DOCUMENT_COLUMNS
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

_TEXT_COLUMNS = [name for name in DOCUMENT_COLUMNS if name != "age"]
_SCALAR_TYPES = ("string", "integer", "double", "boolean")


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return the occurrence count, non-null count and inferred type of each top-level key."""
    fields = lines.select(F.inline(object_fields(F.col("doc_json"))))
    type_counts = fields.groupBy("field", "kind").count()

    is_non_null = F.col("kind") != "null"
    observed_types = F.array_sort(F.collect_list(F.when(is_non_null, F.col("kind"))))
    inferred_type = (
        F.when(F.size(observed_types) == 0, "null")
        .when(F.size(observed_types) == 1, F.get(observed_types, 0))
        .when(observed_types == F.lit(["double", "integer"]), "double")
        .otherwise("mixed")
    )
    return type_counts.groupBy("field").agg(
        F.sum("count").alias("present"),
        F.sum(F.when(is_non_null, F.col("count")).otherwise(0)).alias("filled"),
        inferred_type.alias("inferred_type"),
    )


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed document columns to each line. ``object_id`` is null for invalid lines."""
    # Wrapping the parse in explode evaluates it once, however often its fields are read or filtered.
    parsed = lines.withColumn(
        "fields", F.explode(F.array(object_fields(F.col("doc_json"))))
    )
    id_fields = object_fields(_extract_field("fields", "_id", "object"))
    return parsed.withColumn("key", F.explode(F.array(id_fields))).select(
        _extract_field("key", "$oid", "string").alias("object_id"),
        *lines.columns,
        _parse_age().alias("age"),
        *(
            _extract_field("fields", name, *_SCALAR_TYPES).alias(name)
            for name in _TEXT_COLUMNS
        ),
    )


def load_dump_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the latest documents to ``analytics_docs`` and invalid lines to ``unusable_lines``."""
    parsed = parse_dump_lines(lines)
    is_valid = F.col("object_id").isNotNull()
    write_table(
        parsed.filter(~is_valid).select("line_id", "doc_json"), folder, "unusable_lines"
    )
    documents = get_latest_records(
        parsed.filter(is_valid).drop("doc_json"), ["object_id"], ["line_id"]
    )
    return write_table(documents, folder, "analytics_docs")


def infer_collection_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the collection export from all of its documents.

    Reads ``collection_dump``, skipping lines that are not JSON objects. Returns one row per
    top-level ``field``, with its document count (``present``), its non-null count (``filled``) and
    its ``inferred_type``, which is ``mixed`` if the types conflict.
    """
    return infer_fields(read_table(spark, data_dir, "collection_dump"))


def load_collection_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the collection export into a typed table and quarantine invalid lines.

    Reads ``collection_dump``, writes ``analytics_docs`` and ``unusable_lines``, and returns
    ``analytics_docs``. Documents are deduplicated by id, keeping the last line. An age that is
    neither a whole number nor a string of digits becomes null.
    """
    lines = read_table(spark, data_dir, "collection_dump")
    return load_dump_lines(lines, resolve_output_folder(spark, data_dir, output_dir))


def _extract_field(fields_column: str, name: str, *json_types: str) -> Column:
    """Return a field's text from ``object_fields`` output if its type is in ``json_types``."""
    matches = F.filter(
        fields_column,
        lambda entry: (entry["field"] == name) & entry["kind"].isin(*json_types),
    )
    return F.get(matches, 0)["value"]


def _parse_age() -> Column:
    """Parse age from a whole JSON number or digit string that fits in 32 bits, else return null."""
    digits = F.regexp_substr(
        _extract_field("fields", "age", "string"), F.lit(r"\A[0-9]+\z")
    )
    number = F.coalesce(
        _extract_field("fields", "age", "integer", "double"), digits
    ).try_cast("double")
    return F.when(number == F.rint(number), number.try_cast("int"))
