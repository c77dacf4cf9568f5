"""Convert a schemaless collection to a table with one typed column per field."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.payloads import object_fields
from rollbook.sources.locations import open_documents
from rollbook.sources.scratch import materialize
from rollbook.sources.tables import resolve_output_folder, read_table, write_table

# Maps each inferred type to its Spark type.
COLUMN_TYPES = {
    "integer": "long",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "json": "string",
}


def infer_typed_table(lines: DataFrame, most_columns: int = 10_000) -> DataFrame:
    """Return one row per JSON object line, with its ``line_id`` and a typed column per distinct key.

    Objects, arrays and mixed types are stored as JSON text. Names that collide case-insensitively
    get a numeric suffix, so column metadata records the original ``field`` and the ``column_type``.

    Args:
        most_columns: Maximum number of distinct keys. Exceeding it raises an error, since that many
            keys are likely data values rather than field names.
    """
    fields = object_fields(F.col("doc_json")).alias("fields")
    documents = materialize(lines.select("line_id", fields))
    json_type = F.col("kind")
    overflows_long = (json_type == "integer") & F.col("value").try_cast("long").isNull()
    json_types = F.collect_set(
        F.when(overflows_long, "double").when(json_type != "null", json_type)
    )
    field_types = (
        documents.select(F.inline("fields"))
        .groupBy("field")
        .agg(json_types)
        .take(most_columns + 1)
    )
    if len(field_types) > most_columns:
        raise ValueError(f"the documents have more than {most_columns} different keys")

    columns, used_names = [], {"", "line_id"}
    for field, observed_types in sorted(field_types):
        candidate_names = (
            f"{field}_{suffix}" if suffix > 1 else field for suffix in count(1)
        )
        name = next(
            name for name in candidate_names if name.casefold() not in used_names
        )
        used_names.add(name.casefold())
        column_type = _infer_column_type(set(observed_types))
        value = _cast_entry(F.try_element_at("by_name", F.lit(field)), column_type)
        columns.append(
            value.alias(name, metadata={"field": field, "column_type": column_type})
        )
    indexed = documents.dropna().withColumn(
        "by_name", F.map_from_arrays("fields.field", "fields")
    )
    return indexed.select("line_id", *columns)


def unpivot_typed_table(table: DataFrame) -> DataFrame:
    """Unpivot ``infer_typed_table`` output to one row per non-null value, with a column per type."""

    def build_cell(field: str, column_type: str, value: Column) -> Column:
        value_columns = [
            (value if name == column_type else F.lit(None))
            .cast(spark_type)
            .alias(f"{name}_value")
            for name, spark_type in COLUMN_TYPES.items()
        ]
        metadata_columns = F.lit(field).alias("field"), F.lit(column_type).alias(
            "column_type"
        )
        return F.when(value.isNotNull(), F.struct(*metadata_columns, *value_columns))

    aliases = [f"column{index}" for index in range(1, len(table.columns))]
    cells = [
        build_cell(**column.metadata, value=F.col(alias))
        for column, alias in zip(table.schema[1:], aliases)
    ]
    non_null_cells = F.array_compact(
        F.array(*cells or [build_cell("", "json", F.lit(None))])
    )
    return table.toDF("line_id", *aliases).select("line_id", F.inline(non_null_cells))


def snapshot_inferred_collection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collection: str | None = None,
) -> DataFrame:
    """Snapshot a schemaless collection to a table with an inferred, typed column per field.

    Reads the live collection at ``collection`` if given, otherwise ``collection_dump``, and writes
    ``collection_snapshot``. Returns its non-null values, keyed by ``line_id`` and ``field``.
    """
    if collection:
        lines = open_documents(collection).dump(spark)
    else:
        lines = read_table(spark, data_dir, "collection_dump")
    folder = resolve_output_folder(spark, data_dir, output_dir)
    return unpivot_typed_table(
        write_table(infer_typed_table(lines), folder, "collection_snapshot")
    )


def _infer_column_type(json_types: set[str]) -> str:
    if json_types == {"integer", "double"}:
        return "double"
    return next(
        (column_type for column_type in COLUMN_TYPES if json_types == {column_type}),
        "json",
    )


def _cast_entry(entry: Column, column_type: str) -> Column:
    value = entry["value"]
    if column_type != "json":
        return value.cast(COLUMN_TYPES[column_type])
    quoted = F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    return F.when(entry["kind"] == "string", quoted).otherwise(value)
