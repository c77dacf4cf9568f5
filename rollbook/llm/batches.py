"""Helpers for running vectorized code over text in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, object]

# Intermediate arrays take roughly 20x the size of the text chunk they are built from.
_CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def with_computed_columns(
    df: DataFrame,
    source_col: Column,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Add columns computed from a text or binary column, replacing any with the same names.

    Only the source column is sent to Python, and no shuffle is needed.

    Args:
        func: Maps a chunk of the source column to the new columns, keyed by name.
        schema_ddl: Schema of the new columns as a DDL string.
    """
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(chunk), arrow_schema)
            for chunk in _iter_chunks(values, values)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Wrap the UDF in a generator so it runs once, even if a downstream filter reads its output. It
    # must be an outer generator; otherwise Spark infers a filter that evaluates the UDF again.
    temp_col = f"computed_{uuid.uuid4().hex}"
    staged_df = df.withColumn(temp_col, compute_columns(source_col)).drop(
        *spark_schema.names
    )
    return staged_df.select("*", F.inline_outer(F.array(temp_col))).drop(temp_col)


def flat_map(
    df: DataFrame,
    source_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Map each chunk of rows, sized by the bytes in ``source_col``, to zero or more rows."""

    def map_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return map(func, chunks)

    return map_partitions(df, source_col, map_chunks, schema_ddl)


def map_partitions(
    df: DataFrame,
    source_col: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Like ``flat_map``, but ``func`` can keep state across the chunks of a partition."""
    _limit_batch_bytes(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _iter_chunks(batch, batch[source_col])
        )
        return (_to_record_batch(columns, arrow_schema) for columns in func(chunks))

    return df.mapInArrow(process_partition, spark_schema)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, along with its code, once to each Python worker.

    Workers reuse their copy across tasks, including anything the model has memoized.
    """
    return spark.sparkContext.broadcast(_PickleByValue(model))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array into binary values, one per pair of consecutive element offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def wrap_values(values: pa.Array, before: bytes = b"", after: bytes = b"") -> pa.Array:
    """Add a fixed byte prefix and suffix to each string or binary value."""
    prefix, suffix, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return pc.binary_join_element_wise(
        prefix, values.cast(pa.large_binary()), suffix, separator
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment to one value, such as its sum or minimum. Empty segments yield zero."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = operation.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


class _PickleByValue:
    """Unpickles to the wrapped value. A plain broadcast would need this package on the workers."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured.

    Spark holds several copies of each batch, so the default is too large for long texts.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_CHUNK_BYTES))


def _iter_chunks(rows: pa.Array | pa.RecordBatch, sized_by: pa.Array) -> Iterator:
    """Yield consecutive chunks of rows as copies, since some Arrow functions mishandle slices."""
    starts = sizes_to_offsets(pc.binary_length(sized_by).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // _CHUNK_BYTES)) + 1
    yield from map(rows.take, np.split(np.arange(len(rows)), split_points))
    pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )
