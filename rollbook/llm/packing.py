"""Pack documents into fixed-length training sequences, splitting only those that do not fit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.llm.batches import (
    wrap_values,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from rollbook.llm.bin_completion import pack_bins
from rollbook.llm.token_ids import ID_TYPE, JsonTokenizer, pack_ids
from rollbook.operators.partitions import target_parallelism
from rollbook.sources.scratch import materialize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append EOS, and split into chunks of up to ``max_length`` tokens.

    Null or empty text yields one chunk containing only the EOS id. Each row is treated as a
    separate document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.

    Returns:
        One row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
        offset in the document), ``length`` and the binary-packed ``ids``.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, JsonTokenizer(tokenizer_path))
    eos_bytes = pack_ids([eos_id])

    def encode_batch(texts: pa.Array) -> dict:
        return {"ids": wrap_values(tokenizer_bc.value.encode(texts), after=eos_bytes)}

    encoded = with_computed_columns(
        docs.select("doc_id", "text"), sanitize_text(), encode_batch, "ids binary"
    )
    bytes_per_id = ID_TYPE.itemsize
    num_tokens = (F.octet_length("ids") / bytes_per_id).cast("long")
    chunk_starts = F.posexplode(
        F.sequence(F.lit(0), num_tokens - 1, F.lit(max_length))
    ).alias("piece", "start")
    start = F.col("start")
    return encoded.select("doc_id", "ids", chunk_starts).select(
        "doc_id",
        "piece",
        "start",
        F.least(num_tokens - start, F.lit(max_length)).alias("length"),
        F.substring(
            "ids", (start * bytes_per_id + 1).cast("int"), max_length * bytes_per_id
        ).alias("ids"),
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_size: int = 8192, steps_per_chunk: int = 40
) -> DataFrame:
    """Bin-pack chunks into gap-free sequences, adding ``sequence_id`` and ``offset`` columns.

    Chunks are sharded by hash, so each shard follows the length distribution of the corpus. Packing
    shards independently wastes about half a sequence per shard. Chunks of equal length are placed
    in ``doc_id``, ``piece`` order. Input columns are preserved unless they share a name with an
    added column.

    Args:
        chunks: DataFrame with ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``.
        shard_size: Average number of chunks a task packs at a time.
        steps_per_chunk: Search budget per chunk for improving on a shard's best-fit packing. Every
            chunk is placed regardless of the search result.
    """
    # Hashing the source partition id spreads even exact duplicates across shards. Materialize the
    # result so that retried tasks see the same hashes.
    shard_hash = F.xxhash64("doc_id", "piece", "length", F.spark_partition_id())
    input_df = chunks.drop("sequence_id", "offset")
    hashed = materialize(
        input_df.select(shard_hash.alias("draw"), F.struct("*").alias("row"))
    )
    num_shards = max(1, -(-hashed.count() // shard_size))
    output_schema = (
        StructType([hashed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(
            [(pc.field("row", name), "ascending") for name in ("doc_id", "piece")]
        )
        lengths = pc.struct_field(sorted_shard["row"], "length").to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every length must be from 1 to {capacity}")
        bin_ids, offsets = _assign_bin_offsets(
            lengths, pack_bins(lengths, capacity, steps_per_chunk * len(lengths))
        )
        sequence_ids = bin_ids * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": sorted_shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = hashed.select(F.pmod("draw", F.lit(num_shards)).alias("shard"), "row")
    # Shards are small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    num_partitions = target_parallelism(chunks.sparkSession)
    packed = (
        sharded.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    grouped = packed.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("length")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    return grouped.select(
        "sequence_id",
        ids.alias("ids"),
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _assign_bin_offsets(lengths: list[int], bins: list[list[int]]) -> np.ndarray:
    """Return a two-row array with the bin index and offset of each chunk."""
    slots_by_length = defaultdict(list)
    for bin_id, sizes in reversed(list(enumerate(bins))):
        offset = sum(sizes)
        for size in reversed(sizes):
            offset -= size
            slots_by_length[size].append((bin_id, offset))
    return np.array([slots_by_length[length].pop() for length in lengths], np.int64).T
