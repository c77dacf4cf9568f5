"""Score documents against a word or n-gram count table that may be too large for one machine.

A bounded number of the most frequent entries (the head) are broadcast and looked up map-side. This
keeps most occurrences, and all hot keys, out of the shuffle. The long tail stays partitioned and
is joined.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import flat_map, broadcast_model, sanitize_text
from rollbook.llm.words import mix64
from rollbook.operators.joins import salted_join, sample_for_skew

# Maximum size of the tail's Bloom filter, in 64-bit words. Each key sets three bits in one word,
# indexed by the 6-bit fields of the key that start at these shifts.
_MAX_BLOOM_WORDS = 2**20
_BLOOM_SHIFTS = (40, 46, 52)

_ROW_KEY_COLUMNS = ("doc_id", "variant")


class KeyOccurrences(NamedTuple):
    """The 64-bit keys in a batch of texts, each key's text index, and each text's token count."""

    keys: np.ndarray
    owners: np.ndarray
    n_tokens: np.ndarray


class _BroadcastLookup(NamedTuple):
    """The head of the table and a Bloom filter of the tail's keys, broadcast to every worker."""

    keys: pd.Index
    weights: np.ndarray
    tail_filter: np.ndarray


def with_row_key(docs_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``doc_id``, ``variant``, the passthrough columns and sanitized ``text``.

    ``variant`` distinguishes rows that share a ``doc_id``.
    """
    return docs_df.select(
        "doc_id", variant_hash(*passthrough_cols), *passthrough_cols, sanitize_text()
    )


def variant_hash(*passthrough_cols: str) -> Column:
    """Return a hash of a row's text and passthrough columns."""
    return F.hash(sanitize_text(), *passthrough_cols).alias("variant")


def sum_weights(
    docs_df: DataFrame,
    extract_keys: Callable[[pa.Array], KeyOccurrences],
    weights_df: DataFrame,
    head_size: int,
    mostly_absent: bool = False,
) -> DataFrame:
    """Sum the weights of all keys in each document. Keys missing from the table contribute zero.

    Args:
        docs_df: Output of ``with_row_key``. Duplicate rows produce a single result.
        weights_df: A materialized table with a unique ``key``, its ``weight``, and a ``count`` >= 1.
        head_size: Maximum number of entries to broadcast. Does not affect the results.
        mostly_absent: Use a Bloom filter of bounded size to drop missing keys before the join.

    Returns:
        All columns except ``text``, followed by ``n_tokens``, ``n_found`` and the ``total`` weight.
    """
    min_count, tail_size = _find_head_threshold(weights_df, head_size)
    head = (
        weights_df.where(F.col("count") >= min_count).select("key", "weight").toArrow()
    )
    tail_df = weights_df.where(F.col("count") < min_count).select("key", "weight")
    tail_filter = (
        _build_bloom_filter(tail_df, tail_size)
        if mostly_absent or not tail_size
        else np.array([-1])
    )
    lookup = _BroadcastLookup(
        pd.Index(head["key"].to_numpy()), head["weight"].to_numpy(), tail_filter
    )
    broadcast_lookup = broadcast_model(docs_df.sparkSession, lookup)
    passthrough_cols = docs_df.drop(*_ROW_KEY_COLUMNS, "text").columns
    input_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in docs_df.drop("text").dtypes
    )
    output_ddl = f"{input_ddl}, key long, n_tokens long, n_found long, total double"

    def split_batch(batch: pa.RecordBatch) -> dict:
        return _split(
            batch, passthrough_cols, extract_keys(batch["text"]), broadcast_lookup.value
        )

    def build_probe_rows(df: DataFrame) -> DataFrame:
        head_sums = F.struct(*passthrough_cols, "n_tokens", "n_found", "total")
        summary = F.when(F.col("n_tokens").isNotNull(), head_sums).alias("own")
        return flat_map(df, "text", split_batch, output_ddl).select(
            *_ROW_KEY_COLUMNS, "key", summary
        )

    joined_df = salted_join(
        build_probe_rows(docs_df),
        tail_df,
        ["key"],
        "left",
        build_probe_rows(sample_for_skew(docs_df)),
    )
    tail_weight = F.when(F.col("own").isNull(), F.col("weight"))
    n_copies = F.sum("copies")
    # Group by the passthrough columns first so the large aggregation only has fixed-width numbers.
    partial_sums_df = joined_df.groupBy(
        *_ROW_KEY_COLUMNS, *(f"own.{name}" for name in passthrough_cols)
    ).agg(
        F.count("own").alias("copies"),
        F.max("own.n_tokens").alias("n_tokens"),
        (F.count(tail_weight) + F.coalesce(F.sum("own.n_found"), F.lit(0))).alias(
            "n_found"
        ),
        F.sum(F.coalesce(tail_weight, "own.total")).alias("total"),
    )
    return partial_sums_df.groupBy(*_ROW_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in (*passthrough_cols, "n_tokens")),
        (F.sum("n_found") / n_copies).cast("long").alias("n_found"),
        (F.sum("total") / n_copies).alias("total"),
    )


def _split(
    batch: pa.RecordBatch,
    passthrough_cols: list[str],
    occurrences: KeyOccurrences,
    lookup: _BroadcastLookup,
) -> dict:
    """Emit a summary row of head sums per text, and a probe row per candidate tail key."""
    n_texts = len(batch)
    head_indices = lookup.keys.get_indexer(occurrences.keys)
    head_hits = np.flatnonzero(head_indices >= 0)
    tail_candidates = np.flatnonzero(head_indices < 0)
    tail_candidates = tail_candidates[
        _might_contain(lookup.tail_filter, occurrences.keys[tail_candidates])
    ]
    summary_columns = {name: batch[name] for name in passthrough_cols} | {
        "n_tokens": occurrences.n_tokens,
        "n_found": np.bincount(occurrences.owners[head_hits], minlength=n_texts),
        "total": np.bincount(
            occurrences.owners[head_hits],
            lookup.weights[head_indices[head_hits]],
            n_texts,
        ),
    }
    text_ids = np.concatenate([np.arange(n_texts), occurrences.owners[tail_candidates]])
    summary_indices = pa.array(text_ids, mask=np.arange(len(text_ids)) >= n_texts)
    # Summary rows pass through the join with a synthetic key that only serves to avoid skew.
    synthetic_keys = mix64(
        batch["variant"].to_numpy() + (np.arange(n_texts) << 32)
    ).view(np.int64)
    return (
        {name: batch[name].take(text_ids) for name in _ROW_KEY_COLUMNS}
        | {
            name: pc.take(values, summary_indices)
            for name, values in summary_columns.items()
        }
        | {"key": np.concatenate([synthetic_keys, occurrences.keys[tail_candidates]])}
    )


def _find_head_threshold(counts_df: DataFrame, head_size: int) -> tuple[int, int]:
    """Return the head's count threshold and the number of entries below it.

    The threshold is the smallest power of two that at most ``head_size`` counts reach.
    """
    histogram = counts_df.groupBy(F.length(F.bin("count"))).agg(F.count("*")).collect()
    n_total = sum(n_entries for _, n_entries in histogram)
    n_head = 0
    for bit_length, n_entries in sorted(histogram, reverse=True):
        if n_head + n_entries > head_size:
            return 2**bit_length, n_total - n_head
        n_head += n_entries
    return 1, 0


def _build_bloom_filter(keys_df: DataFrame, n_entries: int) -> np.ndarray:
    bloom_filter = np.zeros(
        min(1 << n_entries.bit_length(), _MAX_BLOOM_WORDS), np.int64
    )
    if n_entries:
        mask_sql = " | ".join(
            f"shiftleft(1L, int(key >> {shift} & 63))" for shift in _BLOOM_SHIFTS
        )
        word_index = F.col("key").bitwiseAND(len(bloom_filter) - 1)
        indices, masks = (
            keys_df.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
            .columns
        )
        bloom_filter[indices.to_numpy()] = masks.to_numpy()
    return bloom_filter


def _might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys & (len(bloom_filter) - 1)]
    matches = 1
    for shift in _BLOOM_SHIFTS:
        matches = matches & (words >> ((keys >> shift) & 63))
    return matches.astype(bool)
