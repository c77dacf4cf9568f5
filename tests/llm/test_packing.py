"""Tests for bin completion against exhaustive search and sequence packing against the tokenizer."""

import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from rollbook.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from rollbook.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from rollbook.llm.token_ids import pack_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    long_text,
    generate_text,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support.results import collect_tuples


def optimal_bin_count(sizes, capacity):
    @cache
    def min_extra_bins(remaining, free_space):
        candidates = {i for i, size in enumerate(remaining) if size <= free_space}
        if not candidates:
            return 1 + min_extra_bins(remaining, capacity) if remaining else 0
        return min(
            min_extra_bins(
                remaining[:i] + remaining[i + 1 :], free_space - remaining[i]
            )
            for i in candidates
        )

    return min_extra_bins(tuple(sorted(sizes)), 0)


def assert_valid_packing(bins, sizes, capacity):
    assert Counter(size for items in bins for size in items) == Counter(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(1000):
        low, high = rng.choice([(1, 30), (5, 15), (6, 18)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(12))]
        bins = pack_bins(sizes, 30, steps=10**6)
        assert_valid_packing(bins, sizes, 30)
        assert (
            bin_count_lower_bound(sizes, 30)
            <= len(bins)
            == optimal_bin_count(sizes, 30)
        ), sizes
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 30))
    assert num_improved > 10


@pytest.mark.parametrize("steps", [0, 50, 200_000])
def test_step_limited_search_packs_all_items(steps):
    sizes = random.Random(1).choices(range(200, 500), k=3000)
    bins = pack_bins(sizes, 1000, steps)
    assert_valid_packing(bins, sizes, 1000)
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000)) - (steps > 50)


def test_sequences_contain_every_token_once_without_gaps(spark):
    path = vocabulary_file("word_bpe_49k.json")
    capacity = 256
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 255,
        "a " * 256,
        long_text(),
        *(generate_text(n, n % 170) for n in range(600)),
    ]
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(documents(spark, texts), "ids", "start"),
        path,
        capacity,
        1,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "offset", "sequence_id"),
        capacity,
        shard_size=1000,
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_sorted(assemble_sequences(packed_df), "sequence_id")
    }

    rebuilt = [b""] * len(texts)
    for row in collect_sorted(packed_df, "piece"):
        assert (
            row["start"] == row["piece"] * capacity == len(rebuilt[row["doc_id"]]) // 4
        )
        ids = np.frombuffer(sequences[row["sequence_id"]]["ids"], "<u4")
        rebuilt[row["doc_id"]] += ids[row["offset"] :][: row["length"]].tobytes()
    tokenizer = Tokenizer.from_file(path)
    assert rebuilt == [
        pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        for text in texts
    ]
    lengths = [len(row["ids"]) // 4 for row in sequences.values()]
    assert max(lengths) == capacity and 4 * sum(lengths) == sum(map(len, rebuilt))
    assert len(lengths) < 1.01 * sum(lengths) / capacity


def test_packing_preserves_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a b c"] * 4, doc_id=[7, 7, None, None])
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, vocabulary_file("word_bpe_49k.json"), 8, 1), 8
    )
    assert collect_tuples(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 4),
        (1, 0),
        (1, 4),
    ]


def test_chunk_exceeding_capacity_raises(spark):
    with pytest.raises(PythonException, match="from 1 to 8"):
        pack_chunks(
            spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8
        ).collect()
