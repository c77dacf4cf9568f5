"""Tests for the executor-side helpers shared by all corpus operators."""

import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import flat_map, sanitize_text, with_computed_columns
from rollbook.llm.memo import WordCache
from rollbook.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    split_on_whitespace,
)


def test_split_words_splits_on_ascii_whitespace():
    words = split_words(pa.array([text or "" for text in EDGE_CASE_TEXTS])[1:])
    decoded = pa.LargeListArray.from_arrays(
        words.bounds, words.vocabulary.take(words.ids)
    )
    assert decoded.to_pylist() == [
        split_on_whitespace(text) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_large_batches_are_processed_in_chunks(spark):
    def describe_batch(texts):
        lowered = pc.ascii_lower(texts.cast(pa.large_string()))
        return {
            "start": pc.utf8_slice_codeunits(lowered, 0, 1),
            "rows": [len(texts)] * len(texts),
        }

    docs = documents(spark, [c * 600_000 for c in "ABCDEF"])
    schema = "start string, rows long"
    computed_df = with_computed_columns(docs, sanitize_text(), describe_batch, schema)
    for result_df in (
        computed_df,
        flat_map(docs, "text", lambda batch: describe_batch(batch["text"]), schema),
    ):
        rows = collect_sorted(result_df, "start")
        assert [row["start"] for row in rows] == list("abcdef")
        assert max(row["rows"] for row in rows) == 2


def test_full_cache_retains_oldest_entries_and_returns_correct_values():
    cache, cache_misses = WordCache(size=300), []

    def compute(words):
        cache_misses.extend(words)
        return [word.encode() * int(word) for word in words]

    for start in [*range(0, 40, 4), 0, 20]:
        words = [str(number) for number in range(start, start + 4)]
        actual = cache.recall(pa.array(words), compute).to_pylist()
        assert actual == [word.encode() * int(word) for word in words]
    assert cache_misses.count("1") == 1 and cache_misses.count("21") == 2
