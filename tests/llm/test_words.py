"""Tests for word hashing on Arrow buffers against a regex tokenizer."""

from itertools import pairwise, product

import pyarrow as pa
import pytest

from rollbook.llm.words import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_on_whitespace

# Words that differ only in length, in one trailing byte, or in the order of their 8-byte blocks.
NEAR_IDENTICAL_WORDS = [
    *("a" + "\0" * size for size in range(26)),
    *("x" * size + suffix for size in (*range(26), 100_000) for suffix in "yz"),
    *map("".join, product(["aaaaaaaa", "bbbbbbbb", "aaaaaaab"], repeat=3)),
]


def hashes_by_text(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    return [hashes[start:end].tolist() for start, end in pairwise(offsets)]


def test_word_hashes_are_consistent_and_collision_free():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1),
        "\t".join(NEAR_IDENTICAL_WORDS),
        *NEAR_IDENTICAL_WORDS,
    ]
    pairs = {
        pair
        for batch in (texts, texts[::-1])
        for text, hashes in zip(batch, hashes_by_text(batch), strict=True)
        for pair in zip(split_on_whitespace(text), hashes, strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})


@pytest.mark.parametrize("texts", [[], [""], [" \n", ""]])
def test_batches_without_words_have_no_hashes(texts):
    assert hashes_by_text(texts) == [[] for _ in texts]
