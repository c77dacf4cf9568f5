"""Tests that per-word tokenization produces the same token IDs as tokenizing the full text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollbook.llm.token_ids import JsonTokenizer, pack_ids, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, vocabulary_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    parts = [
        *map(chr, range(256)),
        *"aé .,'s!" * 20,
        "\u0301",
        "\u0338",
        "Σ",
        "語",
        "<|endoftext|>",
    ]
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(0),
        generate_text(1, lang="bb").title(),
    ]
    texts += ["".join(rng.choices(parts, k=12)) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    assert (
        JsonTokenizer(vocabulary_file(name)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.model")
