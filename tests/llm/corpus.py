"""Synthetic texts and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Sequence
from functools import cache
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = {
    "aa": ["ba", "ko", "mi", "tur", "sen", "la", "o", "vin", "da", "re", "pol", "ne"],
    "bb": ["zü", "ch", "ée", "fu", "gho", "wa", "y", "ix", "qui", "jö", "hs", "ug"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    "  two  words ",
    "Tab\tand\r\nbreak\n\nÉCOLE école İstanbul ΟΔΟΣ",
    "no\u00a0break\u2003wide\x1cseparator\x85next",
    "\x00 nul \ufffd 😀 𝔘 日本語のテキスト e\u0301 \u0301",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|>. <|ENDOFTEXT|>",
    "it's 3.14, isn't it?! a.'s 2×. ÷, é. Þ! # * $ % & | < >",
    "▁marked▁ ▁▁" + " " * 37 + "x",
    "a" * 3000,
]


@cache
def _build_vocabulary(lang: str) -> tuple[list[str], list[float]]:
    words = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(_SYLLABLES[lang], repeat=size)
    ]
    return words, list(accumulate(1 / (rank + 3) for rank in range(len(words))))


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate seeded random lines of text with Zipf-like word frequencies."""
    vocabulary, cum_weights = _build_vocabulary(lang)
    words = random.Random(seed).choices(
        vocabulary, cum_weights=cum_weights, k=num_words
    )
    return "\n".join(
        " ".join(words[start : start + 15]) for start in range(0, num_words, 15)
    )


@cache
def long_text() -> str:
    """Return a text that exceeds the batch size used within tasks."""
    return generate_text(-1, 250_000)


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters only."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a documents DataFrame, defaulting to sequential IDs from 0 and a single language."""
    ids = pa.array(columns.get("doc_id", range(len(texts))), pa.int64())
    langs = pa.array(columns.get("lang", ["aa"] * len(texts)), pa.string())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), "lang": langs}
    )
    return spark.createDataFrame(table).coalesce(2)


def make_labels_df(
    spark: SparkSession, label_col: str, values: dict[int, int | None] | list[tuple]
) -> DataFrame:
    """Build a DataFrame of labels keyed by document ID."""
    pairs = list(values.items()) if isinstance(values, dict) else values
    ids, labels = ([pair[i] for pair in pairs] for i in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), label_col: pa.array(labels, pa.int32())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's names, plus one with a dotted name."""
    return df.withColumns(dict.fromkeys([*names, "extra.column"], F.lit("mine")))


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts sorted by the given column, nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def vocabulary_file(name: str) -> str:
    """Return the path to a public tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
