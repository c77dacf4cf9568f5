"""An n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

The model is a table, estimated and applied with joins. A token's log probability is a telescoping
sum over the orders: each order adds the log backoff weight of its context, if the context is known,
and a correction if the whole n-gram is. A text's log probability is thus a sum of weights over its
n-grams of all orders, and scoring needs neither token order nor sequential backoff lookups.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    sizes_to_offsets,
    flat_map,
    segment_ids,
    segment_positions,
    sanitize_text,
)
from rollbook.llm.count_join import KeyOccurrences, with_row_key, sum_weights
from rollbook.llm.words import mix64, split_words
from rollbook.operators.joins import lookup, sample_for_skew
from rollbook.sources.scratch import delete_materialized, materialize

_BEGIN, _END, _CHAIN = (int(value) | 1 for value in mix64(np.arange(3)))

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class NgramModel(NamedTuple):
    """A table of ``weight`` by n-gram ``key``, and the base log10 probability of every token."""

    order: int
    table: DataFrame
    floor: float


def train_kneser_ney(
    docs: DataFrame, order: int = 3, vocabulary_size: int = 10**8
) -> NgramModel:
    """Train a model on all words of all texts. An empty corpus gives a uniform distribution.

    Texts are split on ASCII whitespace without normalization, and an end token is appended. From
    its third consecutive occurrence a word counts as a different token, so that long repetitions
    are scored by how often they occur in the training data.

    Args:
        vocabulary_size: The number of words, seen or unseen, that share the unigram backoff mass.
    """
    counts, levels = _adjusted_counts(docs, order), []
    for n in range(1, order + 1):
        renames = {
            f"gram{n}": "gram",
            f"context{n}": "context",
            f"gram{n - 1}": "suffix",
        }
        ngrams = counts[n].withColumnsRenamed(renames)
        if levels:
            suffixes = levels[-1].select("gram", "probability").toDF("suffix", "lower")
            with_lower_order = lookup(ngrams, suffixes, ["suffix"], "inner")
        else:
            with_lower_order = ngrams.withColumn("lower", F.lit(1 / vocabulary_size))
        levels.append(
            _interpolate(
                ngrams, with_lower_order.select("gram", "context", "count", "lower")
            )
        )

    unigram = levels[0].first()
    floor = math.log10((unigram.passed if unigram else 1) / vocabulary_size)
    correction = F.log10(F.col("probability") / (F.col("passed") * F.col("lower")))
    # Split each context's backoff weight evenly across its n-grams, so that the sum restores it.
    backoff_share = F.log10("passed") / F.col("followers")
    # New text contains a shorter n-gram far more often than a longer one with the same count.
    scaled_counts = [F.col("count") * 4 ** (order - n) for n in range(1, order + 1)]
    weights = [
        level.select("gram", correction, count)
        for level, count in zip(levels, scaled_counts)
    ]
    weights += [level.select("context", backoff_share, "count") for level in levels[1:]]
    by_key = (
        reduce(DataFrame.union, weights).toDF("key", "weight", "count").groupBy("key")
    )
    table = materialize(
        by_key.agg(F.sum("weight").alias("weight"), F.sum("count").alias("count"))
    )
    delete_materialized(*counts.values(), *levels)
    return NgramModel(order, table, floor)


def score_perplexity(
    docs: DataFrame, model: NgramModel, *passthrough_cols: str, head_size: int = 2**19
) -> DataFrame:
    """Return ``doc_id``, ``variant``, the passthrough columns, ``n_tokens`` and ``perplexity``.

    A null or empty text is scored as just the end token. Duplicate rows yield one result, and
    ``variant`` distinguishes different rows with the same id or a null id. Other columns are
    ignored.
    """
    texts = with_row_key(docs, *passthrough_cols)
    extract_keys = partial(_ngram_occurrences, order=model.order)
    sums = sum_weights(texts, extract_keys, model.table, head_size, mostly_absent=True)
    mean_log_prob = model.floor + F.col("total") / F.col("n_tokens")
    return sums.withColumn("perplexity", F.pow(10, -mean_log_prob)).drop(
        "n_found", "total"
    )


def compute_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _FALLBACK_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3))
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _adjusted_counts(docs: DataFrame, order: int) -> dict[int, DataFrame]:
    """Return the n-grams of each order with their adjusted ``count`` and all their suffix keys.

    The highest order counts occurrences. Lower orders use continuation counts: the number of
    distinct words that precede the n-gram.
    """
    key_cols = [
        f"{prefix}{n}" for n in range(1, order + 1) for prefix in ("gram", "context")
    ]

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        ngrams, offsets = _ngram_keys(batch["text"], order)
        targets = np.flatnonzero(segment_positions(offsets) >= order)
        columns = {"context1": np.zeros_like(targets)}
        for n, keys in enumerate(ngrams, 1):
            columns |= {f"gram{n}": keys[targets], f"context{n + 1}": keys[targets - 1]}
        return columns

    schema = ", ".join(f"{name} long" for name in key_cols)
    df = flat_map(docs.select(sanitize_text()), "text", extract_ngrams, schema)
    counts = {}
    for n in range(order, 0, -1):
        df = counts[n] = materialize(df.groupBy(*key_cols[: 2 * n]).count())
    return counts


def _interpolate(ngrams: DataFrame, with_lower_order: DataFrame) -> DataFrame:
    """Compute the interpolated ``probability`` of each n-gram.

    ``with_lower_order`` holds the same n-grams, with the probability of their suffix as ``lower``.
    """
    count_of_counts = (
        ngrams.filter(F.col("count") <= 4).groupBy("count").agg(F.count("*")).collect()
    )
    discounts = F.lit(list(compute_discounts(dict(count_of_counts))))
    discount = F.element_at(discounts, F.least("count", F.lit(3)).cast("int"))
    contexts = materialize(
        ngrams.groupBy("context").agg(
            F.sum("count").alias("seen"),
            F.count("*").alias("followers"),
            (F.sum(discount) / F.sum("count")).alias("passed"),
        )
    )
    level = lookup(
        with_lower_order, contexts, ["context"], "inner", sample_for_skew(ngrams)
    )
    probability = (F.col("count") - discount) / F.col("seen") + F.col("passed") * F.col(
        "lower"
    )
    level = materialize(level.withColumn("probability", probability).drop("seen"))
    delete_materialized(contexts)
    return level


def _ngram_keys(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the key of the n-gram ending at each token, for each order, and the text offsets.

    Every text is left-padded with ``order`` begin tokens.
    """
    words = split_words(texts)
    offsets = sizes_to_offsets(words.counts() + order + 1)
    tokens = np.full(offsets[-1], _BEGIN, np.uint64)
    tokens[offsets[1:] - 1] = _END
    positions = np.arange(len(words.ids)) + words.owners() * (order + 1) + order
    tokens[positions] = words.hashes()
    is_repeat = tokens == np.roll(tokens, 1)
    is_long_repeat = is_repeat & np.roll(is_repeat, 1) & (tokens != _BEGIN)
    tokens[is_long_repeat] = mix64(tokens[is_long_repeat])
    ngrams = [tokens]
    while len(ngrams) < order:
        ngrams.append(np.roll(ngrams[-1], 1) * _CHAIN + tokens)
    return [keys.view(np.int64) for keys in ngrams], offsets


def _ngram_occurrences(texts: pa.Array, order: int) -> KeyOccurrences:
    """Return all n-grams ending at a scored token or, as contexts only, at the last begin token."""
    ngrams, offsets = _ngram_keys(texts, order)
    mask = segment_positions(offsets) >= order - 1
    keys = np.concatenate([keys[mask] for keys in ngrams])
    return KeyOccurrences(
        keys, np.tile(segment_ids(offsets)[mask], order), np.diff(offsets) - order
    )
