"""Filter low-quality documents with two base rules and anomaly detection on text statistics."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    flatten_bytes,
    reduce_segments,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from rollbook.llm.isolation_forest import IsolationForest
from rollbook.llm.labels import clean_labels
from rollbook.llm.words import (
    TokenizedTexts,
    mix64,
    split_words,
    valid_window_starts,
    window_hashes,
)
from rollbook.operators.joins import lookup, prefilter_by_keys
from rollbook.sources.scratch import materialize

STATISTICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of eight that the text holds more than once",
    "n_lines": "lines with a word",
    "n_exclamations": "exclamation marks",
    "n_capital_words": "words of several characters whose letters are all capitals",
    "n_short_words": "words of up to three characters",
    "n_echoes": "words equal to the one before",
}

_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30
_REPEAT_NGRAM_SIZE = 8
_SYMBOLS = b"#*$%&|<>"

# Each rule is (numerator, denominator, low, high), where low to high is the normal range. Features
# are the distance outside that range, so the forest wastes no splits on normal variation.
_RATIO_RULES = (
    ("word_chars", "n_words", 3.5, 7.5),
    ("n_short_words", "n_words", 0.15, 0.55),
    ("n_symbols", "n_words", 0, 0.1),
    ("n_exclamations", "n_words", 0, 0.1),
    ("n_capital_words", "n_words", 0, 0.1),
    ("n_echoes", "n_words", 0, 0.1),
    ("n_dup_lines", "n_lines", 0, 0.3),
)

# Pseudocount (words or lines) that smooths each ratio towards mid-range to stabilize short texts.
_PRIOR_SIZE = 25

_SCORE_STEPS = 1000


class QualityModel(NamedTuple):
    """An optional isolation forest and the minimum anomaly score that rejects a document."""

    forest: IsolationForest | None = None
    threshold: float = 1.0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    samples_per_tree: int = 256,
    junk_fraction: float = 0.08,
    most_examples: int = 20_000,
    false_reject_cost: float = 3.0,
    seed: int = 0,
) -> QualityModel:
    """Fit an isolation forest and its threshold on labelled documents that pass the base rules.

    No forest is fitted if fewer than two of those documents are labelled good. If none are labelled
    junk, the threshold is set above the score of every good document.

    Args:
        labels: DataFrame with ``doc_id`` and ``quality`` (1 for good, 0 for junk).
        junk_fraction: Fraction of each tree's sample drawn from junk. Some is needed for the splits
            to cover its range, but too much forms clusters that mask the anomalies.
        most_examples: Maximum number of training documents per label. The threshold is calibrated
            on all labelled documents.
        false_reject_cost: Cost of rejecting a good document relative to keeping a junk one.
    """
    labels = clean_labels(labels, "quality")
    labelled = prefilter_by_keys(docs.select("doc_id", "text"), labels.select("doc_id"))
    feature_schema = "failed boolean, point array<double>"
    features_df = with_computed_columns(
        labelled, sanitize_text(), _extract_features, feature_schema
    )
    features_df = materialize(
        features_df.where(~F.col("failed")).select("doc_id", "point")
    )
    examples = lookup(features_df, labels, ["doc_id"], "inner")
    junk, good = _sample_by_label(examples, most_examples, seed)
    if len(good) < 2:
        return QualityModel()

    rng = np.random.default_rng(seed)
    sample_size = min(samples_per_tree, len(good))
    num_junk = min(len(junk), round(junk_fraction * sample_size))
    feature_matrix = np.array(good + junk)

    def draw_subsample() -> np.ndarray:
        good_indices = rng.choice(len(good), sample_size - num_junk, replace=False)
        junk_indices = rng.choice(len(junk), num_junk, replace=False) + len(good)
        return feature_matrix[np.concatenate([good_indices, junk_indices])]

    forest = IsolationForest([draw_subsample() for _ in range(num_trees)], rng)
    return QualityModel(
        forest, _calibrate_threshold(forest, examples, false_reject_cost)
    )


def score_quality(docs: DataFrame, model: QualityModel = QualityModel()) -> DataFrame:
    """Add ``STATISTICS`` columns for the full ``text``, ``base_failed``, ``anomaly`` and ``kept``.

    A text fails the base rules if it has fewer than 20 words (including null or empty text) or if
    more than 30% of its words are in repeated n-grams. Other texts are kept if their anomaly score
    is below the model's threshold. Rows, including duplicates, are scored independently without a
    shuffle, and the input may be empty. Input columns are preserved unless they share a name with
    an added column.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        forest, threshold = model_bc.value
        stats = compute_text_statistics(texts)
        base_failed = _fails_base_rules(stats)
        scores = (
            forest.anomaly(_ratio_rule_features(stats))
            if forest
            else np.zeros(len(texts))
        )
        keep_mask = ~base_failed & (scores < threshold)
        return stats | {
            "base_failed": base_failed,
            "anomaly": scores,
            "kept": keep_mask,
        }

    output_fields = [f"{name} long" for name in STATISTICS]
    output_fields += ["base_failed boolean", "anomaly double", "kept boolean"]
    return with_computed_columns(
        docs, sanitize_text(), score_batch, ", ".join(output_fields)
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Return rows that pass ``score_quality``, with the input columns intact even if names clash."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return score_quality(wrapped, model).where("kept").select("row.*")


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` for each text. The input must not contain nulls."""
    words = split_words(texts)
    text_indices = words.owners()
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    repeats_previous = (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    num_lines, num_distinct_lines = _line_counts(texts)

    def count_chars(chars: bytes) -> np.ndarray:
        return words.total(
            reduce_segments(np.add, np.isin(vocab_bytes, list(chars)), vocab_offsets)
        )

    return {
        "n_words": words.counts(),
        "word_chars": words.total(word_lengths),
        "n_symbols": count_chars(_SYMBOLS),
        "n_dup_lines": num_lines - num_distinct_lines,
        "n_repeat_words": _count_repeated_words(words, text_indices),
        "n_lines": num_lines,
        "n_exclamations": count_chars(b"!"),
        "n_capital_words": words.total(is_upper & (word_lengths > 1)),
        "n_short_words": words.total(word_lengths <= 3),
        "n_echoes": reduce_segments(np.add, repeats_previous, words.bounds),
    }


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pa.table(
        {"owner": line_lists.value_parent_indices(), "line": line_lists.flatten()}
    )
    lines = lines.filter(pc.not_equal(pc.ascii_ltrim_whitespace(lines["line"]), ""))
    distinct_lines = lines.group_by(["owner", "line"], use_threads=False).aggregate([])
    text_indices = (table["owner"].to_numpy() for table in (lines, distinct_lines))
    return tuple(np.bincount(indices, minlength=len(texts)) for indices in text_indices)


def _count_repeated_words(
    words: TokenizedTexts, text_indices: np.ndarray
) -> np.ndarray:
    starts = valid_window_starts(words.bounds, _REPEAT_NGRAM_SIZE)
    ngram_hashes = window_hashes(
        mix64(words.ids + (text_indices << 32)), _REPEAT_NGRAM_SIZE
    )[starts]
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    words_covered = np.minimum(
        np.diff(repeated_starts, append=len(text_indices)), _REPEAT_NGRAM_SIZE
    )
    return np.bincount(
        text_indices[repeated_starts], words_covered, len(words.bounds) - 1
    ).astype(np.int64)


def _fails_base_rules(stats: dict[str, np.ndarray]) -> np.ndarray:
    num_words = stats["n_words"]
    num_repeated = stats["n_repeat_words"]
    return (num_words < _MIN_WORDS) | (
        100 * num_repeated > _MAX_REPEATED_PERCENT * num_words
    )


def _ratio_rule_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Build the forest's feature matrix, with one row per text and one column per ratio rule."""
    features = []
    for numerator, denominator, low, high in _RATIO_RULES:
        ratio = (stats[numerator] + _PRIOR_SIZE * (low + high) / 2) / (
            stats[denominator] + _PRIOR_SIZE
        )
        features.append(ratio - ratio.clip(low, high))
    return np.column_stack(features)


def _extract_features(texts: pa.Array) -> dict:
    stats = compute_text_statistics(texts)
    return {
        "failed": _fails_base_rules(stats),
        "point": list(_ratio_rule_features(stats)),
    }


def _sample_by_label(
    examples: DataFrame, max_per_label: int, seed: int
) -> tuple[list, list]:
    """Sample up to ``max_per_label`` feature vectors per label and return ``(junk, good)``."""
    label_counts = dict(examples.groupBy("label").count().collect())
    sample_hash = F.xxhash64("doc_id", F.lit(seed))

    def sample(label: int) -> list:
        is_sampled = (
            F.pmod(sample_hash, F.lit(label_counts.get(label, 1))) < max_per_label
        )
        sampled = examples.where((F.col("label") == label) & is_sampled)
        return (
            sampled.orderBy(sample_hash, "point")
            .limit(max_per_label)
            .toArrow()["point"]
            .to_pylist()
        )

    return sample(0), sample(1)


def _calibrate_threshold(
    forest: IsolationForest, examples: DataFrame, false_reject_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost, taking the median of ties."""
    forest_bc = broadcast_model(examples.sparkSession, forest)

    @F.arrow_udf("long")
    def compute_score_bucket(features: pa.Array) -> pa.Array:
        scores = forest_bc.value.anomaly(
            features.flatten().to_numpy().reshape(len(features), -1)
        )
        return pa.array((scores * _SCORE_STEPS).astype(np.int64))

    counts_below = np.zeros((2, _SCORE_STEPS + 1))
    for label, bucket, count in (
        examples.groupBy("label", compute_score_bucket("point")).count().collect()
    ):
        counts_below[label, bucket + 1 :] += count
    costs = counts_below[0] + false_reject_cost * (
        counts_below[1, -1] - counts_below[1]
    )
    best_buckets = np.flatnonzero(costs == costs.min())
    return float(best_buckets[len(best_buckets) // 2] / _SCORE_STEPS)
