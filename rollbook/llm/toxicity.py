"""Toxicity scoring by comparing how well two zstandard dictionaries compress a text's word windows.

A toxic document is mostly non-toxic text, so dictionaries optimized only for compressing each class
end up similar. The toxic dictionary is therefore trained contrastively, on windows that are common
in toxic documents and rare in others. The non-toxic dictionary holds the most frequent non-toxic
windows. Compression rewards partial matches, so unseen inflected and compound forms also count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    flat_map,
    reduce_segments,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from rollbook.llm.compression import GAIN_STEPS, CompressionDictionaries, word_windows
from rollbook.llm.labels import clean_labels
from rollbook.llm.words import TokenizedTexts, mix64, valid_window_starts, window_hashes
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import delete_materialized, materialize

_FOLDS = 3

# A text's features are its length and the compression gains of its top-k distinct windows.
_TOP_K_WINDOWS = 3

# Maximum bytes per word in a dictionary entry. Longer windows are still scored.
_MAX_ENTRY_LENGTH = 128

_CLUSTER_SHINGLE_SIZE = 4
_RIDGE_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for dictionary training.

    Attributes:
        window_words: Number of words per sliding window. The stride is one word.
        dictionary_windows: Maximum number of windows in each dictionary.
        least_evidence: Minimum log-likelihood ratio for a window to be considered toxic.
        least_purity: Minimum toxic fraction among the documents containing a window.
    """

    window_words: int = 1
    dictionary_windows: int = 4000
    least_evidence: float = 8.0
    least_purity: float = 0.75


class ToxicityModel(NamedTuple):
    """Compression dictionaries and the logistic weights that map features to a probability."""

    window_words: int
    dictionaries: CompressionDictionaries
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train the dictionaries and calibrate their scores, using all labelled documents for both.

    Calibration uses out-of-fold features: each document is scored with a toxic dictionary trained
    without it or its near-duplicates. If only one class is present, every text scores close to that
    label; with no labels, every text scores 0.5.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1). Scores depend only on the document text.
    """
    window_size = config.window_words
    labels = clean_labels(labels, "toxic")
    labelled = lookup(docs.select("doc_id", "text"), labels, ["doc_id"], "inner")
    examples = materialize(labelled.select("label", sanitize_text()))
    counts = _count_windows(examples, window_size)
    *fold_dictionaries, final_dictionaries = _train_dictionaries(counts, config)
    dictionaries_bc = broadcast_model(docs.sparkSession, fold_dictionaries)

    def compute_out_of_fold_features(batch: pa.RecordBatch) -> dict:
        folds = _minhash_cluster_ids(word_windows(batch["text"], window_size)) % _FOLDS
        features = np.zeros((len(batch), _TOP_K_WINDOWS + 1), np.int64)
        for fold, dictionaries in enumerate(dictionaries_bc.value):
            in_fold = folds == fold
            features[in_fold] = _compute_compression_features(
                dictionaries, batch["text"].filter(in_fold), window_size
            )
        return {"label": batch["label"], "evidence": list(features)}

    # Features have low cardinality, so the collected counts stay small for any number of documents.
    features_df = flat_map(
        examples,
        "text",
        compute_out_of_fold_features,
        "label int, evidence array<long>",
    )
    targets, feature_lists, sample_counts = (
        features_df.groupBy("label", "evidence").count().toArrow().columns
    )
    delete_materialized(labels, examples, counts)
    design_matrix = _design_matrix(
        pc.list_flatten(feature_lists).to_numpy().reshape(-1, _TOP_K_WINDOWS + 1)
    )
    weights = _fit_logistic(design_matrix, targets.to_numpy(), sample_counts.to_numpy())
    return ToxicityModel(window_size, final_dictionaries, weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full ``text``, adding ``score``, ``predicted`` and its top window's ``gain``.

    ``score`` is the calibrated toxicity probability; ``predicted`` is 1 at or above the threshold.
    Null or empty texts score like any other text with no signal. Rows are scored independently,
    including duplicates, with no shuffle. Empty input is supported. Existing columns are preserved
    unless they share a name with an output column.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        window_size, dictionaries, weights = model_bc.value
        features = _compute_compression_features(dictionaries, texts, window_size)
        probabilities = _sigmoid(_design_matrix(features) @ weights)
        predicted = (probabilities >= threshold).astype(np.int32)
        return {
            "score": probabilities,
            "predicted": predicted,
            "gain": features[:, 0] / GAIN_STEPS,
        }

    return with_computed_columns(
        docs, sanitize_text(), score_batch, "score double, predicted int, gain double"
    )


def _compute_compression_features(
    dictionaries: CompressionDictionaries, texts: pa.Array, window_size: int
) -> np.ndarray:
    """Return each text's top-k compression gains and log2 window count as integers."""
    windows = word_windows(texts, window_size)
    log_length = np.log2(windows.counts() + 1).astype(np.int64)
    return np.column_stack(
        [dictionaries.best_gains(windows, _TOP_K_WINDOWS), log_length]
    )


def _minhash_cluster_ids(windows: TokenizedTexts) -> np.ndarray:
    """Return one MinHash per text as a cluster ID that most of its near-duplicates share."""
    hashes = windows.hashes()
    starts = valid_window_starts(windows.bounds, _CLUSTER_SHINGLE_SIZE)
    shingles = mix64(window_hashes(hashes, _CLUSTER_SHINGLE_SIZE)[starts])
    min_hashes = reduce_segments(
        np.minimum, shingles, np.searchsorted(starts, windows.bounds)
    )
    short_text_hashes = reduce_segments(np.add, hashes, windows.bounds)
    return (np.where(min_hashes > 0, min_hashes, short_text_hashes) >> 1).astype(
        np.int64
    )


def _count_windows(examples: DataFrame, window_size: int) -> DataFrame:
    """Count the non-toxic documents and toxic clusters containing each ``window``, per fold.

    Toxic documents count once per near-duplicate cluster. Otherwise, every rare word in a heavily
    duplicated document would look toxic.
    """

    def count_batch(batch: pa.RecordBatch) -> dict:
        windows = word_windows(batch["text"], window_size)
        labels = batch["label"].to_numpy()
        cluster_ids = _minhash_cluster_ids(windows)
        doc_indices, window_ids = windows.distinct()
        group_ids = np.where(labels == 1, cluster_ids, cluster_ids % _FOLDS)
        occurrences = pa.table(
            {
                "id": window_ids,
                "label": labels[doc_indices],
                "family": group_ids[doc_indices],
            }
        )
        counts = occurrences.group_by(
            occurrences.column_names, use_threads=False
        ).aggregate([([], "count_all")])
        columns = {name: counts[name].combine_chunks() for name in counts.column_names}
        return columns | {"window": windows.vocabulary.take(columns["id"])}

    schema = "window string, label int, family long, count_all long"
    batch_counts = flat_map(examples, "text", count_batch, schema)
    group_counts = batch_counts.groupBy("window", "label", "family").agg(
        F.sum("count_all").alias("documents")
    )
    agg_exprs = []
    for fold in range(_FOLDS):
        in_fold = F.col("family") % _FOLDS == fold
        is_toxic = F.col("label") == 1
        non_toxic_count = F.when(in_fold & ~is_toxic, F.col("documents")).otherwise(0)
        agg_exprs += [
            F.count_if(in_fold & is_toxic).alias(f"toxic{fold}"),
            F.sum(non_toxic_count).alias(f"ordinary{fold}"),
        ]
    return materialize(group_counts.groupBy("window").agg(*agg_exprs))


def _train_dictionaries(
    counts: DataFrame, config: ToxicityTrainingConfig
) -> list[CompressionDictionaries]:
    """Train dictionary pairs with each fold held out of the toxic side, then with all folds."""
    training_folds = [set(range(_FOLDS)) - {held_out} for held_out in range(_FOLDS + 1)]
    class_counts = [
        [_sum_fold_counts(class_name, folds) for class_name in ("toxic", "ordinary")]
        for folds in training_folds
    ]
    base_rates = [
        (F.sum(toxic) + 1) / (F.sum(toxic + non_toxic) + 2)
        for toxic, non_toxic in class_counts
    ]
    candidates = counts.filter(
        F.octet_length("window") <= _MAX_ENTRY_LENGTH * config.window_words
    )

    def get_top_windows(score: Column, min_score: float) -> list[str]:
        ranked = (
            candidates.filter(score >= min_score)
            .orderBy(score.desc(), "window")
            .select("window")
        )
        return ranked.limit(config.dictionary_windows).toArrow()["window"].to_pylist()

    frequent_windows = get_top_windows(
        _sum_fold_counts("ordinary", training_folds[-1]), 1
    )
    dictionaries = []
    for (toxic, non_toxic), base_rate in zip(
        class_counts, counts.agg(*base_rates).first()
    ):
        llr = _log_likelihood_ratio(
            toxic, non_toxic, base_rate or 0.5, config.least_purity
        )
        toxic_windows = dict.fromkeys(get_top_windows(llr, config.least_evidence))
        non_toxic_windows = [
            window for window in frequent_windows if window not in toxic_windows
        ]
        dictionaries.append(
            CompressionDictionaries(list(toxic_windows), non_toxic_windows)
        )
    return dictionaries


def _sum_fold_counts(class_name: str, folds: set[int]) -> Column:
    return sum(F.col(f"{class_name}{fold}") for fold in folds)


def _log_likelihood_ratio(
    toxic: Column, non_toxic: Column, base_rate: float, min_purity: float
) -> Column:
    """Return a window's log-likelihood ratio against ``base_rate``; null if purity is too low."""
    purity = F.try_divide(toxic, toxic + non_toxic)
    toxic_term = toxic * F.log(purity / base_rate)
    non_toxic_term = F.coalesce(
        non_toxic * F.log((1 - purity) / (1 - base_rate)), F.lit(0)
    )
    return F.when(purity >= max(base_rate, min_purity), toxic_term + non_toxic_term)


def _design_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features / GAIN_STEPS])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit logistic weights by Newton's method. An L2 penalty keeps them finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (counts * (probabilities - labels)) + _RIDGE_PENALTY * weights
        )
        hessian = features.T * (counts * probabilities * (1 - probabilities)) @ features
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights
