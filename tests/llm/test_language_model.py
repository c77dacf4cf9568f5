"""Tests for the attention model and corpus scoring against naive reference implementations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.attention import (
    AttentionModel,
    ModelShape,
    Trainer,
    build_context_windows,
)
from rollbook.llm.batches import sizes_to_offsets
from rollbook.llm.count_join import with_row_key
from rollbook.llm.language_model import score_by_word_counts, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    long_text,
    generate_text,
    vocabulary_file,
    with_conflicting_columns,
    split_on_whitespace,
)


@pytest.fixture
def model():
    attention_model = AttentionModel(
        np.arange(12) ** 2, ModelShape(width=4, context=6, overlap=2, classes=4)
    )
    attention_model.weights = np.random.default_rng(0).normal(
        0, 0.5, attention_model.weights.shape
    )
    return attention_model


def score(model, ids):
    return model.log10_probabilities(np.array(ids), np.array([0, len(ids)]))[0]


def expected_base_scores(texts, held_out):
    tokens = [[*split_on_whitespace(text, lower=True), None] for text in texts]
    counts = Counter(
        token for row, skip in zip(tokens, held_out) if not skip for token in row
    )
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            len(row),
            sum(token in counts for token in row),
            counts.total(),
            pytest.approx(
                sum(math.log10((counts[token] + 1) / smoothed_total) for token in row)
            ),
        )
        for row in tokens
    ]


def actual_base_scores(rows):
    return [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in rows
    ]


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_context_windows_count_each_token_once(overlap):
    offsets = sizes_to_offsets(np.arange(2, 30))
    windows = build_context_windows(np.arange(offsets[-1]), offsets, 6, overlap)
    assert windows.targets[windows.counted].tolist() == sorted(
        set(range(offsets[-1])) - set(offsets)
    )
    assert (windows.inputs + 1 == windows.targets)[windows.counted].all()


@pytest.mark.parametrize("length", [2, 5, 7, 16])
def test_next_token_probabilities_are_normalized_and_causal(model, length):
    prefix = random.Random(length).choices(range(12), k=length)
    probs = [
        10 ** (score(model, [*prefix, token]) - score(model, prefix))
        for token in range(12)
    ]
    assert sum(probs) == pytest.approx(1)


def test_batched_scores_match_per_token_attention():
    """With equal counts and more classes than tokens, the output reduces to a flat softmax."""
    attention_model = AttentionModel(
        np.zeros(8), ModelShape(width=4, context=6, overlap=2, classes=64)
    )
    rng = np.random.default_rng(2)
    attention_model.weights = rng.normal(0, 1.5, attention_model.weights.shape)
    token_embeddings, position_embeddings, w_query, w_key, w_value, w_output = np.split(
        attention_model.weights, [8, 14, 18, 22, 26]
    )

    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    def log10_prob(ids, pos):
        start = max(0, (pos - 3) // 4 * 4)
        x = token_embeddings[ids[start:pos]] + position_embeddings[: pos - start]
        attention_output = softmax(x @ w_key.T @ w_query @ x[-1] / 64) @ x @ w_value.T
        return math.log10(
            softmax(w_output @ np.tanh(x[-1] + attention_output))[ids[pos]]
        )

    sequences = [rng.integers(0, 8, length) for length in (2, 7, 9000, 8, 30)]
    actual = attention_model.log10_probabilities(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )
    expected = [
        sum(log10_prob(ids, pos) for pos in range(1, len(ids))) for ids in sequences
    ]
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    batch = build_context_windows(
        np.random.default_rng(1).integers(0, 12, 20), np.array([0, 9, 20]), 6, 0
    )
    row_indices, gradient = model.gradient(batch)
    loss = -model.log_likelihoods(batch).sum()
    for (i, column), derivative in np.ndenumerate(gradient):
        model.weights[row_indices[i], column] += 1e-6
        assert (-model.log_likelihoods(batch).sum() - loss) / 1e-6 == pytest.approx(
            derivative, abs=1e-4
        )
        model.weights[row_indices[i], column] -= 1e-6


def test_attention_learns_dependencies_beyond_previous_token():
    """Each sequence is [0, x, 1, x], so predicting the last token requires looking back two."""
    x = np.random.default_rng(0).integers(2, 6, 200_000)
    ids = np.column_stack([0 * x, x, 0 * x + 1, x]).ravel()
    trainer = Trainer(
        AttentionModel(np.bincount(ids), ModelShape(context=4, overlap=0)), rate=0.1
    )
    trainer.learn(ids, np.arange(0, len(ids) + 1, 4))
    assert score(trainer.model, [0, 3, 1, 3]) > score(trainer.model, [0, 3, 1, 4]) + 1


@pytest.mark.parametrize("head_size", [0, 40, 10**6])
def test_word_scores_are_independent_of_head_size(cluster, head_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed).title() if seed % 2 else generate_text(seed)
            for seed in range(30)
        ),
    ]
    docs = documents(cluster, texts).withColumn("held_out", F.col("doc_id") % 3 == 0)
    rows = collect_sorted(
        score_by_word_counts(with_row_key(docs, "held_out"), head_size)
    )
    assert actual_base_scores(rows) == expected_base_scores(
        texts, [i % 3 == 0 for i in range(len(texts))]
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    def sample_phrases(seed):
        phrases = [
            "the cat sat down",
            "a dog ran off",
            "we eat fresh bread",
            "it rains all day",
        ]
        return random.Random(seed).choices(phrases, k=60)

    ordered = " ".join(sample_phrases(-5))
    shuffled = " ".join(random.Random(0).sample(ordered.split(), k=240))
    texts = [
        ordered,
        shuffled,
        long_text(),
        *EDGE_CASE_TEXTS,
        *(" ".join(sample_phrases(seed + 10)) for seed in range(600)),
    ]
    texts += ["first variant", "second variant", "no id", "no id"]
    ids = [*range(len(texts) - 4), 900, 900, None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids), "ids", "score", "held_out", "variant"
    )
    rows = collect_sorted(
        score_documents(
            docs, F.col("doc_id") < 3, vocabulary_file("piece_bpe_32k.model")
        )
    )
    assert (
        actual_base_scores(rows)
        == expected_base_scores(texts, [i < 3 for i in range(len(texts))])[:-1]
    )
    assert rows[0]["score"] > rows[1]["score"] / 2
    assert all(-math.inf < row["score"] < 0 for row in rows)


def test_subword_distribution_is_uniform_without_training_data(spark):
    docs = documents(spark, ["a b"])
    path = vocabulary_file("piece_bpe_32k.model")
    (row,) = collect_sorted(score_documents(docs, F.lit(True), path))
    assert (row["base_score"], row["n_known"], row["train_tokens"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(-3 * math.log10(32000), rel=1e-5)
