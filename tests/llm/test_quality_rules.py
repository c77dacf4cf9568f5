"""Tests for quality statistics against plain Python and the isolation forest on unlabelled data."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.isolation_forest import IsolationForest
from rollbook.llm.quality_rules import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labels_df,
    collect_sorted,
    long_text,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support.results import get_physical_plan

# Synthetic corruptions that the fixed quality rules do not detect.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word} {word} {word}" for word in words),
]


def by_hand(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_text_statistics_match_python_reference():
    rng = random.Random(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(1),
        generate_text(1),
        long_text(),
    ]
    texts += [
        "".join(rng.choices(["a ", "a\n", "é# ", "\r\n"], k=size))
        for size in range(200)
    ]
    actual = compute_text_statistics(pa.array(texts))
    expected = list(map(by_hand, texts))
    for name in expected[0]:
        assert actual[name].tolist() == [row[name] for row in expected], name


def test_isolation_forest_scores_outliers_highest():
    rng = np.random.default_rng(0)
    forest = IsolationForest([rng.normal(size=(128, 2)) for _ in range(50)], rng)
    inlier, borderline, outlier = forest.anomaly(np.array([[0, 0], [2, 0], [6, 6]]))
    assert inlier < 0.5 and inlier < borderline < outlier and outlier > 0.7


def test_fixed_rules_handle_boundary_values_and_edge_cases(spark):
    def make_repetitive_text(num_words):
        return " ".join([*"abcdefghi", *map(str, range(num_words - 18)), *"abcdefghi"])

    texts = [
        None,
        "",
        generate_text(0, 19),
        generate_text(0, 20),
        make_repetitive_text(59),
        make_repetitive_text(60),
        long_text(),
        "x",
        "x",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(7), None, None]), "kept", "n_words"
    )
    assert [row["kept"] for row in collect_sorted(score_quality(docs))] == [
        0,
        0,
        0,
        1,
        0,
        1,
        1,
        0,
        0,
    ]
    filtered_df = drop_low_quality(with_conflicting_columns(docs, "row"))
    assert [
        (row["doc_id"], row["kept"], row["row"]) for row in collect_sorted(filtered_df)
    ] == [(n, "mine", "mine") for n in (3, 5, 6)]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_quality_model_generalizes_to_unlabelled_documents(spark):
    texts = [
        generate_text(seed, 30 + seed % 200, "bb" if seed % 3 else "aa")
        for seed in range(600)
    ]
    for seed in range(0, 600, 5):
        texts[seed] = TEXT_CORRUPTIONS[seed % 4](split_on_whitespace(texts[seed]))
    docs = documents(spark, texts)
    edge_case_labels = [(1, 1), (2, 0), (None, 0), (400, None)]
    labels_df = make_labels_df(
        spark, "quality", [(n, int(n % 5 > 0)) for n in range(300)] + edge_case_labels
    )
    model = fit_quality_model(
        with_conflicting_columns(docs, "label", "point"), labels_df, most_examples=150
    )
    predictions = [row["kept"] for row in collect_sorted(score_quality(docs, model))]
    assert predictions == [seed % 5 > 0 for seed in range(600)]


@pytest.mark.parametrize("known", [{}, {0: 0}, {0: 1}, {0: 1, 1: 1, 2: 1}], ids=str)
def test_keeps_clean_documents_when_labels_are_insufficient(spark, known):
    docs = documents(spark, [generate_text(seed) for seed in range(5)])
    model = fit_quality_model(docs, make_labels_df(spark, "quality", known))
    assert drop_low_quality(docs, model).count() == 5
