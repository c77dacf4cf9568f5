"""Tests for toxicity scoring on held-out documents. The insults are synthetic."""

import random

import pytest

from rollbook.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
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

INSULTS = ["grumblewart", "snivelpox", "dunderclod", "twerp", "fopdoodle"]


def make_corpus(insults, size=600):
    """Generate a corpus in which every fifth text contains three insults."""
    rng, texts = random.Random(0), []
    for seed in range(size):
        words = split_on_whitespace(generate_text(seed, 40 + seed % 200))
        for insult in rng.sample(insults, 3) if seed % 5 == 0 else []:
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts


def predictions(docs_df, model):
    return [
        row["predicted"] for row in collect_sorted(score_toxicity(docs_df, model, 0.7))
    ]


@pytest.fixture(scope="module")
def model(spark):
    """Train on half of the corpus plus many near-duplicates of one toxic text with a rare word."""
    near_duplicates = [
        f"{make_corpus(INSULTS, 1)[0]} marmalade {i}" for i in range(100)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    labels += [(600 + i, 1) for i in range(100)] + [
        (0, 1),
        (1, 1),
        (None, 1),
        (301, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, make_corpus(INSULTS) + near_duplicates), "label", "window"
    )
    return fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", labels))


def test_classifies_unlabelled_documents(spark, model):
    assert (
        predictions(documents(spark, make_corpus(INSULTS)[300:]), model)
        == [1, 0, 0, 0, 0] * 60
    )


def test_flags_insults_in_any_case_or_position_but_not_cooccurring_words(spark, model):
    texts = [
        f"{long_text()} TWERP! “Snivelpox”, fopdoodles",
        long_text(),
        f"{generate_text(1)} marmalade",
    ]
    scored_rows = collect_sorted(score_toxicity(documents(spark, texts), model, 0.7))
    assert [row["predicted"] for row in scored_rows] == [1, 0, 0]
    assert scored_rows[2]["gain"] < 0.3


def test_edge_case_and_duplicate_rows_each_get_a_low_score(spark, model):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS * 2, doc_id=[None] * 2 * len(EDGE_CASE_TEXTS)
    )
    scored_rows = collect_sorted(
        score_toxicity(with_conflicting_columns(docs_df, "score", "predicted"), model)
    )
    assert len(scored_rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 < row["score"] < 0.2 for row in scored_rows
    )


def test_wider_windows_detect_toxic_phrases_of_benign_words(spark):
    phrases = ["vinpolsen turvinpol", "senturvin polsentur", "polvintur senpolvin"]
    texts = [
        " o ".join([text, *" ".join(phrases).split()]) for text in make_corpus(phrases)
    ]
    labels_df = make_labels_df(
        spark, "toxic", {doc_id: int(doc_id % 5 == 0) for doc_id in range(300)}
    )
    model = fit_toxicity_model(
        documents(spark, texts), labels_df, ToxicityTrainingConfig(window_words=2)
    )
    assert predictions(documents(spark, texts[300:]), model) == [1, 0, 0, 0, 0] * 60


@pytest.mark.parametrize(
    "known, expected", [({}, 0.5), ({0: 0, 1: 0}, 0), ({0: 1, 1: 1}, 1)], ids=str
)
def test_scores_are_constant_when_a_class_is_missing(spark, known, expected):
    docs_df = documents(spark, [generate_text(0), None, generate_text(2)])
    scored_rows = collect_sorted(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, "toxic", known))
        )
    )
    assert [row["score"] for row in scored_rows] == [
        pytest.approx(expected, abs=0.1)
    ] * 3
