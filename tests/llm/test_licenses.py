"""Tests for license detection in synthetic text, including alignment and winnowing."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.llm.licenses import LicenseIndex, align_banded, scan_licenses, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    long_text,
    generate_text,
    with_conflicting_columns,
)


def detect_notices(text, templates=TEMPLATES):
    (matches,) = LicenseIndex(templates, 0.8, 8).scan(pa.array([text]))
    return [
        (row["license"], row["coverage"], text[row["start"] : row["end"]])
        for row in matches
    ]


def full_alignment_score(pattern, words):
    scores = np.zeros((len(pattern) + 1, len(words) + 1))
    for i, j in np.ndindex(len(pattern), len(words)):
        diagonal = scores[i, j] + (2 if pattern[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def test_wide_band_matches_full_alignment():
    rng = random.Random(0)
    for _ in range(300):
        pattern = rng.choices(range(4), k=9)
        words = rng.choices(range(4), k=14)
        assert align_banded(pattern, words, 2, 20).score == full_alignment_score(
            pattern, words
        )


def test_winnowing_selects_min_hash_per_window_within_each_document():
    tokens = np.random.default_rng(0).integers(0, 2**63, 60).astype(np.uint64)
    hashes, selected = winnow(tokens, np.array([0, 25, 25, 60]), gram=3, window=4)
    starts = [*range(0, 20), *range(25, 55)]
    assert selected.tolist() == sorted(
        {start + hashes[start : start + 4].argmin() for start in starts}
    )


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.license)
def test_identifies_each_template_in_wrapped_comment(template):
    wrapped = template.text.upper().replace(" ", "\n * ").replace('"', "”")
    notices = detect_notices(
        f"{generate_text(0, lang='bb')} 😀 © {wrapped} {generate_text(1)}"
    )
    assert notices == [(template.license, 1.0, wrapped.rstrip("."))]


def test_edits_reduce_coverage_and_low_coverage_is_rejected():
    words = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len).split()
    ((name, coverage, span),) = detect_notices(
        " ".join([*words[:20], "x", "y", "z", *words[20:50], *words[55:]])
    )
    assert name == "MIT" and 0.9 < coverage < 1
    assert span.startswith("Permission") and span.endswith("Software")
    assert detect_notices(" ".join(words[:40])) == []


def test_similar_wording_produces_no_false_positives():
    text = "Released under the Zlib License. Licensed under the Apache License, Version 1.0."
    assert detect_notices(text) == detect_notices("All rights.") == []


def test_reports_every_occurrence_and_breaks_ties_by_template_order():
    equivalent_templates = [
        Template("first", "do as you like"),
        Template("second", "Do as you like!"),
    ]
    assert (
        detect_notices("do as you like " * 5, equivalent_templates)
        == [("first", 1.0, "do as you like")] * 5
    )
    with pytest.raises(ValueError, match="three words"):
        detect_notices("", [Template("short", "two words")])


def test_scan_handles_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "All rights",
        "reserved",
        f"{long_text()} All rights reserved.",
        "all rights reserved",
        "all rights reserved",
    ]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None])
    rows = collect_sorted(scan_licenses(with_conflicting_columns(docs, "licenses")))
    starts = [[notice["start"] for notice in row["licenses"]] for row in rows]
    assert starts == [[]] * (len(EDGE_CASE_TEXTS) + 2) + [
        [len(long_text()) + 1],
        [0],
        [0],
    ]
