"""License notice detection that tolerates line wrapping, case differences and minor edits.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects fingerprints from both the templates and
the texts. An inverted index maps shared fingerprints to candidate match positions, and a banded
local alignment around each position measures how much of the template actually matches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.batches import (
    sizes_to_offsets,
    segment_ids,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from rollbook.llm.license_templates import TEMPLATES, Template
from rollbook.llm.words import (
    inside_letters,
    mix64,
    split_words,
    valid_window_starts,
    window_hashes,
    find_word_boundaries,
)

# A text and a template that share three consecutive words always share a fingerprint.
_NGRAM_SIZE = 2
_WINNOW_WINDOW = 2

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# The index is broadcast to every worker. This limit is many times the size of all SPDX licenses.
_MAX_TEMPLATE_CHARS = 2**24

_LICENSES_SCHEMA = (
    "licenses array<struct<license: string, coverage: double, start: long, end: long>>"
)


class Alignment(NamedTuple):
    """A scored alignment of a template with the words ``[start, end)`` of a text."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 8,
) -> DataFrame:
    """Add ``licenses``, listing every notice in the full ``text`` in order of appearance.

    Each has its ``license``, the ``coverage`` of its template's words, and its span
    ``[start, end)`` in zero-based code points. Where matches overlap, the highest-scoring one is
    kept, with ties broken by template order. A null or empty text has no matches. Each row, if any,
    is scanned independently, including duplicates, and there is no shuffle. Other columns pass
    through, but an existing ``licenses`` column is replaced.

    Args:
        band: The maximum offset between a notice and its template, in inserted or deleted words.
    """
    index_bc = broadcast_model(
        docs.sparkSession, LicenseIndex(templates, min_coverage, band)
    )

    def scan_batch(texts: pa.Array) -> dict:
        return {"licenses": index_bc.value.scan(texts)}

    return with_computed_columns(docs, sanitize_text(), scan_batch, _LICENSES_SCHEMA)


class LicenseIndex:
    """An inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(
        self, templates: Sequence[Template], min_coverage: float, band: int
    ) -> None:
        if sum(len(template.text) for template in templates) > _MAX_TEMPLATE_CHARS:
            raise ValueError(f"the templates exceed {_MAX_TEMPLATE_CHARS} characters")
        self._names = [template.license for template in templates]
        self._least_coverage = min_coverage
        self._band = band
        tokens, offsets = _tokenize([template.text for template in templates])
        if (np.diff(offsets) < _NGRAM_SIZE + _WINNOW_WINDOW - 1).any():
            raise ValueError("every template needs at least three words")
        self._words = [part.tolist() for part in np.split(tokens, offsets[1:-1])]
        required, required_offsets = _tokenize(
            [template.essential for template in templates]
        )
        self._essential = [
            set(part.tolist()) for part in np.split(required, required_offsets[1:-1])
        ]
        self._postings = _compute_fingerprints(tokens, offsets)
        self._postings.columns = ["print", "template", "offset"]
        fingerprint_counts = (
            self._postings.groupby("template")["print"].nunique().to_numpy()
        )
        # A missing word changes the fingerprints of up to three windows.
        self._least_prints = np.maximum(
            1, np.floor(fingerprint_counts * (1 - 3 * (1 - min_coverage)))
        )

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the license notices in each text. ``texts`` must not contain nulls."""
        tokens, offsets = _tokenize(texts)
        alignments_by_text: dict[int, list] = {}
        for text_idx, template_idx, diagonals in self._candidates(tokens, offsets):
            words = tokens[offsets[text_idx] : offsets[text_idx + 1]]
            for alignment in self._align_all(template_idx, words, diagonals):
                alignments_by_text.setdefault(text_idx, []).append(
                    (template_idx, alignment)
                )
        findings: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_idx, alignments in alignments_by_text.items():
            findings[text_idx] = self._report(texts[text_idx].as_py(), alignments)
        return findings

    def _candidates(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, list]]:
        """Yield text-template pairs that share enough fingerprints, with their candidate starts."""
        fingerprints = _compute_fingerprints(tokens, offsets)
        hits = fingerprints[fingerprints["print"].isin(self._postings["print"])].merge(
            self._postings
        )
        n_shared = hits.groupby(["owner", "template"])["print"].transform("nunique")
        hits = hits[n_shared >= self._least_prints[hits["template"]]]
        diagonals = (hits["place"] - hits["offset"]).to_numpy()
        for (text_idx, template_idx), rows in hits.groupby(
            ["owner", "template"]
        ).indices.items():
            yield int(text_idx), int(template_idx), diagonals[rows].tolist()

    def _align_all(
        self, template_idx: int, words: np.ndarray, diagonals: list[int]
    ) -> Iterator[Alignment]:
        """Yield every occurrence of a template, masking matched words to avoid duplicates."""
        pattern = self._words[template_idx]
        required = self._essential[template_idx]
        words = words.copy()
        min_matches = self._least_coverage * len(pattern) - 1e-9
        for diagonal, _ in Counter(diagonals).most_common():
            region_start = max(0, diagonal - self._band)
            while True:
                region = words[
                    region_start : diagonal + len(pattern) + self._band
                ].tolist()
                present = set(region)
                if (
                    not required <= present
                    or sum(word in present for word in pattern) < min_matches
                ):
                    break
                score, matched, start, end = align_banded(
                    pattern, region, diagonal - region_start, self._band
                )
                if matched < min_matches or not required.issubset(region[start:end]):
                    break
                words[region_start + start : region_start + end] = 0
                yield Alignment(
                    score, matched, region_start + start, region_start + end
                )

    def _report(self, text: str, alignments: list[tuple[int, Alignment]]) -> list[dict]:
        data = np.frombuffer(text.encode(), np.uint8)
        starts, ends = find_word_boundaries(inside_letters(data))
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        is_covered = np.zeros(len(starts), bool)
        findings = []
        for template_idx, alignment in sorted(
            alignments, key=lambda pair: (-pair[1].score, pair[0])
        ):
            if not is_covered[alignment.start : alignment.end].any():
                is_covered[alignment.start : alignment.end] = True
                findings.append(
                    {
                        "license": self._names[template_idx],
                        "coverage": alignment.matched / len(self._words[template_idx]),
                        "start": char_offsets[starts[alignment.start]],
                        "end": char_offsets[ends[alignment.end - 1]],
                    }
                )
        return sorted(findings, key=lambda finding: finding["start"])


def winnow(
    tokens: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of size ``gram`` and the indices of the window minima.

    Each sliding window covers ``window`` hashes and never crosses a text boundary. Ties go to the
    rightmost hash.
    """
    hashes = mix64(window_hashes(tokens, gram))
    starts = min_indices = valid_window_starts(offsets, gram + window - 1)
    for step in range(1, window):
        min_indices = np.where(
            hashes[starts + step] <= hashes[min_indices], starts + step, min_indices
        )
    return hashes, min_indices[np.diff(min_indices, prepend=-1) > 0]


def align_banded(
    pattern: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman local alignment within ``band`` of a diagonal.

    On the diagonal, item i of the pattern aligns with word ``diagonal + i``. Each cell stores its
    score, match count and start position, so no traceback is needed.
    """
    empty_cell = (0, 0, 0)
    best, best_end = empty_cell, 0
    prev_cells: dict[int, tuple[int, int, int]] = {}
    for row, pattern_word in enumerate(pattern, diagonal):
        cells = {}
        for column in range(max(0, row - band), min(len(words), row + band + 1)):
            score, matched, start = prev_cells.get(column - 1, (0, 0, column))
            is_match = words[column] == pattern_word
            diagonal_move = (
                score + (_MATCH if is_match else _MISMATCH),
                matched + is_match,
                start,
            )
            score, matched, start = max(
                prev_cells.get(column, empty_cell), cells.get(column - 1, empty_cell)
            )
            cell = max(diagonal_move, (score + _GAP, matched, start))
            if cell[0] > 0:
                cells[column] = cell
                if cell[:2] > best[:2]:
                    best, best_end = cell, column + 1
        prev_cells = cells
    return Alignment(*best, best_end)


def _tokenize(texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(
        pc.ascii_lower(pa.array(texts, pa.large_string())), inside_letters
    )
    return words.hashes(), words.bounds


def _compute_fingerprints(tokens: np.ndarray, offsets: np.ndarray) -> pd.DataFrame:
    hashes, selected = winnow(tokens, offsets, _NGRAM_SIZE, _WINNOW_WINDOW)
    text_indices = segment_ids(np.searchsorted(selected, offsets))
    positions = selected - offsets[text_indices]
    return pd.DataFrame(
        {"print": hashes[selected], "owner": text_indices, "place": positions}
    )
