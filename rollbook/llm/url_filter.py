"""URL filtering with allow and block glob rules, all evaluated in a single pass.

Each rule's match state is a bit vector with one bit per pattern position. The vectors of all rules
are packed into 64-bit words, so one Shift-And step advances every rule by one character.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import (
    sizes_to_offsets,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)

VERDICTS = ("block", "allow")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Separates host and path in a canonical URL. Neither can contain it, and no wildcard matches it.
_SEPARATOR = "#"

# Maximum total state size, in 64-bit words, for a batch of URLs matched together.
_STATE_WORDS = 2**18

# The masks are broadcast to every worker. This limit fits about 200,000 rules of typical length.
_MAX_MASK_WORDS = 2**22


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix.

    In both host and path, ``*`` matches any sequence of characters and ``?`` any single character.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallbacks: Sequence[Rule] = (),
    default: str = "allow",
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, matching ``rule`` or ``fallback``, and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and
    fragment. Both are empty for a null URL or one without ``://``. The longest matching rule takes
    precedence; ties prefer block rules, then the first by name. Rows are evaluated independently,
    including duplicates and very long URLs. Empty input is supported. Existing columns are
    preserved unless they share a name with an output column.

    Args:
        fallbacks: Broad patterns, with the same precedence order, used only when no rule matches.
        default: The verdict when nothing matches.
    """
    if unknown := {default, *(rule.verdict for rule in (*rules, *fallbacks))} - set(
        VERDICTS
    ):
        raise ValueError(f"unknown verdicts {sorted(unknown)}; choose from {VERDICTS}")
    ranked = [*sorted(rules, key=_precedence), *sorted(fallbacks, key=_precedence)]
    names = [rule.name for rule in ranked]
    outcomes = {
        "rule": names[: len(rules)] + [None] * (len(fallbacks) + 1),
        "fallback": [None] * len(rules) + names[len(rules) :] + [None],
        "verdict": [rule.verdict for rule in ranked] + [default],
    }
    globs = [
        f"*.{rule.host.translate(_LOWER_CASE)}{_SEPARATOR}{rule.path}*"
        for rule in ranked
    ]
    columns = {name: pa.array(values, pa.string()) for name, values in outcomes.items()}
    matcher_bc = broadcast_model(pages.sparkSession, (GlobAutomaton(globs), columns))

    def match_urls(urls: pa.Array) -> dict:
        automaton, results = matcher_bc.value
        match_indices = automaton.first_match(urls.to_pylist())
        return {name: values.take(match_indices) for name, values in results.items()}

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    canonical_url = F.concat(F.lit("."), "host", F.lit(_SEPARATOR), "path")
    parsed = pages.withColumns({"host": host, "path": path})
    return with_computed_columns(
        parsed,
        canonical_url,
        match_urls,
        "rule string, fallback string, verdict string",
    )


class GlobAutomaton:
    """Matches whole texts against many globs, in linear time and without backtracking."""

    def __init__(self, globs: Sequence[str]) -> None:
        literals = sorted({_SEPARATOR, *"".join(globs)} - {"*", "?"})
        self._alphabet = np.array([ord(char) for char in literals])
        # Mask row 0 handles all characters that do not appear as a literal in any glob.
        mask_rows = {char: row for row, char in enumerate(literals, 1)}
        mask_rows["*"] = mask_rows["?"] = (
            np.arange(len(literals) + 1) != mask_rows[_SEPARATOR]
        )
        offsets = sizes_to_offsets([1 + len(glob) - glob.count("*") for glob in globs])
        self._final_bits = offsets[1:] - 1
        num_words = int(offsets[-1]) // 64 + 1
        if num_words * (len(literals) + 1) > _MAX_MASK_WORDS:
            raise ValueError(
                "the rules are too many for one automaton; apply them in parts"
            )
        self._advances, self._stays = np.zeros(
            (2, len(literals) + 1, num_words), np.uint64
        )
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        for glob, bit in zip(globs, offsets.tolist()):
            self._initial[bit // 64] |= 1 << (bit % 64)
            for char in glob:
                bit += char != "*"
                masks = self._stays if char == "*" else self._advances
                masks[mask_rows[char], bit // 64] |= 1 << (bit % 64)
            self._final[bit // 64] |= 1 << (bit % 64)

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of each text's first matching glob, or the glob count if none match."""
        longest_first = np.argsort([-len(text) for text in texts])
        match_indices = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._final))
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            accepted = (
                self._run([texts[index] for index in batch_indices]) & self._final
            )
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch_indices)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            glob_index = np.searchsorted(self._final_bits, lowest_set_bit)
            match_indices[batch_indices] = np.where(
                bits != 0, glob_index, len(self._final_bits)
            )
        return match_indices

    def _run(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's final state. Pass texts longest first so active ones form a prefix."""
        lengths = np.array([len(text) for text in texts])
        starts = sizes_to_offsets(lengths)
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        mask_rows = np.searchsorted(self._alphabet, code_points, side="right")
        mask_rows[self._alphabet[mask_rows - 1] != code_points] = 0
        states = np.tile(self._initial, (len(texts), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            row = mask_rows[starts[:num_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stays[row]
            state |= shifted & self._advances[row]
        return states


def _precedence(rule: Rule) -> tuple:
    return -len(rule.name), VERDICTS.index(rule.verdict), rule.name
