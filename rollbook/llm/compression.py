"""Score text windows by how much better one zstandard dictionary compresses them than another."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from rollbook.llm.batches import flatten_bytes
from rollbook.llm.memo import WordCache
from rollbook.llm.words import (
    TokenizedTexts,
    inside_letters,
    split_words,
    valid_window_starts,
)

# A window's gain is the fraction of its compressed length that the target dictionary saves over
# the background dictionary, quantized to this many steps.
GAIN_STEPS = 20

# zstandard leaves very short inputs uncompressed, so each window gets a highly compressible suffix.
_DICTIONARY_PADDING = bytes(32)

# Pads the dictionary content: zstandard misses matches that start in a dictionary's last few bytes
# and rejects very small dictionaries.
_WINDOW_PADDING = " " * 8

_COMPRESSION_LEVEL = 6


def word_windows(texts: pa.Array, width: int) -> TokenizedTexts:
    """Return all n-grams of ``width`` words, lowercased and stripped of punctuation."""
    words = split_words(pc.utf8_lower(texts), inside_letters)
    if width == 1:
        return words
    starts = valid_window_starts(words.bounds, width)
    space = pa.scalar(" ", pa.large_string())
    parts = [
        words.vocabulary.take(words.ids[starts + offset]) for offset in range(width)
    ]
    ngrams = pc.binary_join_element_wise(*parts, space).dictionary_encode()
    return TokenizedTexts(
        ngrams.dictionary,
        ngrams.indices.to_numpy(),
        np.searchsorted(starts, words.bounds),
    )


class CompressionDictionaries:
    """A pair of compression dictionaries, one for target text and one for background text."""

    def __init__(self, target: Sequence[str], background: Sequence[str]) -> None:
        """Build each dictionary from windows ranked best first.

        The best windows are placed last, where back-references to them are cheapest.
        """
        self._contents = [
            " ".join([_WINDOW_PADDING, *windows[::-1], _WINDOW_PADDING])
            for windows in (target, background)
        ]
        self._measures: list[Callable[[bytes], int]] = []
        self._memo = WordCache()

    def best_gains(self, windows: TokenizedTexts, k: int) -> np.ndarray:
        """Return each text's top ``k`` gains over distinct windows, descending and zero-padded."""
        gains = flatten_bytes(self._memo.recall(windows.vocabulary, self._gains))[
            0
        ].astype(np.int64)
        text_ids, window_ids = windows.distinct(gains[windows.ids] > 0)
        order = np.lexsort((-gains[window_ids], text_ids))
        text_ids = text_ids[order]
        window_ids = window_ids[order]
        ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        top_gains = np.zeros((len(windows.counts()), k), np.int64)
        top_gains[text_ids[ranks < k], ranks[ranks < k]] = gains[window_ids[ranks < k]]
        return top_gains

    def _gains(self, windows: list[str]) -> list[bytes]:
        self._measures = self._measures or list(
            map(_make_compressed_length_fn, self._contents)
        )
        padded = [f" {window} ".encode() for window in windows]
        target_sizes, background_sizes = (
            np.array(list(map(length_fn, padded))) for length_fn in self._measures
        )
        gains = (
            GAIN_STEPS
            * (background_sizes - target_sizes)
            // np.maximum(background_sizes, 1)
        )
        return [bytes([gain]) for gain in gains.clip(0, GAIN_STEPS).tolist()]


def _make_compressed_length_fn(content: str) -> Callable[[bytes], int]:
    """Return a function giving the bytes a window adds to a frame compressed with this dictionary."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=64,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    overhead = len(compressor.compress(_DICTIONARY_PADDING))
    return (
        lambda window: len(compressor.compress(window + _DICTIONARY_PADDING)) - overhead
    )
