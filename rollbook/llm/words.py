"""Batch tokenization into dictionary-encoded arrays, so each distinct word is processed once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rollbook.llm.batches import (
    sizes_to_offsets,
    split_bytes,
    flatten_bytes,
    wrap_values,
    segment_ids,
    segment_positions,
    reduce_segments,
)

# Masks that keep the first 0 to 8 bytes of a little-endian 64-bit integer.
_BYTE_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        bounds: The start offset of each text in ``ids``, followed by the final end offset.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return segment_ids(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_vocabulary(self.vocabulary)[self.ids]

    def distinct(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, word ID) pairs of the selected words as two arrays."""
        return np.divmod(
            pd.unique((self.owners()[selection] << 32) + self.ids[selection]), 2**32
        )

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        return reduce_segments(np.add, np.asarray(vocab_values)[self.ids], self.bounds)


def hash_vocabulary(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across batches."""
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def outside_spaces(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not one of the six ASCII whitespace characters."""
    return (data != 0x20) & (data - 0x09 > 0x0D - 0x09)


def inside_letters(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to digits or letters in any script."""
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    # Exclude U+0080 to U+00BF and U+2000 to U+203F, which hold non-ASCII quotes, dashes and spaces.
    latin_symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[latin_symbols[:, None] + np.arange(2)] = False
    mask[punctuation[:, None] + np.arange(3)] = False
    return mask


def find_word_boundaries(word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values in a byte mask."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = outside_spaces
) -> TokenizedTexts:
    """Tokenize non-null texts into runs of bytes that satisfy ``is_word_byte``."""
    data, text_offsets = flatten_bytes(wrap_values(texts, after=b"\n"))
    word_mask = is_word_byte(data)
    starts, ends = find_word_boundaries(word_mask)
    encoded = split_bytes(
        data[word_mask], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    ids = encoded.indices.to_numpy().astype(np.intp)
    return TokenizedTexts(vocabulary, ids, np.searchsorted(starts, text_offsets))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in non-null texts, and each text's offsets into them.

    Words are read in place, eight bytes at a time. This is much cheaper than ``split_words`` when
    the strings themselves are not needed. The hashes differ from those of ``hash_vocabulary``.
    """
    data, text_offsets = flatten_bytes(wrap_values(texts, after=b" " * 8))
    starts, ends = find_word_boundaries(outside_spaces(data))
    blocks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    sizes = ends - starts

    def read_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return blocks[positions] & _BYTE_PREFIX_MASKS.take(bytes_left, mode="clip")

    hashes = mix64(read_blocks(starts, sizes)) + sizes.view(np.uint64)
    long_words = np.flatnonzero(sizes > 8)
    block_offsets = sizes_to_offsets((sizes[long_words] - 1) // 8)
    word_indices = long_words[segment_ids(block_offsets)]
    byte_offsets = 8 * (segment_positions(block_offsets) + 1)
    tail_hashes = mix64(
        read_blocks(
            starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
        )
        + mix64(byte_offsets)
    )
    hashes[long_words] += reduce_segments(np.add, tail_hashes, block_offsets)
    return hashes, np.searchsorted(starts, text_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` items starting at each position, ignoring text boundaries."""
    windows = np.zeros(len(hashes), np.uint64)
    for offset, multiplier in enumerate(
        mix64(np.arange(min(window_size, len(hashes)))) | 1
    ):
        windows[: len(hashes) - offset] += hashes[offset:] * multiplier
    return windows


def valid_window_starts(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return the start positions of the windows that do not cross a text boundary."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(window_size, len(ends) + window_size) <= ends)
