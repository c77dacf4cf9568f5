"""Word shingle sets and compact signatures for finding similar sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from rollbook.llm.batches import sizes_to_offsets, reduce_segments
from rollbook.llm.words import mix64, split_words, window_hashes

SIGNATURE_SCHEMA = (
    "n_shingles long, digest binary, half_keys array<long>, parity array<long>"
)

_MIN_PARITY_BITS_PER_SHINGLE = 2


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles, ASCII-lowercased, as sorted 64-bit hashes.

    A text with fewer than ``shingle_words`` words yields a single shingle containing all of them.
    A text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = mix64(window_hashes(word_hashes, shingle_words))

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_words:
            return mix64(window_hashes(word_hashes[start:end], shingle_words)[:1])
        hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    return [
        get_distinct_shingles(start, end).view(np.int64)
        for start, end in pairwise(words.bounds.tolist())
    ]


def compute_signatures(
    sets: list[np.ndarray], num_half_keys: int, hashes_per_half: int
) -> dict:
    """Compute the ``SIGNATURE_SCHEMA`` columns for each shingle set.

    Identical sets have the same digest. Each half key hashes its own index with ``hashes_per_half``
    MinHash values. Each shingle flips one bit of the parity bitmap, so the Hamming distance between
    two bitmaps folded to the same size is at most the size of the sets' symmetric difference.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets], np.int64)
    offsets = sizes_to_offsets(sizes)
    shingles = np.concatenate([np.empty(0, np.int64), *sets])
    high_bits = (shingles >> 32).astype(np.uint32)
    multipliers = (mix64(np.arange(num_half_keys * hashes_per_half)) | 1).astype(
        np.uint32
    )
    half_key_matrix = np.tile(mix64(np.arange(num_half_keys)), (len(sets), 1))
    for i, multiplier in enumerate(multipliers):
        half_key = half_key_matrix[:, i // hashes_per_half]
        half_key[:] = mix64(
            half_key + reduce_segments(np.minimum, high_bits * multiplier, offsets)
        )

    min_bitmap_words = np.maximum(sizes * _MIN_PARITY_BITS_PER_SHINGLE / 64, 1)
    num_bits = 64 << np.ceil(np.log2(min_bitmap_words)).astype(np.int64)
    bit_offsets = sizes_to_offsets(num_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles & np.repeat(num_bits - 1, sizes)
    )
    parity_bits = (
        np.bincount(bit_indices, minlength=bit_offsets[-1]).astype(np.uint8) & 1
    )
    bitmaps = np.packbits(parity_bits).view(np.int64)
    return {
        "n_shingles": sizes,
        "digest": [xxh3_128_digest(shingle_set) for shingle_set in sets],
        "half_keys": list(half_key_matrix.view(np.int64)),
        "parity": pa.LargeListArray.from_arrays(bit_offsets // 64, bitmaps),
    }


def compute_overlap_sizes(
    left: pa.Array, right: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = shingle_sets(texts.dictionary, shingle_words)
    pairs = texts.indices.to_numpy().reshape(2, -1)
    intersection_sizes = [
        len(np.intersect1d(sets[a], sets[b], assume_unique=True)) for a, b in pairs.T
    ]
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    return np.array(intersection_sizes), sizes[pairs].sum(axis=0) - intersection_sizes
