"""Token ids in the binary format training data loaders read: little-endian 32-bit integers."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.batches import (
    split_bytes,
    flatten_bytes,
    wrap_values,
    with_computed_columns,
)
from rollbook.llm.memo import WordCache
from rollbook.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# ASCII and Latin-1 letters, punctuation commonly attached to words, and a probe text that covers
# each kind of boundary between them.
_LATIN1_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = '.,;:!?)"#$%&*'
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = " It's\tthe  End,\n\n1\r2\x0b.\x0c. e.g., é.. " + "ab".join(_PUNCTUATION)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def flatten_ids(
    packed_ids: pa.Array, id_type: np.dtype = ID_TYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and the offsets of each value."""
    data, byte_offsets = flatten_bytes(packed_ids.fill_null(b""))
    return data.view(id_type), byte_offsets // id_type.itemsize


def with_id_list(df: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Add an ``id_list`` column that unpacks the binary ``ids_col`` into an integer array."""

    def unpack_batch(packed_ids: pa.Array) -> dict:
        ids, offsets = flatten_ids(packed_ids)
        return {"id_list": pa.LargeListArray.from_arrays(offsets, ids)}

    return with_computed_columns(df, F.col(ids_col), unpack_batch, "id_list array<int>")


def concat_parts(parts: pa.Array, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Gather ``parts`` by index and concatenate each ``offsets`` segment into one binary value."""
    data, part_offsets = flatten_bytes(parts.take(indices))
    return split_bytes(data, part_offsets[offsets])


def encode_by_word(
    texts: pa.Array,
    cache: WordCache,
    encode_words: Callable[[list[str]], Iterable[bytes]],
) -> pa.Array:
    """Encode each text by concatenating the token ids of its words, caching them per word."""
    words = split_words(texts)
    return concat_parts(
        cache.recall(words.vocabulary, encode_words), words.ids, words.bounds
    )


class JsonTokenizer:
    """Wrapper for a Hugging Face ``tokenizers`` tokenizer that adds no special tokens.

    Tokenizers that discard whitespace and encode each run of letters independently use a fast path:
    only uncached words are tokenized, and words made up of Latin-1 letters go directly to the
    underlying model. This produces the same ids several times faster. Other tokenizers fall back
    to encoding the full text.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache()
        token_ids = self._tokenizer.get_vocab().values()
        self._packed = {token_id: pack_ids([token_id]) for token_id in token_ids}
        self._spelling = {
            ord(letter): self._as_model_reads(letter) for letter in _LATIN1_LETTERS
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, _LATIN1_LETTERS, *added_tokens])
        (fast_path_ids,) = self._encode_by_word(pa.array([probe])).to_pylist()
        self._by_word = fast_path_ids == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids. The input must not contain nulls."""
        if self._by_word:
            return self._encode_by_word(texts)
        return pa.array(map(self._encode_whole, texts.to_pylist()), pa.large_binary())

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        is_latin1_alpha = frozenset(_LATIN1_LETTERS).issuperset

        def encode_word(word: str) -> bytes:
            if not is_latin1_alpha(word):
                return self._encode_whole(word)
            tokens = tokenize(word.translate(self._spelling))
            return b"".join([self._packed[token.id] for token in tokens])

        return encode_by_word(
            _separate_punctuation(texts),
            self._memo,
            lambda uncached: map(encode_word, uncached),
        )

    def _as_model_reads(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation that follows a Latin-1 letter, to reduce distinct words."""
    data, offsets = flatten_bytes(wrap_values(texts, before=b"  "))
    punct_positions = np.flatnonzero(_IS_PUNCTUATION.take(data))
    # In UTF-8, accented Latin-1 letters are 0xC3 plus any continuation byte, except for × and ÷.
    prev_byte = data[punct_positions - 1] | 0x20
    insert_positions = punct_positions[
        (prev_byte - ord("a") < 26)
        | (data[punct_positions - 2] == 0xC3) & (prev_byte != 0xB7)
    ]
    return split_bytes(
        np.insert(data, insert_positions, ord(" ")),
        offsets + np.searchsorted(insert_positions, offsets),
    )
