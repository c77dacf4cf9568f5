"""SentencePiece BPE encoding and decoding that exactly match the reference implementation.

A sequence of pieces is the BPE encoding of a text if and only if running BPE on each adjacent pair
reproduces that pair. The encoder therefore needs no priority queue of merges: it picks the longest
piece compatible with the previous one and backtracks when there is none.
"""

from __future__ import annotations

import re
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rollbook.llm.batches import (
    split_bytes,
    flatten_bytes,
    wrap_values,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from rollbook.llm.memo import WordCache
from rollbook.llm.token_ids import flatten_ids, concat_parts, pack_ids

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_NO_MERGE = float("-inf")
_MAX_CACHED_PAIRS = 300_000
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    begin_and_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the packed token ids of the full ``text`` (see ``token_ids``).

    Null or empty text yields no ids other than BOS and EOS. Rows, including duplicates, are encoded
    independently, and the input may be empty. Ties between merges go to the leftmost one. Input
    columns are preserved unless they share a name with an added column.

    Args:
        round_trip: Also add ``decoded``. Equivalent to calling ``decode_pieces``, but avoids a
            second Python worker per task.
    """
    model = load_model(model_path)
    codec_bc = broadcast_model(
        docs.sparkSession, (PieceEncoder(model), PieceDecoder(model))
    )
    bos_eos = (
        [pack_ids([model.bos_id()]), pack_ids([model.eos_id()])]
        if begin_and_end
        else []
    )

    def encode_batch(texts: pa.Array) -> dict:
        encoder, decoder = codec_bc.value
        ids = wrap_values(encoder.encode(texts), *bos_eos)
        return (
            {"ids": ids, "decoded": decoder.decode(ids)} if round_trip else {"ids": ids}
        )

    output_schema = "ids binary, decoded string" if round_trip else "ids binary"
    return with_computed_columns(docs, sanitize_text(), encode_batch, output_schema)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column. Null or empty ids decode to an empty string.

    Control tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    decoder_bc = broadcast_model(df.sparkSession, PieceDecoder(load_model(model_path)))

    def decode_batch(ids: pa.Array) -> dict:
        return {"decoded": decoder_bc.value.decode(ids)}

    return with_computed_columns(df, F.col("ids"), decode_batch, "decoded string")


def load_model(path: str) -> SentencePieceProcessor:
    """Load a SentencePiece model, requiring byte fallback, a dummy prefix and no normalization."""
    model = SentencePieceProcessor(model_file=path)
    probe = " A\tﬁ  é "
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
    if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(
            f"{path} must have byte fallback, a dummy prefix and no normalization"
        )
    return model


class PieceEncoder:
    """BPE encoder that uses longest-match search with backtracking."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        pieces = _text_pieces(model)
        self._ids = {piece: pack_ids([token_id]) for token_id, piece in pieces.items()}
        self._scores = {
            piece: model.get_score(token_id) for token_id, piece in pieces.items()
        }
        self._byte_ids = [pack_ids([token_id]) for token_id in _byte_pieces(model)]
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._ids}
        self._matcher = ahocorasick.Automaton()
        # Lookup table of byte pairs that can be adjacent within a UTF-8 character or a piece.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece in self._ids:
            if len(piece) > 1:
                self._matcher.add_word(piece, (len(piece) - 1, piece))
                for byte_pair in pairwise(piece.encode()):
                    self._joined[byte_pair] = True
        self._matcher.make_automaton()
        self._known_pairs: dict[tuple[str, str], bool] = {}
        self._memo = WordCache()
        probe = "Unquestionably, thermodynamicists overgeneralize whatchamacallits."
        if self._encode_stretch(f" {probe}") != pack_ids(model.encode(probe)):
            raise ValueError("the model is not of the merge type")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as packed token ids. The input must not contain nulls.

        A merge cannot span a byte pair that occurs in no piece, so texts are split at those pairs
        and each distinct segment is encoded once.
        """
        normalized = pc.replace_substring(
            texts.cast(pa.large_binary()), _SPACE_MARK, " "
        )
        is_empty = pc.equal(pc.binary_length(normalized), 0)
        data, text_offsets = flatten_bytes(
            pc.if_else(is_empty, normalized, wrap_values(normalized, b" "))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = (
            split_bytes(data, segment_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids = self._memo.recall(
            segments.dictionary, lambda uncached: map(self._encode_stretch, uncached)
        )
        return concat_parts(
            ids, segments.indices, np.searchsorted(segment_offsets, text_offsets)
        )

    def _encode_stretch(self, text: str) -> bytes:
        ids = self._ids
        return b"".join(
            [ids.get(piece) or self._spell(piece) for piece in self._split(text)]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _split(self, text: str) -> list[str]:
        """Split text into pieces. Each prefix has one encoding, so no position fails twice."""
        longest_match = list(text)
        for last_index, (start_distance, piece) in self._matcher.iter(text):
            longest_match[last_index - start_distance] = piece
        text_length = len(text)
        pair_cache = self._known_pairs
        failed_bitmap = bytearray(text_length // 8 + 1)
        pieces, pos, piece = [""], 0, longest_match[0]
        while True:
            end = pos + len(piece)
            is_dead_end = failed_bitmap[end >> 3] & (1 << (end & 7))
            is_compatible = not is_dead_end and pair_cache.get((pieces[-1], piece))
            if is_compatible is None:
                is_compatible = self._stay_apart(pieces[-1], piece)
            if is_compatible:
                pieces.append(piece)
                if end == text_length:
                    return pieces[1:]
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = self._shorter[piece]
            else:
                failed_bitmap[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` reproduces both pieces. ``left`` may be empty."""
        if len(self._known_pairs) > _MAX_CACHED_PAIRS:
            self._known_pairs.clear()
        is_compatible = self._merge(left + right) == (
            [left, right] if left else [right]
        )
        self._known_pairs[left, right] = is_compatible
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        get_score, pieces = self._scores.get, list(text)
        pair_scores = [get_score(a + b, _NO_MERGE) for a, b in pairwise(pieces)]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], _NO_MERGE)
        return pieces

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._ids), piece[0])


class PieceDecoder:
    """Decoder that converts SentencePiece token ids back to text."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        vocab_size = model.get_piece_size()
        token_bytes = [b""] * vocab_size
        first_token_bytes = [b""] * vocab_size
        for token_id, piece in _text_pieces(model).items():
            token_bytes[token_id], first_token_bytes[token_id] = (
                piece.encode(),
                piece.removeprefix(" ").encode(),
            )
        for byte, token_id in enumerate(_byte_pieces(model)):
            token_bytes[token_id] = first_token_bytes[token_id] = bytes([byte])
        unk_id = model.unk_id()
        token_bytes[unk_id] = first_token_bytes[unk_id] = model.decode(
            [unk_id]
        ).encode()
        # Table layout: each token's bytes, their start-of-text forms, then one invalid UTF-8 byte.
        self._parts = pa.array(
            [*token_bytes, *first_token_bytes, b"\xff"], pa.large_binary()
        )
        self._is_control = np.array(
            [model.is_control(token_id) for token_id in range(vocab_size)]
        )
        self._continues = np.isin(np.arange(vocab_size), _byte_pieces(model)[0x80:0xC0])

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids into strings."""
        ids, offsets = flatten_ids(packed_ids)
        vocab_size = len(self._is_control)
        is_control = self._is_control[ids]
        part_indices = ids.copy()
        non_control_positions = np.append(np.flatnonzero(~is_control), len(ids))
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        part_indices[first_positions[first_positions < offsets[1:]]] += vocab_size
        # A control token inside a multi-byte character makes that character invalid.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        part_indices[after_control[self._continues[ids[after_control]]]] = (
            2 * vocab_size
        )
        decoded_bytes = concat_parts(self._parts, part_indices, offsets)
        try:
            return decoded_bytes.cast(pa.large_string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array([_ESCAPED_BYTE_PATTERN.sub("�", text) for text in escaped])


def _text_pieces(model: SentencePieceProcessor) -> dict[int, str]:
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        token_id: model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        for token_id in range(model.get_piece_size())
        if not any(check(token_id) for check in special_token_checks)
    }


def _byte_pieces(model: SentencePieceProcessor) -> list[int]:
    return [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
