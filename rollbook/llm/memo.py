"""Worker-local caching of per-word results."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.batches import flatten_bytes
from rollbook.llm.words import hash_vocabulary

# Per-entry overhead on top of the word and its result: a hash, an index and two offsets.
_ENTRY_BYTES = 28


class WordCache:
    """A cache of binary results by word, in flat arrays that use a third of the memory of a dict.

    Above ``size`` bytes, the newest entries are evicted: frequent words appear early, so they stay
    cached.
    """

    def __init__(self, size: int = 32 * 2**20) -> None:
        self._size = size
        self._words = _BinaryStore()
        self._results = _BinaryStore()
        self._sorted_hashes = np.empty(0, np.uint64)
        self._entries = np.empty(0, np.int32)

    def recall(
        self, words: pa.Array, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> pa.Array:
        """Return each word's result, calling ``compute`` on misses. Words must be distinct."""
        hashes = hash_vocabulary(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[order])
        sorted_words = words.take(order).cast(pa.large_binary())
        entries = np.zeros(len(words), np.int32)
        is_miss = np.ones(len(words), bool)
        if len(self._entries):
            entries = self._entries.take(positions, mode="clip")
            is_miss = np.asarray(pc.not_equal(self._words.take(entries), sorted_words))

        misses = words.take(order[is_miss])
        computed = (
            compute(misses.to_numpy(zero_copy_only=False).tolist())
            if len(misses)
            else []
        )
        self._results.extend(pa.array(computed, pa.large_binary()))
        self._words.extend(misses)
        entries[is_miss] = len(self._entries) + np.arange(len(misses))
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions[is_miss], hashes[order[is_miss]]
        )
        self._entries = np.insert(self._entries, positions[is_miss], entries[is_miss])

        entries_in_input_order = np.empty_like(entries)
        entries_in_input_order[order] = entries
        results = self._results.take(entries_in_input_order)
        self._shrink()
        return results

    def _shrink(self) -> None:
        stores = self._words, self._results
        while (
            _ENTRY_BYTES * len(self._entries) + sum(s.size for s in stores) > self._size
        ):
            count = len(self._entries) * 3 // 4
            keep = self._entries < count
            self._sorted_hashes, self._entries = (
                self._sorted_hashes[keep],
                self._entries[keep],
            )
            for store in stores:
                store.truncate(count)


class _BinaryStore:
    """Binary values stored in a contiguous buffer and accessed by index."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("q", [0])

    @property
    def size(self) -> int:
        return len(self._data)

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        values = pa.Array.from_buffers(
            pa.large_binary(), len(self._bounds) - 1, buffers
        )
        return values.take(indices)

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_bytes(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data.tobytes()

    def truncate(self, count: int) -> None:
        del self._bounds[count + 1 :], self._data[self._bounds[count] :]
