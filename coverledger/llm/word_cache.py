"""A bounded bytes-to-bytes cache with vectorized batch lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coverledger.llm.arrays import from_binary, hash_spans

_SLOTS_PER_WORD = 4
_BYTES_PER_WORD = 16


class WordCache:
    """Caches results for up to ``capacity`` words, and evicts all entries when full.

    Each word hashes to one slot and is compared byte by byte with the stored key, so a hash
    collision causes a recomputation but never a wrong result.
    """

    def __init__(self, capacity: int = 1 << 21):
        self._capacity = capacity
        self._forget()

    def look_up(
        self, words: pa.BinaryArray, compute: Callable[[list[bytes]], list[bytes]]
    ) -> pa.BinaryArray:
        """Return each word's result, calling ``compute`` on cache misses. Words must be non-empty."""
        data, offsets = from_binary(words, np.uint8)
        slots = hash_spans(np.pad(data, (0, 7)), offsets[:-1], np.diff(offsets)) % len(
            self._rows
        )
        rows = self._rows[slots]
        is_miss = pc.not_equal(self._words.take(rows), words)
        misses = words.filter(is_miss)
        computed = pa.array(
            compute(misses.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        results = pc.replace_with_mask(self._results.take(rows), is_miss, computed)
        if self._words.has_room(misses) and self._results.has_room(computed):
            self._rows[slots[is_miss.to_numpy(zero_copy_only=False)]] = (
                self._words.extend(misses)
            )
            self._results.extend(computed)
        else:
            self._forget()
        return results

    def _forget(self) -> None:
        self._rows = np.zeros(self._capacity * _SLOTS_PER_WORD, np.int32)
        self._words, self._results = _ByteStringBuffer(
            self._capacity
        ), _ByteStringBuffer(self._capacity)


class _ByteStringBuffer:
    """A preallocated buffer of byte strings. Row 0 is an empty sentinel for unused slots."""

    def __init__(self, capacity: int):
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._data = np.empty(capacity * _BYTES_PER_WORD, np.uint8)
        self._size = 1

    def take(self, rows: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self._size, buffers).take(rows)

    def has_room(self, strings: pa.BinaryArray) -> bool:
        required_bytes = int(self._offsets[self._size]) + strings.total_values_length
        return self._size + len(strings) < len(self._offsets) and required_bytes <= len(
            self._data
        )

    def extend(self, strings: pa.BinaryArray) -> np.ndarray:
        """Append the strings and return their row indices."""
        data, offsets = from_binary(strings, np.uint8)
        rows = self._size + np.arange(len(strings))
        used_bytes = self._offsets[self._size]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[rows + 1] = used_bytes + offsets[1:]
        self._size += len(strings)
        return rows
