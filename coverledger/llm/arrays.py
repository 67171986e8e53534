"""NumPy and Arrow helpers for vectorized text processing within a task.

Variable-length rows are stored as one flat array plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at once, which bounds its memory. A single text is never split.
SLICE_BYTES = 2 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_offsets(byte_offsets // SLICE_BYTES)):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the consecutive runs in which every column is constant."""
    if not (size := len(columns[0])):
        return np.zeros(1, dtype=np.int64)
    is_boundary = reduce(or_, [values[1:] != values[:-1] for values in columns])
    return np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [size]])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow column of numeric lists into values and offsets."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def nested(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return the bytes of each row as an Arrow binary array, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null string or binary rows to values and offsets, inverting :func:`to_binary`."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on whitespace and return the dictionary-encoded words and per-text offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    words = tokens.values
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    num_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return words.dictionary_encode().filter(is_word), offsets - num_empty_before


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the per-text offsets."""
    # The padding terminates each text's last word and keeps 8-byte reads within it in bounds.
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " " * 8
    )
    data, text_offsets = from_binary(padded, np.uint8)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    return hash_spans(data, starts, ends - starts), np.searchsorted(
        starts, text_offsets
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span. Seven padding bytes must follow the last one."""
    int64_view = np.ndarray(max(len(data) - 7, 0), "<i8", data, strides=(1,))

    def hash_block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes together with the number of bytes remaining in their span."""
        return splitmix64(
            splitmix64(int64_view[start] << 64 - 8 * np.minimum(remaining, 8))
            + remaining
        )

    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_offsets = lengths_to_offsets((lengths[long_spans] - 1) // 8)
    span = long_spans[offsets_to_row_indices(tail_offsets)]
    consumed = 8 * concat_ranges(np.ones_like(long_spans), np.diff(tail_offsets))
    hashes[long_spans] += np.add.reduceat(
        hash_block(starts[span] + consumed, lengths[span] - consumed), tail_offsets[:-1]
    )
    return hashes


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit hashes, sped up by packing indices into the low bits."""
    index_bits = len(hashes).bit_length()
    order = (
        np.sort(hashes >> index_bits << index_bits | np.arange(len(hashes)))
        & (1 << index_bits) - 1
    )
    # Hashes can still be out of order only if they differ solely in the overwritten bits.
    presorted = hashes[order]
    return (
        order[np.argsort(presorted, kind="stable")]
        if (presorted[1:] < presorted[:-1]).any()
        else order
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def extend_ngrams(ngrams: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Compute (n + 1)-gram hashes from the hashes of the n-grams ending at each word.

    The results are invalid for the first n words of each text.
    """
    return splitmix64(np.roll(ngrams, 1)) + word_hashes
