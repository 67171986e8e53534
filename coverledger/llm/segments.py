"""Partition shingle sets into segments so that similar sets nearly match in at least one segment.

The Hamming distance between two sets is the size of their symmetric difference, and a Jaccard
threshold gives it an upper bound H. Shingles are hash-partitioned into segments, and H + 1 probe
steps are allocated across them: the first step on a segment finds sets that match it exactly, and
the second finds sets that differ in it by one shingle. A set that no step finds differs by at least
one shingle per step, so it exceeds the bound (Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins", 2015).

Sets whose sizes have the same bit length form a size band and are partitioned the same way. A set
is indexed in its own band. It probes that band, and the band below if a match could be that small.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from coverledger.llm.arrays import (
    extend_ngrams,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    splitmix64,
    hash_words,
)

# Using more than the required H + 1 segments lets a set skip its most frequent ones.
_SEGMENTS_PERCENT = 125


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes, plus per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    word_hashes, offsets = hash_words(texts)
    lengths, ngrams = np.diff(offsets), word_hashes
    for n in range(1, shingle_size):
        short_text_ends = offsets[1:][(lengths > 0) & (lengths <= n)] - 1
        short_text_hashes = ngrams[short_text_ends]
        ngrams = extend_ngrams(ngrams, word_hashes)
        ngrams[short_text_ends] = short_text_hashes
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    shingles = splitmix64(ngrams[concat_ranges(offsets[1:] - counts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_duplicate = shingles == np.roll(shingles, 1)
    is_duplicate[offsets[:-1][counts > 0]] = False
    return shingles[~is_duplicate], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def count_bands(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the number of size bands each set probes: zero if it is empty, else one or two."""
    min_match_size = -(-sizes * threshold_pct // 100)
    return (sizes > 0).astype(np.int64) + (
        _size_band(min_match_size) < _size_band(sizes)
    )


class Segments:
    """A batch of shingle sets, each partitioned into segments once per size band that it probes.

    Each partitioning has an ``owner`` (the set's index), a ``band``, a ``reach`` (the maximum
    distance to any match in that band) and a ``slack`` (how many probe steps, out of two per
    segment, it can skip and still find every match of equal or smaller size). ``signatures`` holds
    one hash per segment, computed from its band, segment number and shingles.
    """

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray, threshold_pct: int):
        sizes = np.diff(offsets)
        partitioning_offsets = lengths_to_offsets(count_bands(sizes, threshold_pct))
        self.owner = offsets_to_row_indices(partitioning_offsets)
        set_size = sizes[self.owner]
        self.is_home = np.arange(len(set_size)) == partitioning_offsets[self.owner]
        self.band = _size_band(set_size) - ~self.is_home
        band_max_size = (2 << self.band) - 1

        max_dist_to_smaller = (
            (set_size + np.minimum(set_size, band_max_size))
            * (100 - threshold_pct)
            // (100 + threshold_pct)
        )
        n_segments = (
            band_max_size
            * (100 - threshold_pct)
            * _SEGMENTS_PERCENT
            // (threshold_pct * 100)
            + 1
        )
        self.reach = np.where(
            self.is_home,
            set_size * (100 - threshold_pct) // threshold_pct,
            max_dist_to_smaller,
        )
        self.slack = 2 * n_segments - (max_dist_to_smaller + 1)
        self.offsets = lengths_to_offsets(n_segments)
        self._cut = offsets_to_row_indices(self.offsets)

        # A segment covers a hash range, so its shingles are contiguous. Its signature is a sum, so
        # deleting a shingle takes a single subtraction.
        self._members = shingles[concat_ranges(offsets[self.owner], set_size)]
        segment_number = ((self._members >> 32) + (1 << 31)) * np.repeat(
            n_segments, set_size
        ) >> 32
        self._segment = np.repeat(self.offsets[:-1], set_size) + segment_number
        segment_bounds = lengths_to_offsets(
            np.bincount(self._segment, minlength=len(self._cut))
        )
        segment_keys = (
            self.band[self._cut] << 32
            | np.arange(len(self._cut)) - self.offsets[self._cut]
        )
        self.signatures = np.diff(
            lengths_to_offsets(self._members)[segment_bounds]
        ) + splitmix64(segment_keys)

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys (full and bit-inverted one-deletion signatures) and their set indices."""
        keys = np.concatenate([self.signatures, ~self._deletions()])
        partitioning_idx = np.concatenate([self._cut, self._cut[self._segment]])
        return (
            keys[self.is_home[partitioning_idx]],
            self.owner[partitioning_idx[self.is_home[partitioning_idx]]],
        )

    def possible_probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, partitioning, segment and step of every possible index lookup.

        Step 1 looks up the exact segment. Step 2 looks up the segment among other sets'
        one-deletion signatures, and its own one-deletion signatures among their full segments.
        """
        all_segments = np.arange(len(self._cut))
        keys = np.concatenate([self.signatures, ~self.signatures, self._deletions()])
        segment_idx = np.concatenate([all_segments, all_segments, self._segment])
        return (
            keys,
            self._cut[segment_idx],
            segment_idx,
            1 + (np.arange(len(keys)) >= len(all_segments)),
        )

    def _deletions(self) -> np.ndarray:
        return self.signatures[self._segment] - self._members


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1
