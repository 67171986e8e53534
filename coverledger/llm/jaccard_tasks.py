"""What the tasks of :mod:`jaccard_join` do with their Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from coverledger.llm.arrays import (
    flatten_lists,
    nested,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    slice_text_batches,
)
from coverledger.llm.segments import Segments, count_bands, build_shingle_sets

Batches = Iterator[pa.RecordBatch]

_SHINGLES_PER_SLICE = 1 << 18


@dataclass(frozen=True)
class ShingleSetTasks:
    """The first three tasks replace ``text`` by ``n_shingles``, ``fingerprint`` and more.

    The next two replace ``shingles`` by one row for each key. All pass other columns through.
    """

    percent: int
    width: int

    def identify(self, batches: Batches) -> Batches:
        for sets, _, offsets in self._sets_of(batches):
            yield _append_columns(
                sets, n_bands=count_bands(np.diff(offsets), self.percent)
            )

    def sign(self, batches: Batches) -> Batches:
        for sets, shingles, offsets in self._sets_of(batches):
            cuts = Segments(shingles, offsets, self.percent)
            signatures = nested(cuts.signatures, cuts.offsets)
            yield _append_columns(
                sets.take(cuts.owner),
                band=cuts.band,
                reach=cuts.reach,
                signatures=signatures,
            )

    def shingle(self, batches: Batches) -> Batches:
        for sets, shingles, offsets in self._sets_of(batches):
            yield _append_columns(sets, shingles=nested(shingles, offsets))

    def index(self, batches: Batches) -> Batches:
        for sets, cuts in self._segments_of(batches):
            keys, holder = cuts.index_entries()
            yield _append_columns(sets.take(holder), key=keys)

    def probe(self, batches: Batches) -> Batches:
        for sets, cuts in self._segments_of(batches):
            keys, cut, segment, step = cuts.possible_probes()
            yield _append_columns(
                sets.take(cuts.owner[cut]),
                band=cuts.band[cut],
                slack=cuts.slack[cut],
                segment=segment - cuts.offsets[cut],
                step=step,
                own_entries=((step == 1) & cuts.is_home[cut]).astype(np.int64),
                key=keys,
            )

    def verify(self, sets: pa.Table) -> pa.Table:
        """The links between a host and its guests that connect sets which were still apart."""
        node = sets["node"].to_numpy()
        crowd = sets["crowd"].to_numpy()
        label = np.where(crowd >= 0, crowd, node)
        links = []
        for x, partners in self._partners(sets, label):
            for y in partners:
                if label[y] != label[x]:
                    label[label == label[y]] = label[x]
                    links.append((node[x], node[y]))
        return pa.table(
            list(np.array(links, dtype=np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    def count_links(self, sets: pa.Table) -> pa.Table:
        """For each ``node`` of a host and its guests, the ``copies`` of its partners there."""
        node = sets["node"].to_numpy()
        copies = sets["copies"].to_numpy()
        near = np.zeros_like(copies)
        for x, partners in self._partners(sets, node):
            near[x] += copies[partners].sum()
            near[partners] += copies[x]
        return pa.table({"node": node, "near": near}).filter(near > 0)

    def is_similar(self, shared, size, other_size):
        """The test itself, for columns and arrays alike."""
        return 100 * shared >= self.percent * (size + other_size - shared)

    def _partners(
        self, sets: pa.Table, label: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each set with the similar ones that face it, every pair once.

        Sets with the same ``label`` are not compared. The caller may merge labels on the way.
        """
        shingles, offsets = flatten_lists(sets["shingles"])
        is_host = sets["is_host"].to_numpy()
        is_guest = sets["is_guest"].to_numpy()
        size = np.diff(offsets)
        rank = np.argsort(np.lexsort((sets["node"].to_numpy(), size)))
        overlaps = _IntersectionCounter(shingles, offsets)
        cuts = Segments(shingles, offsets, self.percent)
        for x, is_found in _find_probe_matches(*flatten_lists(sets["probes"]), cuts):
            faces_x = is_host[x] & is_guest | is_guest[x] & is_host
            fits = (rank < rank[x]) & self.is_similar(size, size, size[x])
            candidates = np.flatnonzero(is_found & faces_x & fits & (label != label[x]))
            shared = overlaps.between(x, candidates)
            yield x, candidates[self.is_similar(shared, size[x], size[candidates])]

    def _sets_of(self, batches: Batches) -> Iterator[tuple]:
        for docs in slice_text_batches(batches):
            shingles, offsets = build_shingle_sets(docs["text"], self.width)
            sums = np.diff(lengths_to_offsets(shingles)[offsets])
            sets = _append_columns(docs, n_shingles=np.diff(offsets), fingerprint=sums)
            yield sets.drop_columns("text"), shingles, offsets

    def _segments_of(self, batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            slices = run_offsets(
                flatten_lists(batch["shingles"])[1][:-1] // _SHINGLES_PER_SLICE
            )
            for sets in map(batch.slice, slices, np.diff(slices)):
                yield sets.drop_columns("shingles"), Segments(
                    *flatten_lists(sets["shingles"]), self.percent
                )


def allocate_steps(batches: Batches) -> Batches:
    """From priced lookups, sorted by ``node``: each set's chosen ``probes``, and its ``anchor``.

    The anchor is the ``leader`` of most of the set's segments.
    """
    for table in _rebatch_by_key(batches, "node"):
        order = np.lexsort(
            [table[name].to_numpy() for name in ("segment", "band", "node")]
        )
        node, band, slack, segment, step, key, leader, cost = (
            column.to_numpy()[order] for column in table.columns
        )
        sets = run_offsets(node)
        cuts = run_offsets(node, band)
        segments = run_offsets(node, band, segment)
        starts = segments[:-1]

        step_number = 2 * offsets_to_row_indices(segments) + step - 1
        first, second = np.bincount(step_number, cost, 2 * len(starts)).reshape(-1, 2).T
        # A second step needs the first, so if it is the cheaper one, both cost their mean.
        mean = (first + second) / 2
        costs = np.column_stack(
            [np.minimum(first, mean), np.maximum(second, mean)]
        ).ravel()
        is_taken = (
            _count_costlier_steps(costs, 2 * segments.searchsorted(cuts))[step_number]
            >= slack
        )
        yield pa.record_batch(
            {
                "node": node[sets[:-1]],
                "probes": nested(key[is_taken], lengths_to_offsets(is_taken)[sets]),
                "anchor": _row_modes(
                    np.minimum.reduceat(leader, starts), segments.searchsorted(sets)
                ),
            }
        )


def _rebatch_by_key(batches: Batches, column: str) -> Iterator[pa.Table]:
    """Cut the batches anew, so that no run of equal values is divided."""
    pending = []
    for batch in filter(len, batches):
        if last_run := run_offsets(batch[column].to_numpy())[-2]:
            yield pa.Table.from_batches([*pending, batch[:last_run]])
            pending = []
        pending.append(batch[last_run:])
    if pending:
        yield pa.Table.from_batches(pending)


def _count_costlier_steps(costs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each step, how many of its row are skipped before it. Later ones go first in a tie."""
    row = offsets_to_row_indices(offsets)
    places = np.arange(len(costs))
    return np.argsort(np.lexsort((-places, -costs, row))) - offsets[row]


def _row_modes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The most frequent value of each row, and of several such the least."""
    row = offsets_to_row_indices(offsets)
    values = values[np.lexsort((values, row))]
    counts = np.diff(run_offsets(row, values))
    return values[np.lexsort((-np.repeat(counts, counts), row))[offsets[:-1]]]


class _IntersectionCounter:
    """Exact intersection sizes of one set with many others."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        distinct, self._numbers = np.unique(shingles, return_inverse=True)
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._is_marked = np.zeros(len(distinct), dtype=bool)

    def between(self, one: int, others: np.ndarray) -> np.ndarray:
        own = self._numbers[self._offsets[one] : self._offsets[one + 1]]
        self._is_marked[own] = True
        hits = self._is_marked[
            self._numbers[concat_ranges(self._offsets[others], self._sizes[others])]
        ]
        self._is_marked[own] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self._sizes[others])[:-1], dtype=np.int64
        )


def _find_probe_matches(
    probes: np.ndarray, probe_offsets: np.ndarray, cuts: Segments
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set that has probes, which of all the sets they find."""
    keys, holder = cuts.index_entries()
    by_key = np.argsort(keys)
    keys, holder = keys[by_key], holder[by_key]
    starts, ends = (np.searchsorted(keys, probes, side) for side in ("left", "right"))
    for x in np.flatnonzero(np.diff(probe_offsets)):
        own = slice(probe_offsets[x], probe_offsets[x + 1])
        is_found = np.zeros(len(probe_offsets) - 1, dtype=bool)
        is_found[holder[concat_ranges(starts[own], ends[own] - starts[own])]] = True
        yield x, is_found


def _append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)
