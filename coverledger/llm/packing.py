"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

A chunk is large if it exceeds a third of the capacity, so at most two fit in a sequence. Large
chunks are paired first, each with the largest partner that fits. The rest are placed using best-fit
decreasing (see Ding et al., "Fewer truncations improve language modeling", 2024, for the best-fit
step).

Chunks of equal length are interchangeable, so packing is planned on the length histogram and the
plan size is bounded by the capacity alone. Each chunk then looks up its placement by its rank among
chunks of the same length. The result is the same as running a single packer over the whole corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from coverledger.concurrency import repartition_if_small
from coverledger.llm.arrays import (
    to_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_text_batches,
)
from coverledger.llm.documents import sanitized_text
from coverledger.llm.tokenizer import Encoder
from coverledger.sources.literal import create_literal_df
from coverledger.sources.scratch import materialize


def chunk_documents(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenize each document and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (binary: little-endian uint32). Null or empty text produces one chunk
    containing only the end token. Every row is treated as a document, including duplicates and rows
    with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    texts = repartition_if_small(
        docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    )
    return texts.mapInArrow(
        partial(_cut, encoder, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Every ``length`` must be between 1 and ``capacity``. Other columns pass through, and existing
    columns with the two new names are overwritten. Chunks of equal length are ordered by row hash,
    so the result is deterministic. Duplicate rows are placed separately, and empty input produces
    empty output.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    histogram = dict(chunks.groupBy(length_or_zero).count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")

    schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_literal_df(
        chunks.sparkSession, plan_packing(histogram, capacity), schema
    )
    ranked = _rank_within_length(chunks, histogram)
    relative_rank = ranked["rank"] - plan["first_rank"]
    join_condition = (
        (ranked["length"] == plan["length"])
        & (relative_rank >= 0)
        & (relative_rank < plan["pieces"])
    )
    return ranked.join(broadcast(plan), join_condition).select(
        "piece.*",
        (plan["first_sequence"] + floor(relative_rank / plan["per_sequence"])).alias(
            "sequence_id"
        ),
        (plan["offset"] + relative_rank % plan["per_sequence"] * plan["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per sequence.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``lengths`` of the sequence's chunks.
    The lengths define the attention mask boundaries. Sequences are not padded.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


class Placement(NamedTuple):
    """A range of equal-length chunks assigned to consecutive sequences, ``per_sequence`` to each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram that maps chunk length to count.

    Each length splits a constant number of runs, and each placement either at least halves a run's
    free space or exhausts its length. This gives O(capacity × log capacity) placements, regardless
    of the counts.
    """
    packer = _Packer(histogram, capacity)
    packer.match_large(
        [length for length in sorted(histogram) if 3 * length > capacity]
    )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    sequences: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._opened = 0
        self._runs: list[_SequenceRun] = []

    def match_large(self, lengths: list[int]) -> None:
        """Place all large chunks, longest first, pairing each with the longest partner that fits."""
        while lengths:
            length = lengths.pop()
            if 2 * length <= self._capacity:
                self._keep(self._put(self._open(self._left[length] // 2), length, 2))
            while self._left[length] and (
                n_fitting := bisect_right(lengths, self._capacity - length)
            ):
                partner_length = lengths[n_fitting - 1]
                run = self._open(min(self._left[length], self._left[partner_length]))
                self._keep(self._put(self._put(run, length, 1), partner_length, 1))
                if not self._left[partner_length]:
                    del lengths[n_fitting - 1]
            self._keep(self._put(self._open(self._left[length]), length, 1))

    def best_fit(self, length: int) -> None:
        """Place the remaining chunks of ``length`` using best fit.

        A sequence remains the best fit until no further chunk fits, so it can be filled in bulk.
        """
        while remaining := self._left[length]:
            best_index = bisect_left(self._runs, (length,))
            if best_index < len(self._runs):
                gap, first_sequence, n_sequences = self._runs.pop(best_index)
            else:
                gap, first_sequence, n_sequences = self._open(
                    -(-remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            self._keep(
                self._put(
                    _SequenceRun(gap, first_sequence, n_filled), length, per_sequence
                )
            )
            self._keep(
                _SequenceRun(gap, first_sequence + n_filled, n_sequences - n_filled)
            )

    def _open(self, n_sequences: int) -> _SequenceRun:
        self._opened += n_sequences
        return _SequenceRun(self._capacity, self._opened - n_sequences, n_sequences)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        if n_chunks := run.sequences * per_sequence:
            rank = self._histogram[length] - self._left[length]
            offset = self._capacity - run.gap
            self.placements.append(
                Placement(length, rank, n_chunks, run.first, per_sequence, offset)
            )
            self._left[length] -= n_chunks
        return run._replace(gap=run.gap - length * per_sequence)

    def _keep(self, run: _SequenceRun) -> None:
        if run.gap and run.sequences:
            insort(self._runs, run)


def _cut(
    encoder: Encoder, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        token_ids, token_offsets = encoder.encode(docs["text"])
        chunk_offsets = lengths_to_offsets(-(-np.diff(token_offsets) // capacity))
        doc_indices = offsets_to_row_indices(chunk_offsets)
        chunk_indices = np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
        boundaries = np.append(
            token_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": np.diff(boundaries),
                "ids": to_binary(token_ids, boundaries),
            }
        )


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each row as a ``piece`` struct, with its ``length`` and 0-based ``rank`` per length.

    Lengths can be heavily skewed, so the n chunks of each length are ranked in √n hash buckets of
    about √n rows each.
    """
    counts = create_literal_df(
        chunks.sparkSession, histogram.items(), "length bigint, n bigint"
    )
    bucketed = (
        chunks.select(struct("*").alias("piece"), "length")
        .join(broadcast(counts), "length")
        .withColumn("draw", xxhash64("piece"))
        .withColumn("block", pmod("draw", floor(sqrt("n"))))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    )
    bucket_offsets = (
        bucketed.groupBy("length", "block")
        .count()
        .select("length", "block", (cumulative_count - col("count")).alias("base"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "block").orderBy("draw")
    )
    return bucketed.join(bucket_offsets, ["length", "block"]).select(
        "piece", "length", (col("base") + rank_in_bucket - 1).alias("rank")
    )
