"""Leave-one-out document scoring using an n-gram language model with stupid backoff.

A word scores ``count(n-gram) / count(its first n - 1 words)`` for the longest known n-gram ending
at that word, times ``backoff`` for each longer n-gram that is unknown (Brants et al., "Large
language models in machine translation", 2007). The counts cover every n-gram of every document.

Documents are hash-partitioned into blocks. Then, for each order:

1. each block lists its distinct n-grams, as 64-bit hashes, with their counts;
2. the lists are hash-partitioned into shards and aggregated into a count table;
3. the table is joined to the exploded lists, giving each block the counts from other blocks.

Each block lists an n-gram only once, so frequent n-grams do not cause key skew. From trigrams up,
an n-gram is pruned if it contains a shorter one that occurs only once, since it cannot occur
anywhere else. No order depends on the unigrams, so they are counted in the last pass. The lists are
shuffled as arrays, at about nine bytes per n-gram.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    isnotnull,
    lit,
    log10,
    octet_length,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from coverledger.llm.arrays import (
    extend_ngrams,
    flatten_lists,
    argsort_hashes,
    nested,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    hash_words,
)
from coverledger.llm.documents import sanitized_text
from coverledger.session import session_settings
from coverledger.sources.literal import create_literal_df
from coverledger.sources.scratch import materialize

_NGRAM_LISTS_SCHEMA = "block bigint, shard int, ngrams array<bigint>, counts array<int>"
_COUNT_TABLE_SCHEMA = "shard int, ngrams array<bigint>, totals array<bigint>"
_LOOKUP_RESULTS_SCHEMA = (
    "block bigint, shard int, size bigint, gaps binary, elsewhere binary"
)
_SHARDS_PER_TASK = 4

_JOIN_CONF = {
    # Lets the join on shard and n-gram reuse the existing partitioning by shard on both sides.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Joined rows are tiny. Disabling the byte limit saves Spark measuring the batch after each row.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50000",
}


def compute_backoff_scores(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Score each document using n-gram counts from all other documents, or from ``trusted``.

    A-Z are lowercased. An out-of-vocabulary word scores ``backoff / (N + 1)`` as a unigram, where
    N is the number of words counted. The first words of a text use whatever context is available.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``n_backoffs``, ``log10_score`` (summed over
    the words) and ``perplexity`` (10 to the power of the negative mean log score).

    Every row is scored in full as one document, even if its id is null. Copies and duplicate rows
    count as other documents. Null texts and texts without words get score 0 and null perplexity.
    Other columns are ignored, and empty input gives empty output. ``block_bytes`` bounds task
    memory and does not affect results.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    texts = texts.withColumns({"scored": lit(True), "counted": lit(trusted is None)})
    if trusted is not None:
        texts = texts.union(
            trusted.select(lit(None), sanitized_text(), lit(False), lit(True))
        )

    n_blocks = (
        texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    n_blocks = max(n_blocks, spark.sparkContext.defaultParallelism)
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    model = _BackoffModel(order, backoff, shard_bits=n_blocks.bit_length())
    n_partitions = max(
        n_blocks // _SHARDS_PER_TASK, spark.sparkContext.defaultParallelism
    )

    lookup_results = create_literal_df(spark, [], _LOOKUP_RESULTS_SCHEMA)
    for orders in [*([n] for n in range(2, order)), sorted({1, order})]:
        lists = _cogroup_by_block(
            blocks,
            lookup_results,
            partial(model.list_ngrams, orders),
            _NGRAM_LISTS_SCHEMA,
        )
        with session_settings(spark, _JOIN_CONF):
            new_results = materialize(
                _lookup_other_block_counts(lists, n_partitions), release_shuffles=True
            )
        lookup_results = lookup_results.unionByName(new_results)

    schema = (
        "doc_id bigint, scored boolean, counted boolean,"
        " n_words bigint, n_unknown bigint, n_unigrams bigint, n_backoffs bigint, log10_sum double"
    )
    doc_totals = materialize(
        _cogroup_by_block(blocks, lookup_results, model.sum_up, schema),
        release_shuffles=True,
    )
    return _normalize_unigram_counts(doc_totals)


def _cogroup_by_block(
    blocks: DataFrame, lookup_results: DataFrame, task, schema: str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda docs, block_results: task(docs, block_results), schema
    )


def _lookup_other_block_counts(lists: DataFrame, n_partitions: int) -> DataFrame:
    """For n-grams shared between blocks, return their list positions and counts in other blocks."""

    def element_at_position(name: str) -> Column:
        return get(name, "place").alias(name)

    low_32_bits = shiftright(shiftleft("ngram", 32), 32).cast("int").alias("low_half")
    # Spark would otherwise infer these filters only for the join, and shuffle the lists twice.
    is_valid = isnotnull("shard") & isnotnull("ngrams") & (F.size("ngrams") > 0)
    sharded_lists = lists.filter(is_valid).repartition(n_partitions, "shard")
    count_table = (
        sharded_lists.groupBy("shard")
        .applyInArrow(_aggregate_shard_counts, _COUNT_TABLE_SCHEMA)
        .repartition(n_partitions, "shard")
        .select("shard", "totals", posexplode("ngrams").alias("place", "ngram"))
        .select(
            "shard",
            low_32_bits,
            col("ngram").alias("counted"),
            element_at_position("totals"),
        )
    )
    list_id = (shiftleft("block", 32) + col("shard")).alias("list")
    ngrams = sharded_lists.select(
        list_id, "shard", "counts", posexplode("ngrams").alias("place", "ngram")
    ).select(
        "list", "shard", low_32_bits, "place", "ngram", element_at_position("counts")
    )
    # Hash joins are much faster when the keys fit in eight bytes, so compare the full hash after.
    return (
        ngrams.join(count_table.hint("shuffle_hash"), ["shard", "low_half"])
        .filter(col("ngram").bitwiseXOR(col("counted")) == 0)
        .select("list", "place", (col("totals") - col("counts")).alias("elsewhere"))
        .mapInArrow(_pack_lookup_results, _LOOKUP_RESULTS_SCHEMA)
    )


def _aggregate_shard_counts(lists: pa.Table) -> pa.Table:
    """Build one shard of the count table.

    N-grams listed by only one block are omitted, since that block already has their full count.
    """
    ngrams = flatten_lists(lists["ngrams"])[0]
    counts = flatten_lists(lists["counts"])[0]
    sort_order = argsort_hashes(ngrams)
    ngram_offsets = run_offsets(ngrams[sort_order])
    shared_indices = np.flatnonzero(np.diff(ngram_offsets) > 1)
    totals = np.diff(lengths_to_offsets(counts[sort_order])[ngram_offsets])
    single_row_offsets = np.array([0, len(shared_indices)])
    return pa.table(
        {
            "shard": lists["shard"][:1],
            "ngrams": nested(
                ngrams[sort_order[ngram_offsets[shared_indices]]], single_row_offsets
            ),
            "totals": nested(totals[shared_indices], single_row_offsets),
        }
    )


def _pack_lookup_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows of the same block and shard into one row, delta-encoding positions."""
    for batch in batches:
        list_ids, positions, other_block_counts = (
            column.to_numpy() for column in batch.columns
        )
        offsets = run_offsets(list_ids)
        block, shard = np.divmod(list_ids[offsets[:-1]], 1 << 32)
        deltas = np.diff(positions, prepend=0)
        deltas[offsets[:-1]] = positions[offsets[:-1]]
        yield pa.record_batch(
            {
                "block": block,
                "shard": shard.astype(np.int32),
                "size": np.diff(offsets),
                "gaps": [
                    _byte_shuffle(deltas[start:end]) for start, end in pairwise(offsets)
                ],
                "elsewhere": [
                    _byte_shuffle(other_block_counts[start:end])
                    for start, end in pairwise(offsets)
                ],
            }
        )


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Encode integers as byte planes, lowest first. Small values leave the higher planes zero."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return planes[: int(values.astype("<u8").max()).bit_length() // 8 + 1].tobytes()


def _byte_unshuffle(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(packed.ljust(8 * size, b"\0"), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def _normalize_unigram_counts(doc_totals: DataFrame) -> DataFrame:
    """Divide the unigram counts by the corpus word count, which is only known after scoring."""
    n_own_words = when(col("counted"), col("n_words")).otherwise(0)
    n_other_words = (doc_totals.agg(F.sum(n_own_words)).first()[0] or 0) - n_own_words
    score = (
        col("log10_sum")
        - col("n_unigrams") * log10(greatest(n_other_words, lit(1)))
        - col("n_unknown") * log10(n_other_words + 1)
    )
    return doc_totals.filter("scored").select(
        "doc_id",
        "n_words",
        "n_unknown",
        "n_backoffs",
        score.alias("log10_score"),
        F.pow(10.0, -try_divide(score, "n_words")).alias("perplexity"),
    )


class _DocumentBlock:
    """The hashed words of a block's documents, and the lookup results from earlier passes."""

    def __init__(self, docs: pa.Table, lookup_results: pa.Table, shard_bits: int):
        self.words, offsets = hash_words(docs["text"].combine_chunks())
        self.number = docs["block"][0]
        self.answers = lookup_results
        self.shard_bits = shard_bits
        self.doc = offsets_to_row_indices(offsets).astype(np.int32)
        self.place = np.arange(len(self.doc)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        self.is_counted = np.repeat(docs["counted"].to_numpy(), np.diff(offsets))

    def ngrams(self, orders: Sequence[int]) -> Iterator["_Ngrams"]:
        """Yield the block's n-grams after pruning for each of ``orders``, which must be ascending."""
        ngram_hashes = self.words
        is_candidate = self.place > 0
        if 1 in orders:
            yield _Ngrams(self, 1, ngram_hashes, np.arange(len(ngram_hashes)))
        for n in range(2, orders[-1] + 1):
            ngram_hashes = extend_ngrams(ngram_hashes, self.words)
            ngrams = _Ngrams(self, n, ngram_hashes, np.flatnonzero(is_candidate))
            if n in orders:
                yield ngrams
            if n < orders[-1]:
                is_repeated = ngrams.recurs()
                is_candidate = is_repeated & np.roll(is_repeated, 1)


class _Ngrams:
    """A block's distinct n-grams of one order, sorted by hash, with their end positions.

    Each order uses its own range of shard ids, so several orders can share one join.
    """

    def __init__(
        self,
        block: _DocumentBlock,
        n: int,
        ngram_hashes: np.ndarray,
        end_positions: np.ndarray,
    ):
        self._block, self._n = block, n
        self._ends = end_positions[argsort_hashes(ngram_hashes[end_positions])]
        sorted_hashes = ngram_hashes[self._ends]
        self._runs = run_offsets(sorted_hashes)
        self._hashes = sorted_hashes[self._runs[:-1]]
        middle_shard = (2 * n + 1) << (block.shard_bits - 1)
        self._shards = middle_shard + (self._hashes >> (64 - block.shard_bits))
        self._is_counted = block.is_counted[self._ends]
        self._counts = np.diff(lengths_to_offsets(self._is_counted)[self._runs])

    def lists(self) -> pa.Table:
        """Return the n-grams and their counts in this block, as one row per shard."""
        shard_offsets = run_offsets(self._shards)
        return pa.table(
            {
                "block": pa.repeat(self._block.number, len(shard_offsets) - 1),
                "shard": self._shards[shard_offsets[:-1]].astype(np.int32),
                "ngrams": nested(self._hashes, shard_offsets),
                "counts": nested(self._counts.astype(np.int32), shard_offsets),
            }
        )

    def recurs(self) -> np.ndarray:
        """Return a mask of the words that end an n-gram occurring more than once in the corpus."""
        is_repeated = np.zeros(len(self._block.doc), dtype=bool)
        is_repeated[self._ends] = np.repeat(self._totals > 0, np.diff(self._runs))
        return is_repeated

    def counts_in_others(self) -> np.ndarray:
        """For each word, count how often the n-gram ending at it occurs in other documents."""
        ngram_indices = offsets_to_row_indices(self._runs)
        per_doc_counts = np.diff(
            run_offsets(ngram_indices << 32 | self._block.doc[self._ends])
        )
        own_counts = np.repeat(per_doc_counts, per_doc_counts) * self._is_counted
        counts = np.zeros(len(self._block.doc), dtype=np.int64)
        counts[self._ends] = np.maximum(self._totals[ngram_indices] - own_counts, 0)
        return counts

    @cached_property
    def _totals(self) -> np.ndarray:
        """The corpus count of each n-gram, or 0 if it occurs only once."""
        lookup_results = self._block.answers
        is_current_order = (
            lookup_results["shard"].to_numpy() >> self._block.shard_bits == self._n
        )
        totals = self._counts.copy()
        is_repeated = np.diff(self._runs) > 1
        for row in lookup_results.filter(is_current_order).to_pylist():
            deltas, other_block_counts = (
                _byte_unshuffle(row[c], row["size"]) for c in ("gaps", "elsewhere")
            )
            positions = self._shards.searchsorted(row["shard"]) + deltas.cumsum()
            totals[positions] += other_block_counts
            is_repeated[positions] = True
        return totals * is_repeated


@dataclass(frozen=True)
class _BackoffModel:
    order: int
    backoff: float
    shard_bits: int

    def list_ngrams(
        self, orders: Sequence[int], docs: pa.Table, lookup_results: pa.Table
    ) -> pa.Table:
        block = _DocumentBlock(docs, lookup_results, self.shard_bits)
        return pa.concat_tables(ngrams.lists() for ngrams in block.ngrams(orders))

    def sum_up(self, docs: pa.Table, lookup_results: pa.Table) -> pa.Table:
        block = _DocumentBlock(docs, lookup_results, self.shard_bits)
        matched_order = np.zeros(len(block.doc), dtype=np.int64)
        ratio = np.ones(len(block.doc))
        context_counts = np.ones(len(block.doc))
        for ngrams in block.ngrams(range(1, self.order + 1)):
            counts = ngrams.counts_in_others()
            # If an n-gram is known, so are all of its suffixes.
            matched_order += counts > 0
            np.divide(counts, context_counts, out=ratio, where=counts > 0)
            context_counts = np.roll(counts, 1)
        backoffs = np.minimum(block.place + 1, self.order) - matched_order

        def sum_by_doc(values: np.ndarray | None, dtype: type = np.int64) -> np.ndarray:
            return np.bincount(block.doc, values, len(docs)).astype(dtype)

        return pa.table(
            {
                **{name: docs[name] for name in ("doc_id", "scored", "counted")},
                "n_words": sum_by_doc(None),
                "n_unknown": sum_by_doc(matched_order == 0),
                "n_unigrams": sum_by_doc(matched_order == 1),
                "n_backoffs": sum_by_doc(backoffs),
                "log10_sum": sum_by_doc(
                    np.log10(ratio) + backoffs * math.log10(self.backoff), float
                ),
            }
        )
