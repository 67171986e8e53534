"""Approximate nearest neighbour search by inner product, using a permutation index.

Vectors with similar directions have the same nearest pivots, in roughly the same order. Each vector
is added to the posting lists of its nearest pivots, along with the pivot's rank. A query scans only
the posting lists of its own nearest pivots to compute the Spearman footrule distance between the
two rankings (Amato and Savino, "Approximate similarity search in metric spaces using inverted
files", 2008). The closest candidates by footrule distance are then reranked by exact score.

The index is partitioned into shards of bounded size. Each task searches one shard for one batch of
queries, and only its top-k results per query are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from coverledger.concurrency import repartition_if_small
from coverledger.llm.arrays import (
    flatten_lists,
    nested,
    lengths_to_offsets,
    concat_ranges,
)
from coverledger.sources.scratch import materialize

_QUERIES_PER_TASK = 4096
_VECTORS_PER_STEP = 512
_FIRST_ROUND_CANDIDATES_PER_NEIGHBOUR = 8
_MIN_SCORE_DROP = 0.07


@dataclass(frozen=True)
class PermutationIndex:
    """An index of valid ``vec_id`` and ``embedding`` rows by their nearest pivots.

    A row is excluded from both indexing and querying if its ID is null or its vector is null, is
    all zeros, contains a null or non-finite component, or does not have the most common dimension.
    Rows are deduplicated by ID, keeping the lexicographically smallest vector. Other columns are
    ignored. Searching an empty index returns no results.
    """

    entries: DataFrame
    size: int
    pivots: Broadcast
    depth: int

    @classmethod
    def build(
        cls, vectors: DataFrame, n_pivots: int = 4096, depth: int = 128
    ) -> "PermutationIndex":
        """Index every row by its ``depth`` nearest pivots.

        Pivots are selected by farthest-point sampling, keeping half of a sample of at most
        ``2 * n_pivots`` rows.
        """
        valid_df = materialize(_filter_valid_vectors(vectors))
        dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dim, size = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        valid_df = valid_df.filter(F.size("vector") == dim)
        sample = (
            valid_df.orderBy(xxhash64("vec_id"), "vec_id").limit(2 * n_pivots).toArrow()
        )
        pivots = _farthest_point_sample(
            _normalize_vectors(flatten_lists(sample["vector"])[0].reshape(-1, dim))
        )
        depth = min(depth, math.ceil(len(pivots) / 4))
        pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
        return cls(
            materialize(_with_nearest_pivots(valid_df, pivots_bc, depth)),
            size,
            pivots_bc,
            depth,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        exact: bool = False,
        shard_size: int = 16_384,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner
        product in double precision. Ties are broken by the smaller ID, and the row with the query's
        own ID is excluded. A query returns fewer than ``k`` rows only if there are fewer candidates.

        Candidates are scored in footrule order, in rounds of doubling size, until a full round
        leaves the top ``k`` unchanged. ``exact`` scores every candidate, which provides the ground
        truth for measuring recall.
        """
        valid_df = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.pivots.value.shape[1]
        )
        query_entries = materialize(
            _with_nearest_pivots(valid_df, self.pivots, self.depth)
        )
        n_shards = self.size // shard_size + 1
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_batches = max(
            query_entries.count() // _QUERIES_PER_TASK + 1,
            math.ceil(parallelism / n_shards),
        )

        def group_by_shard_and_batch(df: DataFrame, shard: Column, batch: Column):
            keyed_df = df.withColumn("shard", shard).withColumn("batch", batch)
            partition_cols = ["shard", "batch"]
            return keyed_df.repartition(
                4 * n_shards * n_batches, *partition_cols
            ).groupBy(*partition_cols)

        shard_results = (
            group_by_shard_and_batch(
                self.entries,
                _hash_partition_id(n_shards),
                _explode_partition_ids(n_batches),
            )
            .cogroup(
                group_by_shard_and_batch(
                    query_entries,
                    _explode_partition_ids(n_shards),
                    _hash_partition_id(n_batches),
                )
            )
            .applyInArrow(
                lambda shard, batch: _search_shard(shard, batch, k, exact),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            shard_results.withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left").fillna({"hit": 0})
    return joined.agg(avg("hit")).first()[0]


class InvertedIndex:
    """Per-pivot posting lists of the rows that have it as a nearest pivot, with its rank in each."""

    def __init__(self, nearest_pivots: np.ndarray):
        self._size, self._depth = nearest_pivots.shape
        pivot_order = np.argsort(nearest_pivots, axis=None, kind="stable").astype(
            np.int32
        )
        self._rows, self._positions = np.divmod(pivot_order, self._depth)
        self._offsets = lengths_to_offsets(np.bincount(nearest_pivots.ravel()))

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance to the query, ranking missing pivots last."""
        starts, ends = (
            self._offsets.take(query_pivots + step, mode="clip") for step in (0, 1)
        )
        postings = concat_ranges(starts, ends - starts)
        query_positions = np.repeat(
            np.arange(self._depth, dtype=np.int32), ends - starts
        )
        reductions = 2 * (
            self._depth - np.maximum(query_positions, self._positions[postings])
        )
        return self.farthest - np.bincount(self._rows[postings], reductions, self._size)

    @property
    def farthest(self) -> int:
        """The maximum footrule distance, reached when a row shares no pivots with the query."""
        return self._depth * (self._depth + 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _to_matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(rows)[0].reshape(len(rows), -1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _farthest_point_sample(sample: np.ndarray) -> np.ndarray:
    """Select half of the sample by farthest-point sampling, which avoids picking duplicates."""
    max_similarity = np.full(len(sample), -np.inf)
    selected = []
    for _ in range(math.ceil(len(sample) / 2)):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j->i", sample, sample[selected[-1]])
        )
    return sample[selected]


def _with_nearest_pivots(
    valid_df: DataFrame, pivots: Broadcast, depth: int
) -> DataFrame:
    return repartition_if_small(valid_df).mapInArrow(
        partial(_rank_pivots, pivots, depth),
        "vec_id bigint, vector array<double>, nearest array<int>",
    )


def _rank_pivots(
    pivots: Broadcast, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_STEP):
            rows = batch.slice(start, _VECTORS_PER_STEP)
            distances = -_normalize_vectors(_to_matrix(rows["vector"])) @ pivots.value.T
            nearest = np.argpartition(distances, depth - 1)[:, :depth]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
            nearest = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
            offsets = np.arange(len(rows) + 1) * depth
            yield rows.append_column("nearest", nested(nearest.ravel(), offsets))


def _search_shard(shard: pa.Table, queries: pa.Table, k: int, exact: bool) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(shard) or not len(queries):
        return schema.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    index = InvertedIndex(_to_matrix(shard["nearest"]))

    results = []
    for query_id, query, query_pivots in zip(
        queries["vec_id"].to_numpy(),
        _to_matrix(queries["vector"]),
        _to_matrix(queries["nearest"]),
    ):
        # Footrule similarity grows roughly exponentially with cosine similarity, so these scores
        # approximate the inner product ranking. For equal norms they give the footrule ranking.
        similarity = index.farthest + 1 - index.footrule(query_pivots)
        approx_scores = norms * np.log1p(similarity / similarity.mean())
        candidates = np.flatnonzero(ids != query_id)
        rounds = (
            [candidates]
            if exact
            else _iter_candidate_rounds(candidates, approx_scores[candidates], k)
        )
        rows, scores = _rerank(vectors, query, rounds, k)
        results.append((np.full(len(rows), query_id), ids[rows], scores))
    return pa.table([np.concatenate(column) for column in zip(*results)], schema=schema)


def _iter_candidate_rounds(
    rows: np.ndarray, approx_scores: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield rows by descending approximate score, in rounds that at least double the total.

    Each round also extends until the score has dropped by the fraction ``_MIN_SCORE_DROP``.
    Otherwise a cluster of near-duplicates, which the pivots cannot distinguish, could fill a round
    and stop the search early.
    """
    order = np.argsort(-approx_scores)
    neg_scores = -approx_scores[order]
    start = 0
    end = k * _FIRST_ROUND_CANDIDATES_PER_NEIGHBOUR
    while start < len(rows):
        end = max(
            end,
            neg_scores.searchsorted(
                neg_scores[start] + _MIN_SCORE_DROP * abs(neg_scores[start]), "right"
            ),
        )
        yield rows[order[start:end]]
        start, end = end, 2 * end


def _rerank(
    vectors: np.ndarray, query: np.ndarray, rounds: Iterable[np.ndarray], k: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.empty(0, dtype=np.int64)
    scores = np.empty(0)
    for candidates in rounds:
        n_previous = len(rows)
        rows = np.concatenate([rows, candidates])
        # Unlike a matrix product, this sums every row in the same order, so duplicates tie exactly.
        scores = np.concatenate([scores, (vectors[candidates] * query).sum(axis=1)])
        top_k = np.lexsort((rows, -scores))[:k]
        rows, scores = rows[top_k], scores[top_k]
        if (top_k < n_previous).all():
            break
    return rows, scores
