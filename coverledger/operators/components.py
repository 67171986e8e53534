"""Connected components by iterative graph contraction.

In each iteration, every node is merged into a node it is connected to, and the edges between the
merged nodes form the next iteration's input. Choosing merge targets by a new pseudo-random rank
each time removes a constant fraction of the nodes, so any path needs only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from coverledger.operators.joins import join_lookup
from coverledger.sources.scratch import materialize

# Number of edges a task processes at once, which bounds its memory usage.
LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each node with the smallest node id in its connected component.

    ``links`` is an undirected edge list with columns ``a`` and ``b`` of the same type. Returns
    ``node`` and ``component`` for every node that has an edge other than a self-loop.

    The first iteration runs on all cores, regardless of graph size. Once contraction leaves fewer
    than ``links_per_task`` edges, a single task processes the rest.
    """
    merge_maps = []
    for seed in itertools.count():
        links = _normalize_edges(links)
        n_partitions = links.count() // links_per_task + 1
        if not merge_maps:
            n_partitions = max(
                n_partitions, links.sparkSession.sparkContext.defaultParallelism, 2
            )
        partitioned = (
            links.repartitionByRange(n_partitions, "a", "b")
            if n_partitions > 1
            else links.coalesce(1)
        )
        merge_maps.append(_merge_targets(partitioned, seed))
        if n_partitions == 1:
            break
        links = _relabel_nodes(
            _relabel_nodes(links, "a", merge_maps[-1]), "b", merge_maps[-1]
        )

    # Later mappings are smaller, so composing them in reverse keeps the total work linear.
    roots = merge_maps.pop()
    while merge_maps:
        roots = materialize(_relabel_nodes(merge_maps.pop(), "target", roots))
    component_ids = roots.groupBy("target").agg(F.min("node").alias("component"))
    return join_lookup(roots, component_ids, ["target"]).select("node", "component")


def _normalize_edges(links: DataFrame) -> DataFrame:
    without_self_loops = links.filter(F.col("a") != F.col("b"))
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return materialize(without_self_loops.select(*endpoints).distinct())


def _relabel_nodes(rows: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    joined = join_lookup(rows, merge_map.toDF(column, "_moved"), [column])
    return joined.withColumn(column, coalesce("_moved", column)).drop("_moved")


def _merge_targets(links: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-ranked ``target`` connected to it within any one partition.

    A node's edges can span many partitions, so a node with millions of edges does not cause skew.
    """
    rank_a, rank_b = (xxhash64(col, lit(seed)).alias(f"rank_{col}") for col in "ab")
    ranked = links.select("a", "b", rank_a, rank_b)
    proposal_schema = (
        ranked.select("a", "rank_a", "b").toDF("node", "rank", "target").schema
    )
    return materialize(
        ranked.mapInArrow(_make_merge_proposer(), proposal_schema)
        .groupBy("node")
        .agg(F.min(struct("rank", "target"))["target"].alias("target"))
    )


def _make_merge_proposer():
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""

    def find_roots(a, b, node_count):
        parent = np.arange(node_count)
        while not np.array_equal(parent[a], parent[b]):
            endpoint_roots = parent[a], parent[b]
            np.minimum.at(
                parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return parent

    def propose_merges(batches):
        if edge_batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[col] for col in "ab" for batch in edge_batches]
            )
            ranks = np.concatenate(
                [batch[f"rank_{col}"] for col in "ab" for batch in edge_batches]
            )
            # Index the nodes in rank order, so the smallest index has the lowest rank.
            rank_order = np.argsort(ranks)
            nodes = endpoints.take(rank_order).dictionary_encode()
            node_indices = np.empty(len(endpoints), dtype=np.int64)
            node_indices[rank_order] = nodes.indices
            node_ranks = np.empty(len(nodes.dictionary), dtype=np.int64)
            node_ranks[node_indices] = ranks
            targets = find_roots(*np.split(node_indices, 2), len(node_ranks))
            yield pa.record_batch(
                [
                    nodes.dictionary,
                    pa.array(node_ranks[targets]),
                    nodes.dictionary.take(targets),
                ],
                names=["node", "rank", "target"],
            )

    return propose_merges
