"""Tests for connected components and fuzzy matching, checked against brute-force results.

All names are synthetic.
"""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import spark_partition_id

from coverledger.operators import components
from coverledger.operators.components import connected_components
from coverledger.operators.similarity import (
    generate_candidate_pairs,
    find_similar_texts,
)
from coverledger.plans.employees.identity import employee_identity_clusters
from tests.support import make_df, rows_of, sql_rows


def reference_connected_components(edges) -> dict:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize("links_per_task", [150, 1_000_000])
@pytest.mark.parametrize("node_type", ["bigint", "string"])
def test_connected_components_on_chain_star_and_random_edges(
    spark, node_type, links_per_task
):
    rng = Random(0)
    chain = rng.sample(range(2000), 2000)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(3000, 4000))]
    edges += [tuple(rng.sample(range(6000, 6500), 2)) for _ in range(200)]
    if node_type == "string":
        edges = [(str(a), str(b)) for a, b in edges]
    edges_df = make_df(
        spark, [*edges, (None, edges[0][0])], f"a {node_type}, b {node_type}"
    )
    assert dict(
        rows_of(connected_components(edges_df, links_per_task))
    ) == reference_connected_components(edges)


def test_small_graph_edges_are_spread_across_partitions(spark, monkeypatch):
    partition_sizes = []
    merge_targets = components._merge_targets

    def spy_merge_targets(edges_df, seed):
        partition_sizes.extend(
            Counter(rows_of(edges_df.select(spark_partition_id()))).values()
        )
        return merge_targets(edges_df, seed)

    monkeypatch.setattr(components, "_merge_targets", spy_merge_targets)
    chain = [(n, n + 1) for n in range(2000)]
    components_df = connected_components(make_df(spark, chain, "a bigint, b bigint"))
    assert dict(rows_of(components_df)) == reference_connected_components(chain)
    assert max(partition_sizes) < 0.75 * len(chain)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_identity_clusters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sql_rows(
        data_dir,
        r"""SELECT file_pos, person_id,
                   CASE WHEN regexp_matches(trim(email, ' '), '^[^@]+@[^@]+\.[^@]+')
                        THEN lower(trim(email, ' ')) END
            FROM employees_raw""",
    )
    edges = [
        ((0, row[0]), (kind, value))
        for row in rows
        for kind, value in enumerate(row)
        if value is not None
    ]
    labels = reference_connected_components(edges)
    node_counts = Counter((label, kind) for (kind, _), label in labels.items())
    clusters = [(position, labels[0, position]) for position, *_ in rows]
    assert rows_of(employee_identity_clusters(spark, data_dir)) == [
        (position, label[1], node_counts[label, 0], node_counts[label, 1])
        for position, label in clusters
    ]


@pytest.mark.parametrize("small_block", [0, 500])
def test_finds_all_pairs_within_edit_distance_at_any_length(spark, small_block):
    rng = Random(1)

    def apply_random_edit(text):
        pos = rng.randint(0, len(text))
        return (
            text[:pos] + rng.choice(["", "x", "😀"]) + text[pos + rng.randint(0, 1) :]
        )

    texts = {"a" * length for length in (45, 47, 49, 51)}
    for length in (0, 2, 9, 46, 47, 48, 49, 50, 90):
        variants = ["".join(rng.choices("abcé ", k=length))]
        for _ in range(11):
            variants.append(apply_random_edit(rng.choice(variants)))
        texts.update(variants)

    pairs = [
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    ]
    expected = [
        (1, a, b, distance) for a, b in pairs if (distance := edit_distance(a, b)) <= 2
    ]
    df = make_df(
        spark,
        [*((1, text) for text in texts), (2, ""), (1, None)],
        "block int, t string",
    )
    assert rows_of(find_similar_texts(df, ["block"], "t", small_block)) == expected


def test_long_common_prefix_yields_few_candidate_pairs(spark):
    rng = Random(2)
    prefix = "the honourable and most worshipful keeper of the rolls "
    texts = {prefix + "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2000)}
    df = make_df(spark, [(1, text) for text in texts], "block int, t string")
    assert (
        generate_candidate_pairs(df, ["block"], "t").count()
        < 0.03 * len(texts) ** 2 / 2
    )
