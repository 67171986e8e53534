"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm.arrays import lengths_to_offsets, splitmix64
from coverledger.llm.jaccard_join import JaccardJoin
from coverledger.llm.jaccard_tasks import allocate_steps
from coverledger.llm.segments import Segments, build_shingle_sets
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    lower_words,
    generate_text,
)
from tests.support import sort_rows, rows_of


def shingles(text, width=5):
    words = lower_words(text)
    return set(zip(*[words[shift:] for shift in range(min(width, len(words)))]))


def find_similar_pairs(sets, percent):
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            yield a, b


def brute_force_clusters(rows, percent=80, width=5):
    sets, labels = [shingles(row[1], width) for row in rows], list(range(len(rows)))
    for a, b in find_similar_pairs(sets, percent):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    ids_by_label = {label: [] for label in labels}
    for row, label in zip(rows, labels):
        ids_by_label[label] += [row[0]] * (row[0] is not None)
    return sort_rows(
        (
            row[0],
            len(shingle_set),
            min(ids_by_label[label], default=None),
            labels.count(label),
        )
        for row, shingle_set, label in zip(rows, sets, labels)
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[pos : pos + rng.randrange(2)] = [f"w{rng.randrange(30)}"] * rng.randrange(
            3
        )
    return " ".join(words)


def generate_near_duplicates(rng):
    """Generate edit chains near the similarity threshold, sized to straddle band boundaries."""
    texts = []
    for length in (3, 8, 11, 19, 21, 35, 38, 66, 70, 131, 140, 262):
        variants = [generate_text(rng, length)]
        for _ in range(20):
            n_edits = rng.randint(1, 1 + length // 25)
            variants.append(apply_random_edits(rng, rng.choice(variants), n_edits))
        texts += variants
    base_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(200)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    return list(zip(rng.sample(range(100, 9000), len(texts)), texts))


@pytest.mark.parametrize(
    ("percent", "width", "block_shingles"),
    [(80, 5, 200_000), (80, 5, 1500), (55, 2, 4000)],
)
def test_clusters_match_brute_force(spark, percent, width, block_shingles):
    rows = generate_edge_case_rows() + generate_near_duplicates(Random(block_shingles))
    expected = brute_force_clusters(rows, percent, width)
    assert len({size for *_, size in expected}) > 5
    join = JaccardJoin(percent, width, block_shingles)
    assert rows_of(join.groups(documents(spark, rows))) == expected


@pytest.mark.parametrize(
    ("percent", "width", "block_shingles"), [(80, 5, 1500), (55, 2, 200_000)]
)
def test_link_counts_match_brute_force(spark, percent, width, block_shingles):
    rng = Random(block_shingles)
    near_duplicates = generate_near_duplicates(rng)
    rows = (
        generate_edge_case_rows()
        + near_duplicates
        + rng.choices(near_duplicates, k=100)
    )
    sets = [shingles(row[1], width) for row in rows]
    n_links = Counter(
        node for pair in find_similar_pairs(sets, percent) for node in pair
    )
    assert len(set(n_links.values())) > 10
    result_df = JaccardJoin(percent, width, block_shingles).link_counts(
        documents(spark, rows)
    )
    assert rows_of(result_df) == sort_rows(
        (row[0], len(sets[i]), n_links[i]) for i, row in enumerate(rows)
    )


def test_deduplicate_keeps_first_row_per_cluster_with_all_columns(spark):
    words = [f"w{number}" for number in range(104)]
    # 100, 80, 64 and 51 shingles: two consecutive pairs at exactly 80% similarity, one just below.
    chain = [
        (30 - n, " ".join(words[:end]), "web")
        for n, end in enumerate((104, 84, 68, 55))
    ]
    docs_df = documents(spark, generate_edge_case_rows() + chain)
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(rows_of(deduped_df)) <= set(rows_of(docs_df))
    dropped_ids = Counter(rows_of(docs_df.select("doc_id"))) - Counter(
        rows_of(deduped_df.select("doc_id"))
    )
    assert sorted(dropped_ids.elements()) == [(4,), (5,), (8,), (29,), (30,)]


def test_empty_input_returns_no_clusters_or_links(spark):
    assert JaccardJoin().groups(documents(spark, [])).isEmpty()
    assert JaccardJoin().link_counts(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("batch_size", [1, 3, 100])
def test_allocation_skips_costliest_steps_but_never_step_1_before_step_2(batch_size):
    columns = ["node", "band", "slack", "segment", "step", "key", "leader", "cost"]
    lookups = [
        (7, 4, 1, 2, 1, 30, 5, 3),
        (7, 4, 1, 0, 1, 10, 2, 90),
        (7, 4, 1, 0, 2, 11, 6, 10),
        (7, 4, 1, 1, 2, 21, 5, 40),
        (8, 4, 2, 0, 1, 10, 4, 90),
        (8, 3, 0, 0, 1, 50, 3, 99),
    ]
    batches = pa.table(list(map(list, zip(*lookups))), columns).to_batches(batch_size)
    assert pa.Table.from_batches(allocate_steps(iter(batches))).to_pylist() == [
        {"node": 7, "probes": [10, 21, 30], "anchor": 5},
        {"node": 8, "probes": [50], "anchor": 3},
    ]


@given(st.lists(st.text("abAé \n", max_size=60), max_size=5), st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts, pa.string()), width)
    actual = np.split(hashes, offsets[1:])[:-1]
    expected = [shingles(t, width) for t in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    for a, b in combinations(range(len(texts)), 2):
        assert len(set(actual[a]) & set(actual[b])) == len(expected[a] & expected[b])


@settings(max_examples=300)
@given(
    st.integers(1, 300), st.integers(50, 100), st.floats(0, 0.5), st.integers(0, 10**9)
)
def test_allocation_cannot_skip_all_matching_probes(
    overlap, percent, smaller_fraction, seed
):
    symmetric_diff_size = overlap * (100 - percent) // percent
    n_smaller_only = int(symmetric_diff_size * smaller_fraction)
    universe = splitmix64(np.arange(seed, seed + overlap + symmetric_diff_size))
    sets = np.sort(universe[n_smaller_only:]), np.sort(
        universe[: n_smaller_only + overlap]
    )
    segments = Segments(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), percent
    )

    index_keys, index_owners = segments.index_entries()
    probe_keys, partitioning, segment, step = segments.possible_probes()
    is_match = (segments.owner[partitioning] == 0) & np.isin(
        probe_keys, index_keys[index_owners == 1]
    )
    # Skipping a segment's first step also skips its second.
    skips_needed = len(set(segment[is_match])) + len(
        set(segment[is_match & (step == 1)])
    )
    assert skips_needed > segments.slack[partitioning[is_match][0]]
