"""Test mixing targets against exact fractions and check the two pivotal rounding invariants."""

import math
from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm.mixing import pivotal_round, plan_mix, explode_copies
from tests.llm.corpora import generate_edge_case_rows, documents, words_of
from tests.support import sort_rows, rows_of


def exact_targets(sizes, weights):
    targets, budget = {}, Fraction(sum(sizes.values()))
    while pending := [source for source in sizes if source not in targets]:
        allocations = {
            s: budget * weights[s] / sum(weights[other] for other in pending)
            for s in pending
        }
        capped = {s: 3 * sizes[s] for s in pending if allocations[s] > 3 * sizes[s]}
        targets |= capped or allocations
        budget -= sum(capped.values())
    return targets


@given(
    st.lists(
        st.tuples(st.integers(1, 5000), st.floats(0.001, 0.999), st.floats(0, 0.999))
    )
)
def test_rounding_preserves_word_total_and_leaves_at_most_one_fraction(documents):
    sizes, probs, random_draws = zip(*documents) if documents else ([], [], [])
    rounded = pivotal_round(sizes, probs, random_draws)
    assert sum(0 < prob < 1 for prob in rounded) <= 1
    assert all(0 <= prob <= 1 for prob in rounded)
    word_totals = [
        sum(size * prob for size, prob in zip(sizes, values))
        for values in (probs, rounded)
    ]
    assert word_totals[0] == pytest.approx(word_totals[1])


def test_rounding_preserves_inclusion_probabilities():
    rng = Random(0)
    sizes = [900, 5, 40, 40, 300, 1]
    probs = [0.3, 0.9, 0.5, 0.1, 0.7, 0.4]
    trials = [
        pivotal_round(sizes, probs, [rng.random() for _ in sizes])
        for _ in range(20_000)
    ]
    means = [sum(column) / len(trials) for column in zip(*trials)]
    assert means == pytest.approx(probs, abs=0.015)


def test_each_source_meets_target_with_multilevel_tree_reduction(spark):
    rng, rows = Random(0), generate_edge_case_rows()
    for doc_id in range(100, 1300):
        source = rng.choices(["hot", "a", "b", "😀", "￿", None], [20, 1, 3, 4, 2, 6])[0]
        rows.append((doc_id, "w " * rng.randint(1, 200), source))
    rows += [(2000, " ", "wordless")] + [(2001, "the same row", "hot")] * 50
    docs_df = documents(spark, rows)
    columns = [
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "taken",
        "plan",
    ]
    actual = rows_of(plan_mix(docs_df, [5, 2, 1], fan_in=10).select(*columns))
    assert [row[:3] for row in actual] == sort_rows(
        (i, s, len(words_of(t))) for i, t, s in rows
    )

    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_totals = Counter()
    for _, source, size, *_, sampled_words, _ in actual:
        sizes[source] += size
        sampled_totals[source] += sampled_words
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = exact_targets(sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))))
    assert (
        0 < sum(targets[source] == 3 * sizes[source] for source in sizes) < len(sizes)
    )
    assert all(
        abs(sampled_totals[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    for (
        _,
        source,
        size,
        source_size,
        target,
        copies,
        sampled_words,
        passthrough_value,
    ) in actual:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(float(targets[source])),
        )
        rate = targets[source] / source_size if size else 0
        assert (
            math.floor(rate) <= copies <= math.ceil(rate)
            and sampled_words == size * copies
        )
        assert passthrough_value == "mine"

    assert (
        rows_of(plan_mix(docs_df.repartition(7), [5, 2, 1], fan_in=10).select(*columns))
        == actual
    )


def test_exploded_mix_follows_named_weights_and_varies_by_seed(spark):
    rows = [
        (n, "a b c d e", source)
        for n, source in enumerate(["x", None, "unlisted"] * 20)
    ]

    def sample_mix(seed):
        plan_df = plan_mix(documents(spark, rows), {"x": 3, None: 1}, seed=seed)
        return rows_of(explode_copies(plan_df).select("source", "doc_id", "copy"))

    first_mix = sample_mix(1)
    assert Counter(row[0] for row in first_mix) == {"x": 45, None: 15}
    assert len(set(first_mix)) == len(first_mix) and first_mix != sample_mix(2)


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(documents(spark, []), [1]).isEmpty()
    with pytest.raises(ValueError, match="weights"):
        plan_mix(documents(spark, []), [1, -1])
