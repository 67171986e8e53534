"""Test n-gram backoff scores against a pure Python reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from coverledger.llm.language_model import compute_backoff_scores
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    lower_words,
    generate_text,
)
from tests.support import sort_rows, rows_of


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(lower_words, texts):
        counts[()] += len(words)
        for n in range(1, order + 1):
            counts.update(zip(*[words[shift:] for shift in range(n)]))
    return counts


def reference_score(doc_id, text, counts, order):
    words = lower_words(text)
    n_unknown = 0
    n_backoffs = 0
    score = 0.0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while ngram and not counts[ngram]:
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        n_unknown += not ngram
        score += math.log10(
            counts[ngram] / counts[ngram[:-1]] if ngram else 1 / (counts[()] + 1)
        )
    return (
        doc_id,
        len(words),
        n_unknown,
        n_backoffs,
        score + n_backoffs * math.log10(0.4),
    )


def assert_scores(actual, expected):
    actual, expected = rows_of(actual), sort_rows(expected)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx([row[4] for row in expected])
    perplexities = [10 ** (-row[4] / row[1]) if row[1] else None for row in expected]
    assert [row[5] for row in actual] == pytest.approx(perplexities)


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 50_000), (3, 4 << 20), (4, 15_000)]
)
def test_scores_documents_with_leave_one_out_counts(spark, order, block_bytes):
    rng = Random(0)
    rows = generate_edge_case_rows() + [
        (100 + n, generate_text(rng, 5 + n, 40)) for n in range(40)
    ]
    counts = ngram_counts([row[1] for row in rows], order)
    expected = []
    for doc_id, text, *_ in rows:
        counts.subtract(doc_counts := ngram_counts([text], order))
        expected.append(reference_score(doc_id, text, counts, order))
        counts.update(doc_counts)
    result_df = compute_backoff_scores(
        documents(spark, rows), order=order, block_bytes=block_bytes
    )
    assert_scores(result_df, expected)


def test_uses_only_trusted_corpus_counts_when_provided(spark):
    rng = Random(1)
    trusted_rows = [(1, "a b c"), (2, "a b d b")] + [
        (n, generate_text(rng, 50, 20)) for n in range(20)
    ]
    rows = [(1, "A b c x x b"), (2, None)] + [
        (n, generate_text(rng, 30, 40)) for n in range(3, 20)
    ]
    counts = ngram_counts([text for _, text in trusted_rows], 3)
    n = counts[()]
    oov_score = 0.4**3 / (n + 1)
    expected_score = math.log10(
        2 / n * (2 / 2) * (1 / 2) * oov_score * oov_score * (0.4**2 * 3 / n)
    )
    assert reference_score(*rows[0], counts, 3) == (
        1,
        6,
        2,
        8,
        pytest.approx(expected_score),
    )

    result_df = compute_backoff_scores(
        documents(spark, rows), documents(spark, trusted_rows)
    )
    assert_scores(result_df, [reference_score(*row, counts, 3) for row in rows])


@pytest.mark.parametrize("rows", [[], [(1, "all alone alone")]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    result_df = compute_backoff_scores(documents(spark, rows), order=2)
    assert_scores(result_df, [reference_score(*row, Counter(), 2) for row in rows])
