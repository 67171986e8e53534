"""Test the array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coverledger.llm import arrays
from tests.llm.corpora import lower_words, words_of

TEXTS = st.lists(st.text("aaaaAb\x00éÉ\xa0\x1f \x0b", max_size=70), max_size=6)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words, offsets = arrays.split_words(pa.array(["skipped", *texts])[1:])
    actual = [words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(words_of, texts))


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = arrays.hash_words(pa.array(["skipped", *texts])[1:])
    words_per_text = list(map(lower_words, texts))
    words = sum(words_per_text, [])
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_hashes_is_stable(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert arrays.argsort_hashes(np.array(values, dtype=np.int64)).tolist() == expected


def test_slices_batches_by_size_without_splitting_texts(monkeypatch):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 10)
    texts = ["abcdef", "", "ghijkl", "x" * 50, "m"]
    batches = [
        pa.record_batch({"text": pa.array(rows, pa.string())}) for rows in (texts, [])
    ]
    actual = [batch["text"].to_pylist() for batch in arrays.slice_text_batches(batches)]
    assert actual == [texts[:3], texts[3:4], texts[4:]]
