"""Test the word cache against uncached computation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm.word_cache import WordCache

WORDS = st.lists(st.sampled_from([b"a", b"\0", b"a long part"]), min_size=1, max_size=3)


def without_a(words):
    return [word.replace(b"a", b"") * 2 for word in words]


@settings(max_examples=300)
@given(
    st.integers(1, 12), st.lists(st.lists(WORDS.map(b"".join), max_size=6), max_size=10)
)
def test_hash_collisions_and_full_cache_do_not_affect_results(capacity, batches):
    cache = WordCache(capacity)
    for words in batches:
        actual = cache.look_up(pa.array(words, pa.binary()), without_a)
        assert actual.to_pylist() == without_a(words)


def test_cached_word_is_not_recomputed():
    cache = WordCache(1000)
    cache.look_up(pa.array([b"one", b"two"]), lambda words: [b"first"] * len(words))
    actual = cache.look_up(
        pa.array([b"two", b"six", b"one"]), lambda words: [b"later"] * len(words)
    )
    assert actual.to_pylist() == [b"first", b"later", b"first"]
