"""Bitmap pre-filters that isolate the rows a keyed operation can affect, so the rest skip a shuffle.

Key hashes are recorded in a broadcast bitmap of at most 8 MB, effectively a single-hash Bloom
filter. There are no false negatives, but false positives are possible, so the candidate rows still
need an exact check. With tens of millions of keys the bitmap saturates, which makes the filter
less selective but does not affect correctness.

``df`` is evaluated several times and must be deterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    get,
    getbit,
    isnotnull,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from coverledger.sources.scratch import materialize

_BITMAP_PAGES = 1 << 16
_WORDS_PER_PAGE = 16


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows guaranteed to be unique on ``keys`` and candidate duplicates.

    Nulls compare as equal. Only a hash of each row's keys is shuffled.
    """
    hash_counts_df = _hash_keys(df, keys).groupBy("_digest").count()
    return _split_by_bitmap(df, keys, hash_counts_df.filter(col("count") > 1))


def split_candidate_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` are definitely not in ``lookup_df`` and candidates.

    The key columns must have the same types on both sides.
    """
    return _split_by_bitmap(df, keys, _hash_keys(lookup_df, keys))


def _hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(xxhash64(*keys).alias("_digest"))


def _split_by_bitmap(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    page, word, bit = _bitmap_position(col("_digest"))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit)
    words = array(
        *[bit_or(when(word == index, mask)) for index in range(_WORDS_PER_PAGE)]
    )
    bitmap_df = materialize(
        hashes_df.groupBy(page.alias("_page")).agg(words.alias("_words"))
    )

    page, word, bit = _bitmap_position(xxhash64(*keys))
    joined_df = df.join(broadcast(bitmap_df), page == col("_page"), "left")
    is_bit_set = getbit(get("_words", word), bit).eqNullSafe(1)
    # The not-null filter makes this an inner join, which skips the scan if the bitmap is empty.
    candidates_df = joined_df.filter(isnotnull("_page") & is_bit_set)
    unmatched_df = joined_df.filter(~is_bit_set)
    return unmatched_df.drop(*bitmap_df.columns), candidates_df.drop(*bitmap_df.columns)


def _bitmap_position(key_hash: Column) -> tuple[Column, Column, Column]:
    """Map a hash to its bitmap page, word index within the page and bit index within the word."""
    word = shiftright(key_hash, 32).bitwiseAND(_WORDS_PER_PAGE - 1).cast("int")
    return (
        key_hash.bitwiseAND(_BITMAP_PAGES - 1),
        word,
        shiftrightunsigned(key_hash, 58).cast("int"),
    )
