"""Similarity self-join that finds all strings within edit distance 2 without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    md5,
    min_by,
    row_number,
    sequence,
    struct,
    substr,
    substring,
    unhex,
    xxhash64,
)

from coverledger.concurrency import get_shuffle_partitions
from coverledger.operators.joins import join_lookup
from coverledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# For blocks up to this size, pairwise comparison is cheaper than generating signatures.
SMALL_BLOCK_THRESHOLD = 500

# Deletion variants grow quadratically with length, so longer strings use segment signatures.
_SHORT_TEXT_LENGTH = 48
_SEGMENT_LENGTHS = (2, 4, 12)


def find_similar_texts(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return pairs of distinct strings in the same block with Levenshtein distance at most 2.

    Returns the blocking keys, ``text_a`` < ``text_b`` and ``distance``. Rows with a null blocking
    key or text are ignored.

    Only the pairs from :func:`generate_candidate_pairs` are compared.
    """
    return (
        generate_candidate_pairs(df, block_keys, text_col, small_block_threshold)
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    df: DataFrame,
    block_keys: Sequence[str],
    text_col: str,
    small_block_threshold: int = SMALL_BLOCK_THRESHOLD,
) -> DataFrame:
    """Return the blocking keys, ``text_a`` and ``text_b``, once per signature the pair shares.

    Any two strings within two edits share a signature, so there are no false negatives. Joining on
    signatures also distributes large blocks across the cluster.
    """
    texts_df = df.select(*block_keys, col(text_col).alias("_text")).dropna().distinct()
    block_sizes_df = (
        texts_df.groupBy(*block_keys)
        .agg(count("*").alias("_size"))
        .filter(col("_size") > 1)
    )
    texts_df = materialize(join_lookup(texts_df, block_sizes_df, block_keys, "inner"))
    is_small_block = col("_size") <= small_block_threshold
    text_length = length("_text")
    # Spark's size estimates miss the row explosion from generating signatures, so the partition
    # count is set explicitly and the signature joins use a merge hint to prevent broadcasting.
    large_blocks_df = texts_df.filter(~is_small_block).repartition(
        get_shuffle_partitions(df.sparkSession), "_text"
    )
    signatures_df = (
        texts_df.filter(is_small_block)
        .withColumn("_signature", lit(0))
        .union(
            _with_deletion_signatures(
                large_blocks_df.filter(text_length <= _SHORT_TEXT_LENGTH)
            )
        )
    )
    pairs_df = _join_on_signature(signatures_df, signatures_df, block_keys)
    # Strings near the length cutoff get both signature types, so similar strings always share a type.
    long_texts_df = large_blocks_df.filter(
        text_length > _SHORT_TEXT_LENGTH - MAX_EDIT_DISTANCE
    )
    return (
        pairs_df
        if long_texts_df.isEmpty()
        else pairs_df.union(_pair_by_rarest_segments(long_texts_df, block_keys))
    )


def _join_on_signature(
    left_df: DataFrame, right_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    return (
        left_df.withColumnRenamed("_text", "text_a")
        .join(
            right_df.withColumnRenamed("_text", "text_b").hint("merge"),
            ["_signature", *block_keys],
        )
        .filter(col("text_a") < col("text_b"))
        .select(*block_keys, "text_a", "text_b")
    )


def _with_deletion_signatures(texts_df: DataFrame) -> DataFrame:
    """Add one hashed signature row per variant of a string with up to two characters deleted.

    Two similar strings reduce to the same variant once their edited characters are deleted.
    """
    text = col("_text")
    first_pos = col("_first")
    second_pos = col("_second")
    prefix = substring(text, 1, first_pos - 1)
    middle = substring(text, first_pos + 1, second_pos - first_pos - 1)
    # A position past the end deletes nothing, which yields the variants with fewer deletions.
    past_end = length(text) + 1
    return (
        texts_df.withColumn("_first", explode(sequence(lit(1), past_end)))
        .withColumn(
            "_second",
            explode(sequence(first_pos + 1, greatest(first_pos + 1, past_end))),
        )
        .withColumn(
            "_signature", xxhash64(concat(prefix, middle, substr(text, second_pos + 1)))
        )
        .drop("_first", "_second")
    )


def _pair_by_rarest_segments(
    texts_df: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Generate candidate pairs by matching each string's three rarest segments against the others.

    Two edits leave at least one of any three segments intact, shifted by at most two positions.
    Each string uses the segment length and segments with the lowest frequency, so a substring
    common to all strings produces no candidates. Strings may be long, so an MD5 digest replaces
    each one until the pairs are found.
    """
    segment_length = col("_length")
    segment_index = col("_slot")
    shift = col("_shift")
    start_pos = segment_index * segment_length + shift + 1
    signature = xxhash64(
        segment_length, segment_index, substring("_text", start_pos, segment_length)
    ).alias("_signature")
    hashed_df = texts_df.select(
        *block_keys, "_text", unhex(md5("_text")).alias("_digest")
    )
    segments_df = materialize(
        hashed_df.withColumn("_length", explode(lit(list(_SEGMENT_LENGTHS))))
        .withColumn(
            "_slot", explode(sequence(lit(0), floor(length("_text") / segment_length)))
        )
        .withColumn(
            "_shift", explode(sequence(lit(-MAX_EDIT_DISTANCE), lit(MAX_EDIT_DISTANCE)))
        )
        .filter(start_pos.between(1, length("_text") - segment_length + 1))
        .groupBy(*block_keys, col("_digest").alias("_text"), segment_length, signature)
        .agg(bool_or(shift == 0).alias("_is_own"))
    )
    frequencies_df = segments_df.groupBy(*block_keys, "_signature").count()
    frequency_window = Window.partitionBy(*block_keys, "_text", segment_length).orderBy(
        "count", "_signature"
    )
    rarest_segments_df = (
        join_lookup(
            segments_df.filter("_is_own"), frequencies_df, [*block_keys, "_signature"]
        )
        .withColumn("_rank", row_number().over(frequency_window))
        .filter(col("_rank") <= MAX_EDIT_DISTANCE + 1)
        .groupBy(*block_keys, "_text", segment_length)
        .agg(
            struct(F.sum("count"), segment_length).alias("cost"),
            collect_list("_signature").alias("three"),
        )
        .groupBy(*block_keys, "_text")
        .agg(explode(min_by("three", "cost")).alias("_signature"))
    )
    pairs_df = _join_on_signature(rarest_segments_df, segments_df, block_keys)
    for side in ("text_a", "text_b"):
        text_lookup_df = hashed_df.toDF(*block_keys, f"whole_{side}", side)
        pairs_df = join_lookup(pairs_df, text_lookup_df, [*block_keys, side])
    text_cols = ("whole_text_a", "whole_text_b")
    return pairs_df.select(
        *block_keys,
        least(*text_cols).alias("text_a"),
        greatest(*text_cols).alias("text_b"),
    )
