"""Test sequence packing against a reference bin packer that places one chunk at a time."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when
from tokenizers import Tokenizer

from coverledger.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_sequences,
    plan_packing,
)
from coverledger.llm.tokenizer import Encoder
from coverledger.session import session_settings
from tests.llm.corpora import generate_edge_case_rows, documents
from tests.support import make_df, sort_rows, rows_of


def reference_packing(lengths, capacity):
    large_lengths = sorted(n for n in lengths if 3 * n > capacity)
    sequences = []
    while large_lengths:
        sequences.append([large_lengths.pop()])
        if candidate_lengths := [
            n for n in large_lengths if n + sequences[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            sequences[-1].append(candidate_lengths[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_sequences := [s for s in sequences if sum(s) + length <= capacity]:
            max(candidate_sequences, key=sum).append(length)
        else:
            sequences.append([length])
    return sorted(map(sum, sequences))


def sequence_lengths(placements):
    """Assert (sequence, offset, length) placements are contiguous; return sorted sequence lengths."""
    totals = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == totals[sequence]
        totals[sequence] += length
    assert sorted(totals) == list(range(len(totals)))
    return sorted(totals.values())


@settings(max_examples=400)
@given(
    st.integers(1, 40),
    st.lists(st.tuples(st.integers(0, 39), st.integers(1, 12)), max_size=15),
)
def test_histogram_plan_matches_reference_packing(capacity, length_counts):
    lengths = [
        length % capacity + 1 for length, count in length_counts for _ in range(count)
    ]
    assignments = [
        (p.length, p.first_rank + i, *divmod(i, p.per_sequence), p)
        for p in plan_packing(Counter(lengths), capacity)
        for i in range(p.pieces)
    ]
    ranks = [
        (length, rank)
        for length, count in Counter(lengths).items()
        for rank in range(count)
    ]
    assert sorted(assignment[:2] for assignment in assignments) == sorted(ranks)
    placements = [
        (p.first_sequence + s, p.offset + slot * n, n)
        for n, _, s, slot, p in assignments
    ]
    assert sequence_lengths(placements) == reference_packing(lengths, capacity)


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        len(plan_packing({n: 10**13 // n + n for n in range(1, 4097)}, 4096)) < 8 * 4096
    )


def test_packing_preserves_all_tokens(spark, tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    rows = generate_edge_case_rows()
    capacity = 256
    chunks_df = chunk_documents(
        documents(spark, rows), Encoder(spark, path, 1), capacity
    )
    packed_df = pack_sequences(
        chunks_df.withColumns({"rank": lit("mine"), "offset": lit("old")}), capacity
    )

    reference_tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text, _ in rows:
        token_ids = np.array(
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected.append(
                (doc_id, chunk_index, start, len(chunk), chunk.tobytes(), "mine")
            )
    actual = rows_of(packed_df)
    assert [row[:6] for row in actual] == sort_rows(expected)
    placements = [
        (sequence, offset, length) for _, _, _, length, _, _, sequence, offset in actual
    ]
    assert sequence_lengths(placements) == reference_packing(
        [row[3] for row in actual], capacity
    )

    sequences = {row[0]: row[1:] for row in rows_of(assemble_sequences(packed_df))}
    for doc_id, _, _, length, token_ids, _, sequence, offset in actual:
        sequence_bytes, doc_ids, lengths = sequences[sequence]
        assert sequence_bytes[4 * offset : 4 * (offset + length)] == token_ids
        assert (doc_id, length) in zip(doc_ids, lengths) and len(
            sequence_bytes
        ) == 4 * sum(lengths)


def test_packing_avoids_partition_skew_and_is_deterministic(spark):
    length = when(col("id") % 2 == 0, 30).otherwise(col("id") % 100 + 1)
    chunks_df = spark.range(20_000).withColumn("length", length)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        actual = rows_of(
            pack_sequences(chunks_df, 100).withColumn("task", spark_partition_id())
        )
    assert max(Counter(row[-1] for row in actual).values()) < 0.1 * len(actual)
    assert [row[:-1] for row in actual] == rows_of(
        pack_sequences(chunks_df.repartition(3), 100)
    )


def test_empty_input_returns_no_sequences(spark, tokenizer_dir):
    encoder = Encoder(spark, tokenizer_dir / "word_bpe_49k.json", 1)
    assert pack_sequences(
        chunk_documents(documents(spark, []), encoder, 8), 8
    ).isEmpty()


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(make_df(spark, [(None,), (0,), (8,), (9,)], "length bigint"), 8)
