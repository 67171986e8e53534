"""Test encoding and token files, using the tokenizers library as the reference."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from coverledger.llm.token_files import ShardReader, read_token_files, write_token_files
from coverledger.llm.tokenizer import Encoder
from coverledger.session import session_settings
from tests.llm.corpora import generate_edge_case_rows, documents
from tests.support import sort_rows

TEXT_FRAGMENTS = [*"ab É1.'\n\t\r\x1c\x85\xa0 　́Σ😀", " ", "  ", "'s", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(
    spark, tokenizer_dir, name, special_as_text
):
    encoder = Encoder(spark, tokenizer_dir / name, 7, special_as_text=special_as_text)
    reference = Tokenizer.from_file(str(tokenizer_dir / name))
    reference.encode_special_tokens = special_as_text

    @settings(max_examples=400)
    @given(TEXTS)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert encode_texts(encoder, texts) == expected

    assert_matches_reference()


def test_falls_back_to_full_text_encoding_for_cross_word_merges(spark, tmp_path):
    vocabulary = {"q": 0, " ": 1, "z": 2, "q ": 3, "q z": 4}
    Tokenizer(models.BPE(vocabulary, [("q", " "), ("q ", "z")])).save(
        str(tmp_path / "t.json")
    )
    assert encode_texts(Encoder(spark, tmp_path / "t.json", 9), ["q z z"]) == [
        [4, 1, 2, 9]
    ]


@pytest.mark.parametrize(("end_id", "token_bytes"), [(0, 2), (70_000, 4)])
def test_token_files_round_trip_all_documents_in_order(
    spark, tokenizer_dir, tmp_path, end_id, token_bytes
):
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    output_dir = str(tmp_path / "my tokens")
    encoder = Encoder(spark, tokenizer_path, end_id)
    rows = generate_edge_case_rows()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(documents(spark, rows), output_dir, encoder)
    # Simulate a partial file left by a task that failed mid-write.
    Path(output_dir, "part-000001-000000000000.bin").write_bytes(b"\x01\x02\x03")

    actual = read_token_files(spark, output_dir).orderBy("start").collect()
    stored_docs = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ]
    reference = Tokenizer.from_file(str(tokenizer_path))
    assert sort_rows(stored_docs) == sort_rows(
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids + [end_id])
        for doc_id, text, _ in rows
    )
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == [*non_null_ids, None, None]
    end_offsets = np.cumsum([len(ids) for _, ids in stored_docs]).tolist()
    assert [row.start + row.n_tokens for row in actual] == end_offsets

    shards = manifest_df.orderBy("first_token").collect()
    assert len(shards) > 2 and {shard.token_bytes for shard in shards} == {token_bytes}
    for entry in shards:
        tokens = np.memmap(f"{output_dir}/{entry.shard}.bin", f"<u{token_bytes}", "r")
        offsets = np.memmap(f"{output_dir}/{entry.shard}.idx", "<u8", "r")
        expected = [
            ids for _, ids in stored_docs[entry.first_document :][: entry.n_documents]
        ]
        assert [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected
        assert [
            ids.tolist() for ids in ShardReader(output_dir, entry.shard, token_bytes)
        ] == expected


def test_duplicate_rows_do_not_skew_shard_sizes(spark, tokenizer_dir, tmp_path):
    encoder = Encoder(spark, tokenizer_dir / "byte_bpe_50k.json", 0)
    docs_df = spark.range(0, 3200, 1, 16).selectExpr("5 AS doc_id", "'again' AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = write_token_files(docs_df, str(tmp_path), encoder)
    shard_sizes = [shard.n_documents for shard in manifest_df.collect()]
    assert sum(shard_sizes) == 3200 and max(shard_sizes) <= 800


def test_writes_empty_corpus_and_rejects_existing_output(
    spark, tokenizer_dir, tmp_path
):
    encoder = Encoder(spark, tokenizer_dir / "byte_bpe_50k.json", 0)
    output_uri = tmp_path.as_uri()
    assert write_token_files(documents(spark, []), output_uri, encoder).isEmpty()
    assert read_token_files(spark, output_uri).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, [(1, "a")]), output_uri, encoder)


def test_truncated_token_file_raises(spark, tokenizer_dir, tmp_path):
    encoder = Encoder(spark, tokenizer_dir / "byte_bpe_50k.json", 0)
    write_token_files(documents(spark, [(1, "one two three")]), str(tmp_path), encoder)
    (token_file,) = tmp_path.glob("*.bin")
    token_file.write_bytes(token_file.read_bytes()[:-2])
    with pytest.raises(Exception, match="shorter than its index"):
        read_token_files(spark, str(tmp_path)).collect()
