"""Test the corpus queries and pipeline on the sample tables and small synthetic datasets."""

import hashlib
import zlib
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coverledger.llm import queries
from coverledger.sources.scratch import materialize
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    generate_text,
    words_of,
)
from tests.llm.test_neighbours import brute_force_neighbours
from tests.llm.test_packing import sequence_lengths
from tests.llm.test_personal_data import REFERENCE_PATTERNS, core_spans
from tests.llm.test_quality import reference_metrics
from tests.support import assert_same_table, sort_rows, rows_of


def read(data_dir, table_name, *columns):
    return rows_of(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def token_ids(data_dir, tokenizer_path, eos_id):
    doc_ids, texts = zip(*read(data_dir, "documents", "doc_id", "text"))
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [
        (doc_id, np.array(enc.ids + [eos_id], "<u4"))
        for doc_id, enc in zip(doc_ids, encodings)
    ]


@pytest.mark.parametrize("name", ["near_duplicate_groups", "texts_without_boilerplate"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            getattr(queries, f"{name.upper()}_SQL")
        ).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, sample_dir).toArrow(), expected)


def test_quality_verdicts_agree_with_labels(spark, sample_dir):
    actual = rows_of(queries.quality_verdicts(spark, sample_dir))
    texts = read(sample_dir, "documents", "doc_id", "text")
    assert [row[:7] for row in actual] == [
        (doc_id, *reference_metrics(text)) for doc_id, text in texts
    ]
    labels = dict(read(sample_dir, "labels", "doc_id", "quality"))
    confusion = Counter(
        (labels[row[0]], row[7]) for row in actual if row[0] in labels and not row[6]
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_toxicity_precision_and_recall_on_holdout_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    actual = rows_of(queries.toxicity_scores(spark, data_dir))
    doc_ids = read(data_dir, "documents", "doc_id")
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for (doc_id,) in doc_ids
    ]
    labels = dict(read(data_dir, "labels", "doc_id", "toxic"))
    confusion = Counter(
        (labels[row[0]], row[3]) for row in actual if row[0] in labels and row[1]
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0] and confusion[1, 1] > 19 * confusion[0, 1]
    )


def test_holdout_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    queries.read_documents(spark, sample_dir).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    flipped_label_scores = rows_of(queries.toxicity_scores(spark, str(tmp_path)))
    baseline_scores = rows_of(queries.toxicity_scores(spark, sample_dir))
    assert flipped_label_scores == baseline_scores


def test_pii_spans_and_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read(sample_dir, "documents", "doc_id", "text"):
        spans = core_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert rows_of(queries.personal_data_spans(spark, sample_dir)) == expected


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [row[1] for row in read(data_dir, "embeddings", "vec_id", "embedding")]
    )
    exact = {
        (q, v, s)
        for q, _, v, s in brute_force_neighbours(
            vectors, range(0, len(vectors), 20), 20
        )
    }
    actual = {
        (q, v, s) for q, _, v, s in rows_of(queries.nearest_neighbours(spark, data_dir))
    }
    assert len(actual) == len(exact) and len(actual & exact) >= 0.95 * len(exact)


def test_token_file_contents_match_reference_tokenizer(
    spark, sample_dir, tokenizer_dir
):
    expected, start = [], 0
    for doc_id, ids in token_ids(sample_dir, tokenizer_dir / "byte_bpe_50k.json", 0):
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_file_contents(spark, sample_dir)) == expected


def test_sequence_packing_is_near_optimal(spark, sample_dir, tokenizer_dir):
    actual = rows_of(queries.packed_pieces(spark, sample_dir))
    assert [row[:5] for row in actual] == [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in token_ids(sample_dir, tokenizer_dir / "word_bpe_49k.json", 1)
        for start in range(0, len(ids), 4096)
    ]
    lengths = sequence_lengths(
        (sequence, offset, length) for *_, length, _, sequence, offset in actual
    )
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) / 4096 + 2


def test_each_pipeline_stage_produces_expected_output(spark):
    rng = Random(0)
    clean_rows = [
        (100 + n, generate_text(rng, 120), f"site{n % 12:02d}") for n in range(120)
    ]
    duplicate_text = generate_text(rng, 150)
    rows = [
        (n, f"{text}\nVisit our shop.\nAll rights reserved.", site)
        for n, text, site in clean_rows
    ]
    rows += [(300 + n, duplicate_text, f"site{n:02d}") for n in range(12)]
    rows += [
        (400, "Indeed. " + clean_rows[0][1], "a"),
        (401, " | ".join(duplicate_text.split()), "a"),
    ]
    docs_df = documents(spark, rows + generate_edge_case_rows()).selectExpr(
        "*", "bigint(0) AS n_chars"
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], "")))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    _, filtered, cleaned, deduplicated, resampled = (
        rows_of(df.select("doc_id", "text", "source", "n_chars", "kept"))
        for df in stage_dfs[:-1]
    )

    def count_ids(stage_rows):
        return Counter(row[0] for row in stage_rows)

    assert count_ids(rows + generate_edge_case_rows()) - count_ids(filtered) == Counter(
        [1, 2, 3, None, -7, 8, 9, 10, 401]
    )
    assert count_ids(cleaned) == count_ids(filtered)
    assert set(cleaned) >= {
        (*row, len(row[1]), "mine") for row in [*clean_rows, rows[120]]
    }
    assert count_ids(cleaned) - count_ids(deduplicated) == Counter(
        [4, 5, 400, *range(301, 312)]
    )
    assert set(resampled) <= set(deduplicated) and max(Counter(resampled).values()) == 3
    assert count_ids(row for row in rows_of(stage_dfs[-1]) if row[1] == 0) == count_ids(
        resampled
    )


def test_removes_long_shared_passage_from_short_distinct_documents(spark):
    rng = Random(0)
    shared_passage = generate_text(rng, 80).replace("\n", " ")
    unique_rows = [(n, generate_text(rng, 60), f"site{n:02d}") for n in range(10)]
    docs_df = documents(
        spark, [(n, f"{text}\n{shared_passage}", site) for n, text, site in unique_rows]
    )
    cleaned_df = corpus_pipeline.remove_boilerplate(spark, docs_df, "")
    assert rows_of(cleaned_df.select("doc_id", "text", "source")) == unique_rows


def test_downstream_stages_handle_unfiltered_input(spark):
    docs_df = documents(spark, generate_edge_case_rows())
    cleaned, deduplicated, resampled, packed = (
        rows_of(stage(spark, docs_df, "")) for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert cleaned == rows_of(docs_df)
    assert [row[0] for row in Counter(cleaned) - Counter(deduplicated)] == [4, 5, 8]
    assert set(resampled) <= {row for row in cleaned if words_of(row[1])}
    assert [row[0] for row in packed if row[1] == 0] == [row[0] for row in cleaned]


@pytest.mark.parametrize("query", [queries.source_mix, queries.language_model_scores])
def test_query_counts_words_in_edge_case_rows(spark, tmp_path, query):
    documents(spark, generate_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = sort_rows(
        (doc_id, len(words_of(text))) for doc_id, text, _ in generate_edge_case_rows()
    )
    assert [row[:2] for row in rows_of(query(spark, str(tmp_path)))] == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], clashing=False).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
