"""Queries that run each LLM data operator with default settings on a table in a data directory.

The directory contains ``documents.parquet`` (doc_id, text, source, ...), ``labels.parquet``
(doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding). Vocabulary files are read from
``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable. See each operator's
docstring for how it handles nulls, duplicates and other edge cases.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from coverledger.concurrency import repartition_if_small
from coverledger.llm.jaccard_join import JaccardJoin
from coverledger.llm.language_model import compute_backoff_scores
from coverledger.llm.line_dedup import remove_boilerplate_lines
from coverledger.llm.mixing import plan_mix
from coverledger.llm.neighbours import PermutationIndex
from coverledger.llm.packing import chunk_documents, pack_sequences
from coverledger.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from coverledger.llm.quality import assess_quality
from coverledger.llm.token_files import read_token_files, write_token_files
from coverledger.llm.tokenizer import Encoder
from coverledger.llm.toxicity import ToxicityModel
from coverledger.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTH = 4096
TOXIC_FROM = 0.7


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line filter statistics and ``kept`` flag."""
    return assess_quality(
        repartition_if_small(read_documents(spark, data_dir).select("doc_id", "text"))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_chars"),
        size("failed_rules").cast("bigint").alias("n_failed_lines"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, even if that leaves a document empty."""
    docs = read_documents(spark, data_dir)
    return remove_boilerplate_lines(docs).select("doc_id", "text", "n_removed_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 80% on five-word shingles."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding a ``held_out`` third of labels from training."""
    fold = crc32(col("doc_id").cast("string")) % 3
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold != 1)
    docs = read_documents(spark, data_dir)
    scored = ToxicityModel().fit(docs, train_labels).score(docs)
    return scored.select(
        "doc_id",
        fold.eqNullSafe(1).alias("held_out"),
        "score",
        (col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "n_clauses",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the four core PII types."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    docs = repartition_if_small(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return find_personal_data(docs).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(read_documents(spark, data_dir))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding self, of each vector with an id divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return PermutationIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mix."""
    mix_plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 4096-token sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents using the word-level vocabulary, replacing each chunk's ids with a checksum."""
    encoder = Encoder(
        docs.sparkSession,
        _resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        end_id=1,
    )
    return pack_sequences(
        _with_checksum(chunk_documents(docs, encoder, SEQUENCE_LENGTH)), SEQUENCE_LENGTH
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to token files using the byte-level vocabulary, then read them back."""
    folder = output_dir or new_scratch_path(spark, "tokens")
    encoder = Encoder(
        spark, _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    write_token_files(read_documents(spark, data_dir), folder, encoder)
    return _with_checksum(read_token_files(spark, folder))


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")


# DuckDB SQL reference implementations of two of the queries, written for clarity rather than speed.

TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, place,
           regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 10 AS goes
    FROM lines
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (
            SELECT doc_id, len(words) AS n, unnest(words) AS word,
                   generate_subscripts(words, 1) AS place
            FROM worded
        )
        QUALIFY place <= greatest(n - 4, 1)
    )
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, count(*) AS component_size
FROM reached GROUP BY doc_id
"""
