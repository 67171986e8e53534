"""A five-stage pipeline that turns raw documents into a packed layout of training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns, and keep ``n_chars`` in sync with the text.

Every stage accepts nulls in any column, duplicate ids and rows, and texts of any length. Empty
input produces empty output. Null text is treated as empty, and a null source as a distinct source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from coverledger.concurrency import repartition_if_small
from coverledger.llm.jaccard_join import JaccardJoin
from coverledger.llm.line_dedup import remove_boilerplate_lines
from coverledger.llm.mixing import plan_mix, explode_copies
from coverledger.llm.quality import assess_quality
from coverledger.llm.queries import SOURCE_WEIGHTS, packing_layout, read_documents
from coverledger.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty ones.

    Non-prose lines are removed from the remaining documents.
    """
    passed_df = assess_quality(repartition_if_small(_wrap_rows(docs))).filter("kept")
    return _unwrap_with_text(passed_df, "clean_text")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources, without dropping any rows.

    A text that is duplicated in full across that many sources is left intact, so that the next
    stage keeps one copy rather than none.
    """
    return _unwrap_with_text(
        remove_boilerplate_lines(_wrap_rows(docs), spare_copies=True), "text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the smallest id, per group of exact and near duplicates.

    Texts without words are never considered duplicates and are retained.
    """
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, keeping its id, to match the source weights.

    Texts without words are excluded.
    """
    return explode_copies(plan_mix(_wrap_rows(docs), SOURCE_WEIGHTS)).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, duplicates included, a position in a training sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), release_shuffles=True)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest the full row in ``row`` to avoid column name clashes."""
    return docs.select("doc_id", "text", "source", struct("*").alias("row"))


def _unwrap_with_text(wrapped_df: DataFrame, text_col: str) -> DataFrame:
    row = col("row").withField("text", col(text_col))
    if "n_chars" in wrapped_df.schema["row"].dataType.names:
        row = row.withField("n_chars", length(text_col).cast("bigint"))
    return wrapped_df.select(row.alias("row")).select("row.*")
