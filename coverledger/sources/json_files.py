"""Readers for files that each contain a single JSON document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, raise_error, struct, when

from coverledger.functions.json_text import explode_string_map, is_string_map


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file at ``path``, with ``source_file`` and the full text as ``body``."""
    return spark.read.text(path, wholetext=True).select(
        col("_metadata.file_path").alias("source_file"), col("value").alias("body")
    )


def read_json_map(
    spark: SparkSession, path: str, key_col: str, value_col: str
) -> DataFrame:
    """Read JSON string maps into a lookup table of ``key_col``, ``value_col`` and ``source_file``.

    For duplicate keys, the last entry in the last file takes precedence. Any document that is not
    a JSON object of strings fails the job.
    """
    error_message = concat(lit("not a JSON object of strings: "), "source_file")
    validated_body = when(is_string_map("body"), col("body")).otherwise(
        raise_error(error_message)
    )
    documents_df = read_documents(spark, path).withColumn("body", validated_body)
    return latest_members(documents_df, "source_file", key_col, value_col)


def latest_members(
    documents_df: DataFrame, order_col: str, key_col: str, value_col: str
) -> DataFrame:
    """Explode the JSON objects in ``body`` and keep the latest entry per key by ``order_col``."""
    entries_df = documents_df.select(
        order_col, explode_string_map("body").alias("position", key_col, value_col)
    )
    return (
        entries_df.groupBy(key_col)
        .agg(F.max(struct(order_col, "position", value_col)).alias("last"))
        .select(key_col, f"last.{value_col}", f"last.{order_col}")
    )
