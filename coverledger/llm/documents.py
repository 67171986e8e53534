"""Shared helpers for the document schema used by all operators: ``doc_id`` and ``text``.

Both columns may contain nulls or duplicates. Null text is treated as empty, and a word is a run of
characters other than ASCII whitespace.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("bigint")


def document_key(*extra_columns: str) -> Column:
    """Build a compact, non-null join key from the id, the text and ``extra_columns``."""
    content_hash = xxhash64(
        sanitized_text(), *[struct(isnull(name), name) for name in extra_columns]
    )
    return struct("doc_id", content_hash.alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
