"""Deduplication, latest-version selection and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, xxhash64


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_cols`` per non-null ``key``; nulls sort lowest.

    The remaining columns break ties. Partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (key, *order_cols)]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("_latest"))
        .select(key, "_latest.*")
        .select(*df.columns)
    )


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``position_col`` and a ``copies`` count."""
    return (
        df.groupBy(*columns)
        .agg(F.min(position_col).alias(position_col), count("*").alias("copies"))
        .select(position_col, *columns, "copies")
    )


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` with no null-safe match in ``existing_df`` on ``columns``."""
    # Sorting by a hash first is much cheaper than sorting by whole rows.
    row_hash = xxhash64(*columns)
    row_struct = struct(*columns)
    hashed_df = existing_df.select(row_hash.alias("_digest"), row_struct.alias("_row"))
    return df.join(
        hashed_df,
        (row_hash == col("_digest")) & (row_struct == col("_row")),
        "left_anti",
    )


def upsert(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    key: str,
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Update or insert whole rows by ``key``, which must be unique and non-null on both sides.

    If ``version_cols`` is given, incoming rows older than the existing row are ignored.
    ``merge_action`` records the outcome for each key: kept, inserted, updated or unchanged.
    """
    value_cols = [name for name in incoming_df.columns if name != key]
    joined_df = existing_df.select(key, struct(*value_cols).alias("_old")).join(
        incoming_df.select(key, struct(*value_cols).alias("_new")), key, "full"
    )
    old_row, new_row = col("_old"), col("_new")
    keep_existing = new_row.isNull()
    if version_cols:
        old_version, new_version = (
            struct(*[row[name].alias(name) for name in version_cols])
            for row in (old_row, new_row)
        )
        keep_existing |= new_version < old_version
    merge_action = (
        when(keep_existing, "kept")
        .when(old_row.isNull(), "inserted")
        .when(old_row == new_row, "unchanged")
        .otherwise("updated")
    )
    return (
        joined_df.withColumn("_row", when(keep_existing, old_row).otherwise(new_row))
        .select(key, "_row.*", merge_action.alias("merge_action"))
        .select(*incoming_df.columns, "merge_action")
    )
