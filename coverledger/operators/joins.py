"""Skew-tolerant lookup joins, and as-of and range joins that avoid a per-key cross product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, last, struct, xxhash64


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Lookup tables grow with the data, so there is no broadcast hint: Spark broadcasts one only if it
    is under the session's threshold. Above that, adaptive query execution splits a hot key across
    tasks, but only if both sides come directly from a shuffle and no downstream step relies on the
    join's partitioning. Adding a hash of the keys to the join keys guarantees both, because no
    upstream or downstream step is partitioned that way.

    The columns of ``df`` come first, in their original order.
    """
    key_hash = xxhash64(*keys)
    schema = df.schema.toNullable()
    key_casts = {key: col(key).cast(schema[key].dataType) for key in keys}
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumns(key_casts).withColumn("_key_hash", key_hash),
        ["_key_hash", *keys],
        how,
    )
    lookup_columns = [
        name for name in joined.columns if name not in ("_key_hash", *df.columns)
    ]
    return joined.select(*df.columns, *lookup_columns)


def fill_from_lookup(
    df: DataFrame, column: str, key: Column, lookup: DataFrame, lookup_key: str
) -> DataFrame:
    """Fill nulls in ``column`` with the lookup value for ``key``, keeping non-null values.

    ``lookup`` must have ``column`` and a unique ``lookup_key``. Only rows with a null are joined,
    so the others are never shuffled.
    """
    missing = df.filter(col(column).isNull()).withColumn("_key", key).drop(column)
    filled = join_lookup(
        missing, lookup.select(col(lookup_key).alias("_key"), column), ["_key"]
    )
    return df.filter(col(column).isNotNull()).unionByName(filled.drop("_key"))


def join_as_of(
    points: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    date_col: str,
    timeline_date_col: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each point to the latest timeline row for its key on or before ``date_col``.

    With ``forward``, use the earliest row on or after it. The added columns are null if there is no
    match. Both sides are unioned and sorted per key, so each must have at most one row per key and
    date: aggregate the points first. Keys must not be null.
    """
    point_columns = [name for name in points.columns if name not in (*keys, date_col)]
    entry_columns = [name for name in timeline.columns if name not in keys]
    entries = timeline.select(
        *keys,
        col(timeline_date_col).alias(date_col),
        struct(*entry_columns).alias("_entry"),
    )
    is_point = col("_entry").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(date_col) if forward else asc(date_col), is_point)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        points.unionByName(entries, allowMissingColumns=True)
        .withColumn("_match", last("_entry", ignorenulls=True).over(window))
        .filter(is_point)
        .select(*keys, date_col, *point_columns, "_match.*")
    )


def join_within(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner join each point to the interval for its key that contains ``date_col``, inclusive.

    A key's intervals must not overlap. ``points`` has the same requirements as in :func:`join_as_of`.
    """
    return join_as_of(points, intervals, keys, date_col, start).filter(
        col(date_col) <= col(end)
    )
