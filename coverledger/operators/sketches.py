"""Approximate aggregations using mergeable sketches, with a fixed shuffle size per task and group."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch that tracks k values overcounts by less than 3.5 / k of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGE_FAN_IN = 256

# Maximum decimal precision that round-trips through a double without loss.
_DOUBLE_DIGITS = 15


def estimate_distinct_counts(
    df: DataFrame, keys: Sequence[str], detail_col: str, columns: Mapping[str, str]
) -> DataFrame:
    """Count rows and estimate distinct non-null values per ``keys`` and ``detail_col``.

    ``columns`` maps output names to input columns. Rows with a null ``detail_col`` hold the
    subtotals per ``keys``, computed by merging the sketches rather than rescanning the input.
    """
    # Hash values first, because the sketch supports only some types and ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_BITS).alias(name)
        for name, column in columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in columns
    ]
    return (
        df.groupBy(*keys, detail_col)
        .agg(count("*").alias("row_count"), *sketches)
        .groupingSets([[*keys, detail_col], list(keys)], *keys, detail_col)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the named quantiles of a decimal column per group, ignoring nulls.

    Each estimate is an actual value from its group, with a rank error of at most 0.01%.
    """
    decimal_type = df.schema[column].dataType
    values_df = df.dropna(subset=column).withColumn(
        "_double", col(column).cast("double")
    )
    estimates_df = (
        values_df.groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            percentile_approx("_double", list(quantiles.values()), 10_000).alias(
                "_estimates"
            ),
        )
        .select(
            *keys, "value_count", posexplode("_estimates").alias("_index", "_double")
        )
    )
    # The sketch stores doubles, which lose precision on very large values. Recover those few exact
    # decimals with a second scan; file statistics let it skip all other data.
    precision_limit = 10 ** (_DOUBLE_DIGITS - decimal_type.scale)
    join_key = struct(*keys, "_double")
    large_values_df = (
        values_df.filter(
            (col(column) >= precision_limit) | (col(column) <= -precision_limit)
        )
        .groupBy(join_key.alias("_match"))
        .agg(F.min(column).alias("_exact"))
    )
    decimal_value = coalesce("_exact", col("_double").try_cast(decimal_type))
    quantile_exprs = [
        F.max(when(col("_index") == index, decimal_value)).alias(name)
        for index, name in enumerate(quantiles)
    ]
    joined_df = estimates_df.join(large_values_df, join_key == col("_match"), "left")
    return joined_df.groupBy(*keys, "value_count").agg(*quantile_exprs)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find non-null string values that occur in at least ``min_share`` of all rows, in one scan.

    Returns ``column_name``, ``key_value`` and ``estimated_rows``, with no false negatives.
    Estimates never undercount, and overcount by less than ``min_share / 4`` of all rows.
    """
    max_tracked_items = math.ceil(4 * _FREQUENT_ITEMS_ERROR / min_share)
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    sketch = call_function(
        "approx_top_k_accumulate", col("value"), lit(max_tracked_items)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_tracked_items)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    return (
        unpivoted_df.groupBy("column_name", spark_partition_id() % _MERGE_FAN_IN)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "column_name", "rows", inline(top_k).alias("key_value", "estimated_rows")
        )
        .filter(col("estimated_rows") / col("rows") >= min_share)
        .dropna(subset="key_value")
        .drop("rows")
    )
