"""Row-level and table-level data quality checks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from coverledger.functions.numbers import zero_if_null
from coverledger.operators.sieve import split_candidate_duplicates


class GrainError(ValueError):
    """Raised when a table does not have exactly one row per key."""


@dataclass(frozen=True)
class Check:
    """A row-level rule that reports ``field`` as invalid with ``reason`` when ``failed`` is true."""

    field: str
    reason: str
    failed: Column


def error_count(checks: Sequence[Check]) -> Column:
    """Return the number of failed checks for each row."""
    failure_flags = (when(check.failed, 1).otherwise(0) for check in checks)
    return sum(failure_flags, lit(0).cast("bigint"))


def find_failed_checks(
    rows: DataFrame, checks: Sequence[Check], keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``field`` and ``error_reason`` per row and failed check, in one scan."""
    errors = [
        when(
            check.failed,
            struct(
                lit(check.field).alias("field"), lit(check.reason).alias("error_reason")
            ),
        )
        for check in checks
    ]
    return rows.select(*keep_cols, inline(array(*errors))).filter(
        col("field").isNotNull()
    )


def require_unique_key(rows: DataFrame, key: str) -> None:
    """Raise :class:`GrainError` if ``key`` contains nulls or duplicates."""
    keys_df = rows.select(key)
    _, candidates_df = split_candidate_duplicates(
        keys_df.filter(col(key).isNotNull()), [key]
    )
    counts_df = (
        candidates_df.union(keys_df.filter(col(key).isNull())).groupBy(key).count()
    )
    violation = counts_df.filter((col("count") > 1) | col(key).isNull()).first()
    if violation:
        raise GrainError(f"{violation['count']} rows have {key} = {violation[key]}")


def run_table_tests(
    rows: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    unique: Sequence[str] = (),
) -> DataFrame:
    """Count nulls in ``required``, duplicates in ``unique`` and duplicate rows across ``columns``.

    Returns one row per test, from a single scan: ``test_name``, ``column_name``, ``row_count``,
    ``failures`` and ``passed``.
    """

    def count_where(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("_copies"))))

    row_count = zero_if_null(F.sum("_copies"))
    tests = [("not_null", name, count_where(col(name).isNull())) for name in required]
    for name in unique:
        tests.append(
            ("unique", name, count_where(col(name).isNotNull()) - count_distinct(name))
        )
    tests.append(("no_duplicates", "*", row_count - count("*")))
    results = [
        struct(
            lit(test_name).alias("test_name"),
            lit(column_name).alias("column_name"),
            row_count.alias("row_count"),
            failures.alias("failures"),
        )
        for test_name, column_name, failures in tests
    ]
    return (
        rows.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .agg(array(*results).alias("_results"))
        .select(inline("_results"))
        .withColumn("passed", col("failures") == 0)
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with its name, ordinal, data type, row count and non-null count."""
    renamed_df = rows.toDF(
        *[f"c{ordinal}" for ordinal in range(1, len(rows.columns) + 1)]
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(ordinal).cast("bigint").alias("column_no"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count(f"c{ordinal}").alias("non_null_count"),
        )
        for ordinal, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return renamed_df.agg(array(*column_stats).alias("_columns")).select(
        inline("_columns")
    )
