"""Detect join fan-out, partition skew and hot keys before running a job."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, median, when

from coverledger.functions.numbers import zero_if_null, safe_divide
from coverledger.operators.sketches import find_heavy_hitters
from coverledger.plans.domain import parse_claim_dates
from coverledger.sources.tables import (
    CLAIM_FEEDS,
    RAW_TABLES,
    read_unioned_tables,
    read_table,
    union_tables,
)

# Join and partition key columns for each table.
KEY_COLUMNS = {
    "claims_raw": ["company_ein", "service_date"],
    "claims_new_feed": ["company_ein", "service_date"],
    "employees_raw": ["company_ein", "full_name"],
}


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fan-out of joining each company's claims to its plans and employees.

    Sizes are derived from row counts, without executing the join. ``claim_plan_pairs`` is null if
    it overflows a bigint.
    """
    count_tables = {
        "claim_rows": "claims_raw",
        "plan_rows": "plans_raw",
        "employee_rows": "employees_raw",
    }
    type_counts_df = (
        read_unioned_tables(spark, data_dir, RAW_TABLES)
        .dropna(subset="company_ein")
        .groupBy("company_ein", coalesce("claim_type", "plan_type").alias("type"))
        .agg(
            *[
                count_if(col("table_name") == count_tables[name]).alias(name)
                for name in count_tables
            ]
        )
    )
    pair_count = col("claim_rows").cast("decimal(19,0)") * col("plan_rows")
    return (
        type_counts_df.groupBy("company_ein")
        .agg(
            *[F.sum(name).alias(name) for name in count_tables],
            zero_if_null(F.sum(when(col("type").isNotNull(), pair_count))).alias(
                "pairs"
            ),
        )
        .filter(col("claim_rows") > 0)
        .select(
            "company_ein",
            *count_tables,
            col("pairs").try_cast("bigint").alias("claim_plan_pairs"),
            safe_divide("pairs", "claim_rows").alias("fanout"),
            (col("pairs").cast("double") * col("employee_rows")).alias(
                "three_way_rows"
            ),
        )
    )


def partition_skew(
    spark: SparkSession, data_dir: str, *, hot_share: float = 0.05
) -> DataFrame:
    """Return each claim feed's row distribution over daily partitions, and flag hot partitions."""
    feed_window = Window.partitionBy("feed")
    return (
        parse_claim_dates(read_unioned_tables(spark, data_dir, CLAIM_FEEDS, "feed"))
        .groupBy("feed", "service_date")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "row_share": safe_divide(
                    "row_count", F.sum("row_count").over(feed_window)
                ),
                "times_median": safe_divide(
                    "row_count", median("row_count").over(feed_window)
                ),
            }
        )
        .withColumn("is_hot", col("row_share") >= hot_share)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find the heavy hitters among each table's join and partition key values."""
    heavy_hitters_by_table = {
        name: find_heavy_hitters(read_table(spark, data_dir, name), columns, share)
        for name, columns in KEY_COLUMNS.items()
    }
    return union_tables(heavy_hitters_by_table, "table_name")
