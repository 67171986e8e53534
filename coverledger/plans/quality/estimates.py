"""Low-cost approximate metrics for detecting duplicates, key changes and cost drift."""

from pyspark.sql import DataFrame, SparkSession

from coverledger.functions.dates import month_start, parse_date
from coverledger.operators.sketches import estimate_distinct_counts, estimate_quantiles
from coverledger.sources.tables import CLAIM_FEEDS, read_unioned_tables, read_table


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct claims and companies per feed, by month and overall (null month)."""
    claims_df = read_unioned_tables(spark, data_dir, CLAIM_FEEDS, "feed")
    return estimate_distinct_counts(
        claims_df.withColumn("received_month", month_start("received_at")),
        ["feed"],
        "received_month",
        {"distinct_claims": "claim_id", "distinct_companies": "company_ein"},
    )


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of claim amounts per type and service month."""
    claims_df = (
        read_table(spark, data_dir, "claims_raw")
        .withColumn("service_month", month_start(parse_date("service_date")))
        .dropna(subset="service_month")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates_df = estimate_quantiles(
        claims_df, ["claim_type", "service_month"], "amount", quantiles
    )
    return estimates_df.withColumnRenamed("value_count", "claim_count")
