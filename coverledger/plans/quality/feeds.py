"""Compare the old claim feed with its replacement."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from coverledger.functions.dates import month_start, timestamp_literal
from coverledger.functions.identifiers import is_standard_ein
from coverledger.functions.numbers import total_cost
from coverledger.plans.domain import (
    CLAIM_VALUE_COLUMNS,
    NEW_FEED_START,
    parse_claim_dates,
    latest_claims,
)
from coverledger.sources.tables import CLAIM_FEEDS, read_unioned_tables, read_table


def feed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds by month on volume, duplicate ids, key format and service date skew."""
    group_keys = ["feed", "received_month"]
    claims_df = parse_claim_dates(
        read_unioned_tables(spark, data_dir, CLAIM_FEEDS, "feed")
    ).withColumn("received_month", month_start("received_at"))
    id_stats_df = claims_df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_if(isnull("claim_id")).alias("missing_ids"),
        (count("claim_id") - count_distinct("claim_id")).alias("repeated_ids"),
    )
    daily_stats_df = claims_df.groupBy(*group_keys, "service_date").agg(
        count("service_date").alias("dated_rows"),
        count_if(~is_standard_ein("company_ein")).alias("bad_eins"),
        F.sum("amount").alias("cost"),
    )
    top_date_sort_key = struct(-col("dated_rows"), "service_date")
    monthly_stats_df = daily_stats_df.groupBy(*group_keys).agg(
        F.sum("bad_eins").alias("bad_eins"),
        total_cost("cost").alias("total_cost"),
        min_by("service_date", top_date_sort_key).alias("top_service_date"),
        F.max("dated_rows").alias("top_date_rows"),
    )
    return id_stats_df.join(monthly_stats_df, group_keys)


def feed_claim_diff(
    spark: SparkSession, data_dir: str, *, new_feed_start: date = NEW_FEED_START
) -> DataFrame:
    """Return a claim-level diff of what the new feed added, dropped or changed.

    Compares the raw values of the latest version in each feed. A claim only counts as dropped
    if the old feed delivered it while both feeds ran in parallel.
    """
    old_df, new_df = (
        latest_claims(read_table(spark, data_dir, name)).select(
            "claim_id", struct(*CLAIM_VALUE_COLUMNS, "received_at").alias(side)
        )
        for name, side in zip(CLAIM_FEEDS, ("old", "new"))
    )
    old = col("old")
    new = col("new")
    null_value = lit(None)
    in_both_feeds = old.isNotNull() & new.isNotNull()
    in_parallel_run = old["received_at"] >= timestamp_literal(new_feed_start)
    differences = [
        _field_difference("added", old.isNull(), null_value, null_value),
        _field_difference(
            "dropped", new.isNull() & in_parallel_run, null_value, null_value
        ),
        *[
            _field_difference(
                name,
                in_both_feeds & ~old[name].eqNullSafe(new[name]),
                old[name],
                new[name],
            )
            for name in CLAIM_VALUE_COLUMNS
        ],
    ]
    return (
        old_df.join(new_df, "claim_id", "full")
        .select("claim_id", inline(array(*differences)))
        .dropna(subset="difference")
    )


def repeatable_claim_sample(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.01
) -> DataFrame:
    """Sample ``fraction`` of the new feed's claims, with all their rows, for review and test runs.

    Sampling depends only on a hash of the claim id, so every run selects the same claims, and a
    smaller sample is a subset of a larger one.
    """
    uniform_hash = xxhash64("claim_id") / 2.0**64 + 0.5
    claims_df = read_table(spark, data_dir, "claims_new_feed")
    return claims_df.filter(col("claim_id").isNotNull() & (uniform_hash <= fraction))


def _field_difference(
    name: str, condition: Column, old_value: Column, new_value: Column
) -> Column:
    diff_struct = struct(
        lit(name).alias("difference"),
        old_value.cast("string").alias("old_value"),
        new_value.cast("string").alias("new_value"),
    )
    return when(condition, diff_struct)
