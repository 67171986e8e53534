"""Monitors for source freshness, volume, and the effect of late data on incremental loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from coverledger.functions.dates import days_between, parse_timestamp, timestamp_literal
from coverledger.functions.numbers import zero_if_null, safe_divide
from coverledger.operators.marks import count_by_watermark
from coverledger.plans.domain import REPORTING_DATE, SOURCE_DATE_COLUMNS, read_sources
from coverledger.sources.tables import RAW_TABLES, read_unioned_tables, union_tables

# Number of days without new rows after which a company's feed is considered stale.
STALE_AFTER_DAYS = {"employees_raw": 90, "plans_raw": 365, "claims_raw": 30}

# Inclusive upper bounds, in days, of the cumulative arrival delay buckets.
DELAY_THRESHOLDS_DAYS = (0, 7, 30, 90, 365)


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the latest arrival time per source and company, and flag stale feeds."""
    thresholds = [
        when(col("table_name") == name, days) for name, days in STALE_AFTER_DAYS.items()
    ]
    return (
        read_unioned_tables(spark, data_dir, RAW_TABLES)
        .filter(col("received_at") <= timestamp_literal(as_of))
        .groupBy("table_name", "company_ein")
        .agg(F.max("received_at").alias("last_received_at"))
        .withColumn("age_days", days_between(to_date("last_received_at"), lit(as_of)))
        .withColumn("is_stale", col("age_days") > coalesce(*thresholds))
    )


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 28, factor: int = 10
) -> DataFrame:
    """Flag days on which a source's row count spikes or drops by a factor of ``factor`` or more.

    Every calendar day, including days with no rows, is compared with the mean of the preceding
    ``baseline_days`` days.
    """
    day_window = Window.partitionBy("table_name").orderBy("received_day")
    gap_end = coalesce(
        date_sub(lead("received_day").over(day_window), 1), "received_day"
    )
    counts_df = (
        read_unioned_tables(spark, data_dir, RAW_TABLES)
        .groupBy("table_name", to_date("received_at").alias("received_day"))
        .count()
        .withColumn("until", gap_end)
        .withColumn("day", explode(sequence("received_day", "until")))
    )
    daily_count = when(col("day") == col("received_day"), col("count")).otherwise(0)
    daily_df = counts_df.select(
        "table_name", col("day").alias("received_day"), daily_count.alias("row_count")
    )

    baseline_window = day_window.rowsBetween(-baseline_days, -1)
    has_baseline = count("*").over(baseline_window) == baseline_days
    # Compare totals rather than means to keep the comparison in integer arithmetic.
    baseline_total = col("usual")
    scaled_count = col("row_count") * baseline_days
    status = (
        when(baseline_total.isNull() | (baseline_total == 0), "no_baseline")
        .when(scaled_count >= baseline_total * factor, "jump")
        .when(scaled_count * factor <= baseline_total, "drop")
        .otherwise("normal")
    )
    return (
        daily_df.withColumn(
            "usual", when(has_baseline, F.sum("row_count").over(baseline_window))
        )
        .withColumns({"baseline": baseline_total / baseline_days, "status": status})
        .drop("usual")
    )


def rows_lost_to_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late and undated rows that daily runs skip when using a business-date watermark.

    A single far-future date advances the watermark and causes all subsequent rows to be skipped.
    """
    run_key = ["source_name", "run_day"]
    arrivals_df = _read_arrivals(spark, data_dir)
    prior_runs_window = (
        Window.partitionBy("source_name")
        .orderBy("run_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = (
        arrivals_df.groupBy(*run_key)
        .agg(F.max("dated").alias("latest"))
        .select(*run_key, F.max("latest").over(prior_runs_window).alias("mark_before"))
    )
    # Safe to broadcast: there is one watermark per source and day, regardless of data volume.
    return (
        arrivals_df.join(broadcast(watermarks_df), run_key)
        .groupBy(*run_key, "mark_before")
        .agg(*count_by_watermark(col("dated"), col("mark_before")))
        .withColumnsRenamed({"rows_new": "rows_taken", "rows_old": "rows_late"})
    )


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that arrive within a day, week, month, quarter and year of their business date.

    Use this to decide how long to wait before treating a period as complete.
    """
    on_time_count = when(col("delay") <= col("within_days"), col("count"))
    rows_within = zero_if_null(F.sum(on_time_count))
    return (
        _read_arrivals(spark, data_dir)
        .groupBy(
            "source_name", days_between(to_date("dated"), "run_day").alias("delay")
        )
        .count()
        .dropna()
        .withColumn(
            "within_days",
            explode(lit(list(DELAY_THRESHOLDS_DAYS)).cast("array<bigint>")),
        )
        .groupBy("source_name", "within_days")
        .agg(
            rows_within.alias("rows_within"),
            (F.sum("count") - rows_within).alias("rows_later"),
            safe_divide(rows_within, F.sum("count")).alias("share_within"),
        )
    )


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ``source_name``, arrival date (``run_day``) and event time (``dated``)."""
    arrivals_by_source = {
        name: df.select(
            to_date("received_at").alias("run_day"),
            parse_timestamp(SOURCE_DATE_COLUMNS[name]).alias("dated"),
        )
        for name, df in read_sources(spark, data_dir).items()
    }
    return union_tables(arrivals_by_source, "source_name")
