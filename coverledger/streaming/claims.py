"""Streaming jobs for claims: deduplication, daily totals, and cost spike alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, date_add, date_sub

from coverledger.concurrency import bounded_tasks
from coverledger.functions.numbers import total_cost
from coverledger.operators.rolling import compute_daily_totals, detect_spikes
from coverledger.plans.costs.spikes import COST_SPIKE, WINDOW_DAYS, spike_measures
from coverledger.plans.domain import parse_claim_dates
from coverledger.schemas import CLAIM_SCHEMA
from coverledger.sources.store import Draft, Store
from coverledger.streaming.keyed_table import KeyedTable, AppendOnlyLog, AffectedKeys
from coverledger.streaming.runner import NUM_DELIVERIES, TASK_BYTES, StreamJob

DAILY_TOTALS = KeyedTable("daily_claim_totals", ["company_ein", "service_date"])
DAILY_COSTS = AppendOnlyLog("daily_costs", by="company_ein")
SPIKE_ALERTS = KeyedTable("spike_alerts", ["company_ein", "window_end"])


class DistinctClaims(StreamJob):
    """Appends each distinct claim record to ``distinct_claims`` the first time it arrives."""

    source = "claims_new_feed"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # A streaming dropDuplicates would shuffle all duplicates of a record to one task, whereas
        # an aggregation combines them map-side. In a stream, current_timestamp is the micro-batch
        # timestamp, so a record is new if its earliest and latest batch times are equal.
        return (
            stream_df.withColumn("batch_time", current_timestamp())
            .groupBy(*CLAIM_SCHEMA.names)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        draft.append("distinct_claims", batch_df.filter("is_new").drop("is_new"))

    def result(self) -> DataFrame:
        return self.store.read("distinct_claims")


class DailyClaimTotals(StreamJob):
    """Maintains ``daily_claim_totals`` with a stateful aggregation, writing only changed days."""

    source = "claims_raw"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_claim_dates(stream_df)
            .dropna(subset=DAILY_TOTALS.keys)
            .groupBy(*DAILY_TOTALS.keys)
            .agg(
                count("*").alias("claim_count"),
                F.sum("amount").alias("daily_cost"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        DAILY_TOTALS.write(draft, batch_df)

    def result(self) -> DataFrame:
        return DAILY_TOTALS.read(self.store.snapshot())


class CostSpikeAlerts(StreamJob):
    """Maintains ``spike_alerts`` by re-evaluating the rolling windows affected by each batch.

    The only claim history needed is ``daily_costs``, to which each batch appends its partial sums.
    """

    source = "claims_raw"

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        batch_totals = compute_daily_totals(
            parse_claim_dates(batch_df), ["company_ein"], "service_date", "amount"
        )
        batch_totals = DAILY_COSTS.append(draft, batch_totals, _combine_partial_sums)
        with bounded_tasks(DAILY_COSTS.read(draft), task_bytes=TASK_BYTES):
            self._retest(draft, batch_totals)

    def _retest(self, draft: Draft, batch_totals: DataFrame) -> None:
        affected_companies = AffectedKeys(batch_totals, "company_ein")
        # A day's cost affects the rolling windows of this many subsequent days.
        lookback_days = 2 * WINDOW_DAYS - 1
        affected_ranges = batch_totals.groupBy("company_ein").agg(
            F.min("service_date").alias("first"),
            date_add(F.max("service_date"), lookback_days).alias("last"),
        )
        range_start = col("first")
        range_end = col("last")
        costs_in_range = (
            DAILY_COSTS.read(draft, affected_companies)
            .join(affected_ranges, "company_ein")
            .filter(
                col("service_date").between(
                    date_sub(range_start, lookback_days), range_end
                )
            )
        )
        alerts = (
            detect_spikes(
                _combine_partial_sums(costs_in_range),
                ["company_ein"],
                "service_date",
                COST_SPIKE,
            )
            .filter(col("service_date") >= range_start)
            .select("company_ein", *spike_measures())
        )
        stale_alerts = None
        if SPIKE_ALERTS.name in draft:
            prior_alerts = SPIKE_ALERTS.ever_held(draft, affected_companies).join(
                affected_ranges, "company_ein"
            )
            stale_alerts = prior_alerts.filter(
                col("window_end").between(range_start, range_end)
            )
        SPIKE_ALERTS.write(draft, alerts, cleared=stale_alerts)

    def result(self) -> DataFrame:
        return SPIKE_ALERTS.read(self.store.snapshot())


def stream_dedupe_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Ingest and deduplicate the new claim feed, regardless of how late duplicates arrive."""
    return DistinctClaims(Store(spark, output_dir)).replay(data_dir, deliveries)


def stream_daily_claim_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Update each company's claim count and cost per service date as claims arrive."""
    return DailyClaimTotals(Store(spark, output_dir)).replay(data_dir, deliveries)


def stream_cost_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain cost spike alerts, updating or retracting them as late claims arrive."""
    return CostSpikeAlerts(Store(spark, output_dir)).replay(data_dir, deliveries)


def _combine_partial_sums(partial_sums: DataFrame) -> DataFrame:
    group_cols = partial_sums.drop("daily_total").columns
    return partial_sums.groupBy(*group_cols).agg(
        total_cost("daily_total").alias("daily_total")
    )
