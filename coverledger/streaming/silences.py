"""Inactivity alerts for companies whose claims have stopped arriving."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    greatest,
    lead,
    lit,
    make_dt_interval,
    to_date,
    unix_date,
)

from coverledger.functions.dates import timestamp_literal
from coverledger.sources.store import Draft, Store
from coverledger.streaming.keyed_table import KeyedTable, AffectedKeys
from coverledger.streaming.runner import NUM_DELIVERIES, StreamJob

# Alert when a company sends no claims for more than this many days.
MAX_INACTIVITY_DAYS = 30

# One row per company activity interval, with the inactivity gap that follows it.
ACTIVITY = KeyedTable("feed_activity", ["company_ein"])
# Gaps that were within the limit when written, sorted by start time to find those that exceed it.
PAUSES_TABLE = "feed_pauses"


class FeedSilences(StreamJob):
    """Maintains ``feed_activity``, where ``is_alert`` flags gaps that exceed the inactivity limit.

    The current time is the latest ``received_at`` across all companies, not wall-clock time. Each
    batch re-merges the activity intervals, so an out-of-order file can shorten or retract an alert.
    """

    source = "claims_raw"

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        previous_ts = timestamp_literal(draft.state.get("now"))
        max_received_at = greatest(F.max("received_at"), previous_ts)
        draft.state["now"] = batch_df.agg(max_received_at.cast("string")).first()[0]
        current_ts = timestamp_literal(draft.state["now"])

        intervals = _activity_intervals(batch_df)
        if ACTIVITY.name in draft:
            timeout_seconds = MAX_INACTIVITY_DAYS * 24 * 3600
            is_newly_due = col("since").between(
                _to_epoch_seconds(previous_ts) - timeout_seconds,
                _to_epoch_seconds(current_ts) - timeout_seconds,
            )
            due_companies = (
                draft.read(PAUSES_TABLE).filter(is_newly_due).select("company_ein")
            )
            affected_companies = AffectedKeys(
                batch_df.select("company_ein").union(due_companies), "company_ein"
            )
            intervals = intervals.union(
                ACTIVITY.read(draft, affected_companies).select(*intervals.columns)
            )
        is_alert = _exceeds_inactivity_limit(col("silent_since"), current_ts)
        merged_df = _merge_activity_intervals(intervals).withColumn(
            "is_alert", is_alert
        )
        written_df = ACTIVITY.write(draft, merged_df)
        gap_start = _to_epoch_seconds(col("silent_since")).alias("since")
        pending_gaps = written_df.filter(~col("is_alert")).select(
            "company_ein", gap_start
        )
        draft.append(PAUSES_TABLE, pending_gaps, sort_by="since")

    def result(self) -> DataFrame:
        alerts = ACTIVITY.read(self.store.snapshot()).filter("is_alert")
        return alerts.select("company_ein", "silent_since", "resumed_at")


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Alert when a company's claims stop for more than 30 days, and record when they resume."""
    return FeedSilences(Store(spark, output_dir)).replay(data_dir, deliveries)


def _exceeds_inactivity_limit(since: Column, until: Column) -> Column:
    return until > since + make_dt_interval(days=lit(MAX_INACTIVITY_DAYS))


def _to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to integer seconds since ``date.min`` to allow predicate pushdown."""
    return (timestamp - timestamp_literal(date.min)).cast("bigint")


def _activity_intervals(claims: DataFrame) -> DataFrame:
    """Return the first and last arrival time per company and time bucket.

    Buckets are too short to contain a gap that exceeds the inactivity limit.
    """
    time_bucket = floor(unix_date(to_date("received_at")) / MAX_INACTIVITY_DAYS)
    return (
        claims.dropna(subset="company_ein")
        .groupBy("company_ein", time_bucket)
        .agg(
            F.min("received_at").alias("active_from"),
            F.max("received_at").alias("silent_since"),
        )
        .select("company_ein", "active_from", "silent_since")
    )


def _merge_activity_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals whose gaps are within the inactivity limit, and add the next start time."""
    window = Window.partitionBy("company_ein").orderBy("active_from", "silent_since")
    previous_end = F.max("silent_since").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "resumes", _exceeds_inactivity_limit(previous_end, col("active_from"))
        )
        .withColumn("stretch_no", count_if("resumes").over(window))
        .groupBy("company_ein", "stretch_no")
        .agg(
            F.min("active_from").alias("active_from"),
            F.max("silent_since").alias("silent_since"),
        )
        .withColumn("resumed_at", lead("active_from").over(window))
        .drop("stretch_no")
    )
