"""Coverage timelines per company and plan type.

Plan start and end dates are inclusive. Plans are excluded if they lack a company, a plan type or
two valid dates, or if they end before they start.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverledger.functions.dates import days_inclusive
from coverledger.operators.intervals import Intervals
from coverledger.plans.domain import (
    COVERAGE_KEYS,
    TOLERATED_GAP_DAYS,
    plan_coverage_intervals,
)
from coverledger.sources.reports import Report
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

GAP_REPORT = Report("sql_gaps", omitted=["plan_type"])


def build_gap_report(
    coverage: Intervals, longer_than: int = TOLERATED_GAP_DAYS
) -> DataFrame:
    """Return the gaps in ``coverage`` using the gap report schema."""
    return coverage.gaps(longer_than).withColumnsRenamed(
        {"previous_label": "previous_carrier", "next_label": "next_carrier"}
    )


def coverage_gap_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    longer_than: int = TOLERATED_GAP_DAYS,
) -> DataFrame:
    """Report coverage gaps of more than ``longer_than`` days per company and plan type.

    Includes the previous and next carrier, as gaps usually come from a late renewal or switch.
    Periods before a company's first plan or after its last are ignored. Publishes ``sql_gaps``.
    """
    store = Store(spark, output_dir)
    coverage = plan_coverage_intervals(
        read_table(spark, data_dir, "plans_raw", quarantine_in=store)
    )
    return GAP_REPORT.publish(store, build_gap_report(coverage, longer_than))


def stitch_carrier_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each carrier's overlapping or adjacent plans into continuous spans."""
    return (
        _read_coverage(spark, data_dir)
        .spans()
        .withColumnRenamed("interval_count", "plan_count")
    )


def stitch_total_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous coverage periods with the number of non-null carriers in each."""
    spans = _read_coverage(spark, data_dir).total_spans()
    return spans.select(
        *COVERAGE_KEYS,
        "span_start",
        "span_end",
        days_inclusive("span_start", "span_end").alias("covered_days"),
        col("label_count").alias("carrier_count"),
    )


def coverage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each timeline at plan start and end dates, and count the active plans per segment."""
    segments = _read_coverage(spark, data_dir).segments()
    return segments.withColumnRenamed("interval_count", "active_plans")


def segment_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each covered timeline segment with the carriers of its active plans."""
    segments = _read_coverage(spark, data_dir).labelled_segments()
    return segments.withColumnRenamed("interval_count", "plan_count")


def carrier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transitions between consecutive carrier spans: switches, lapses and overlaps."""
    return (
        _read_coverage(spark, data_dir)
        .handovers()
        .withColumn("is_switch", ~col("label").eqNullSafe(col("next_label")))
        .withColumnsRenamed({"label": "carrier_name", "next_label": "next_carrier"})
    )


def double_coverage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which two or more non-null carriers cover the same company and plan type."""
    coverage = _read_coverage(spark, data_dir)
    with_carrier = replace(coverage, rows=coverage.rows.dropna(subset="carrier_name"))
    return with_carrier.overlaps(at_least=2).select(
        *COVERAGE_KEYS,
        col("span_start").alias("overlap_start"),
        col("span_end").alias("overlap_end"),
        days_inclusive("span_start", "span_end").alias("overlap_days"),
        col("peak_labels").alias("peak_carriers"),
    )


def _read_coverage(spark: SparkSession, data_dir: str) -> Intervals:
    return plan_coverage_intervals(read_table(spark, data_dir, "plans_raw"))
