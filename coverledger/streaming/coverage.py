"""Streaming detection of coverage gaps between plans."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coverledger.operators.intervals import Intervals
from coverledger.plans.domain import COVERAGE_KEYS, TOLERATED_GAP_DAYS, parse_plan_dates
from coverledger.sources.store import Draft, Store
from coverledger.streaming.keyed_table import KeyedTable
from coverledger.streaming.runner import NUM_DELIVERIES, StreamJob

COVERAGE_SPANS = KeyedTable("cover_spans", COVERAGE_KEYS)
COVERAGE_GAPS = KeyedTable("cover_gaps", COVERAGE_KEYS)


class CoverageGaps(StreamJob):
    """Maintains ``cover_gaps``. The only plan history needed is the merged coverage spans."""

    source = "plans_raw"

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        new_spans = parse_plan_dates(batch_df).select(
            *COVERAGE_KEYS,
            col("start_date").alias("span_start"),
            col("end_date").alias("span_end"),
        )
        combined_spans = COVERAGE_SPANS.with_stored(draft, new_spans)
        intervals = Intervals(combined_spans, COVERAGE_KEYS, "span_start", "span_end")
        merged_spans = COVERAGE_SPANS.write(
            draft, intervals.spans().drop("interval_count")
        )

        gaps = replace(intervals, rows=merged_spans).gaps(TOLERATED_GAP_DAYS)
        COVERAGE_GAPS.write(
            draft, gaps.drop("previous_label", "next_label"), cleared=merged_spans
        )

    def result(self) -> DataFrame:
        return COVERAGE_GAPS.read(self.store.snapshot())


def stream_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Maintain coverage gaps, shrinking, splitting or closing them as plans arrive."""
    return CoverageGaps(Store(spark, output_dir)).replay(data_dir, deliveries)
