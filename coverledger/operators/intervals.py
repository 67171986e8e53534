"""Operations on inclusive date intervals: merged spans, gaps, segments and handovers.

No method self-joins a key's intervals. They are first aggregated to one row per key and day, so
window size is bounded by the number of distinct dates, however many intervals the key has.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from coverledger.functions.dates import days_between, days_inclusive
from coverledger.functions.numbers import zero_if_null


@dataclass(frozen=True)
class Intervals:
    """Date intervals from ``start`` through ``end`` inclusive, grouped by ``keys``.

    ``label`` identifies the coverage provider. A null label is a distinct value and sorts first.
    Rows with a null key or bound, or that end before they start, are ignored.
    """

    rows: DataFrame
    keys: Sequence[str]
    start: str = "start_date"
    end: str = "end_date"
    label: str | None = None

    def valid(self) -> DataFrame:
        """Return the rows that have non-null keys and cover at least one day."""
        with_keys = self.rows.dropna(subset=list(self.keys))
        return with_keys.filter(col(self.start) <= col(self.end))

    def spans(self) -> DataFrame:
        """Merge overlapping, nested and adjacent intervals, separately for each label.

        Returns the keys, the label, ``span_start``, ``span_end`` and ``interval_count``.
        """
        return (
            self._starts_in_spans(self._labelled_keys)
            .groupBy(*self._labelled_keys, "span_start")
            .agg(
                F.max(self.end).alias("span_end"),
                F.sum("_count").alias("interval_count"),
            )
        )

    def total_spans(self) -> DataFrame:
        """Merge intervals across all labels.

        Returns the keys, ``span_start``, ``span_end`` and ``label_count``, the number of distinct
        non-null labels in the span.
        """
        start_keys = [*self.keys, self.start]
        labels = (
            self.valid().select(*start_keys, self._label.alias("_label")).distinct()
        )
        return (
            labels.join(self._starts_in_spans(self.keys), start_keys)
            .groupBy(*self.keys, "span_start")
            .agg(
                F.max(self.end).alias("span_end"),
                count_distinct("_label").alias("label_count"),
            )
        )

    def gaps(self, longer_than: int = 0) -> DataFrame:
        """Find coverage gaps of more than ``longer_than`` days between intervals.

        Returns the keys, ``gap_start``, ``gap_end``, ``gap_length_days``, ``previous_label`` (the
        maximum among intervals that end the day before) and ``next_label`` (the minimum among
        those that start the day after).
        """
        label = self._label.alias("label")
        starts = (
            self.valid()
            .groupBy(*self.keys, self.start)
            .agg(
                F.max(struct(col(self.end).alias("end"), label)).alias("_longest"),
                F.min(struct(label)).alias("_first"),
            )
        )
        # Use the running maximum end date, not the previous row's, because intervals can be nested.
        max_prior_end = F.max("_longest").over(_preceding_window(self.keys, self.start))
        gap_start = date_add("_reach.end", 1)
        gap_end = date_sub(self.start, 1)
        return (
            starts.withColumn("_reach", max_prior_end)
            .select(
                *self.keys,
                gap_start.alias("gap_start"),
                gap_end.alias("gap_end"),
                days_inclusive(gap_start, gap_end).alias("gap_length_days"),
                col("_reach.label").alias("previous_label"),
                col("_first.label").alias("next_label"),
            )
            .filter(col("gap_length_days") > longer_than)
        )

    def segments(self) -> DataFrame:
        """Split each key's timeline at every interval boundary.

        Returns the keys, ``seg_start``, ``seg_end`` and ``interval_count``, the number of
        active intervals, which is 0 in a gap.
        """
        active_count = F.sum("_change").over(_cumulative_window(self.keys, "seg_start"))
        return (
            self._boundaries()
            .select(
                *self.keys, "seg_start", "seg_end", active_count.alias("interval_count")
            )
            .filter(col("seg_end").isNotNull())
        )

    def labelled_segments(self) -> DataFrame:
        """Return one row per segment and active label, with that label's ``interval_count``.

        Equivalent to a range join of segments to the intervals that contain them, but with cost
        proportional to the output: segments are numbered, and a label's count applies to every
        segment from one of that label's boundaries up to the next.
        """
        keys = self.keys
        group_cols = self._labelled_keys
        boundaries = self._boundaries()
        changes = self._changes(group_cols).join(
            boundaries.select(*keys, "seg_start", "_seg_no"), [*keys, "seg_start"]
        )
        segment_ranges = changes.select(
            *group_cols,
            F.sum("_change")
            .over(_cumulative_window(group_cols, "_seg_no"))
            .alias("interval_count"),
            col("_seg_no").alias("_first"),
            (lead("_seg_no").over(_ordered_window(group_cols, "_seg_no")) - 1).alias(
                "_last"
            ),
        )
        return (
            segment_ranges.filter(col("interval_count") > 0)
            .withColumn("_seg_no", explode(sequence("_first", "_last")))
            .join(boundaries, [*keys, "_seg_no"])
            .select(
                *keys,
                "seg_start",
                "seg_end",
                *group_cols[len(keys) :],
                "interval_count",
            )
        )

    def overlaps(self, at_least: int = 2) -> DataFrame:
        """Find the date ranges in which every day is covered by ``at_least`` distinct labels.

        Returns the keys, ``span_start``, ``span_end`` and ``peak_labels``.
        """
        label_spans = replace(
            self, rows=self.spans(), start="span_start", end="span_end"
        )
        overlapping = label_spans.segments().filter(col("interval_count") >= at_least)
        return (
            _with_span_start(overlapping, self.keys, "seg_start", "seg_end")
            .groupBy(*self.keys, "span_start")
            .agg(
                F.max("seg_end").alias("span_end"),
                F.max("interval_count").alias("peak_labels"),
            )
        )

    def handovers(self) -> DataFrame:
        """Pair each span with the next span for the same key, ordered by start, end and label.

        Returns the keys, ``span_no`` (1-based), ``label``, ``span_end``, ``next_label``,
        ``next_start`` and ``days_between``, which is 0 if they are adjacent and negative if they
        overlap.
        """
        keys = self.keys
        start_keys = [*self.keys, "span_start"]
        span = struct("span_start", "span_end", self._label.alias("label"))
        spans = self.spans().select(*start_keys, span.alias("_span"))
        # A key has spans for every label. To keep window partitions small, sort spans within each
        # start date, and sort only one summary row per date across the whole key.
        daily_summary = (
            spans.groupBy(*start_keys)
            .agg(count("*").alias("_count"), F.min("_span").alias("_first"))
            .select(
                *start_keys,
                zero_if_null(
                    F.sum("_count").over(_preceding_window(keys, "span_start"))
                ).alias("_before"),
                lead("_first")
                .over(_ordered_window(keys, "span_start"))
                .alias("_later"),
            )
        )
        same_day_window = _ordered_window(start_keys, "_span")
        paired = spans.join(daily_summary, start_keys).withColumns(
            {
                "span_no": col("_before") + row_number().over(same_day_window),
                "_next": coalesce(lead("_span").over(same_day_window), "_later"),
            }
        )
        return paired.filter(col("_next").isNotNull()).select(
            *keys,
            "span_no",
            "_span.label",
            "_span.span_end",
            col("_next.label").alias("next_label"),
            col("_next.span_start").alias("next_start"),
            (days_between("_span.span_end", "_next.span_start") - 1).alias(
                "days_between"
            ),
        )

    @property
    def _label(self) -> Column:
        return col(self.label) if self.label else lit(None).cast("string")

    @property
    def _labelled_keys(self) -> list[str]:
        return [*self.keys, self.label] if self.label else list(self.keys)

    def _starts_in_spans(self, group_cols: Sequence[str]) -> DataFrame:
        starts = (
            self.valid()
            .groupBy(*group_cols, self.start)
            .agg(F.max(self.end).alias(self.end), count("*").alias("_count"))
        )
        return _with_span_start(starts, group_cols, self.start, self.end)

    def _changes(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the net change in the number of active intervals on each boundary date."""
        start_event = struct(
            col(self.start).alias("seg_start"), lit(1).alias("_change")
        )
        end_event = struct(
            date_add(self.end, 1).alias("seg_start"), lit(-1).alias("_change")
        )
        return (
            self.valid()
            .select(*group_cols, inline(array(start_event, end_event)))
            .groupBy(*group_cols, "seg_start")
            .agg(F.sum("_change").alias("_change"))
        )

    def _boundaries(self) -> DataFrame:
        """Return each key's numbered boundary dates. The last one has a null ``seg_end``."""
        window = _ordered_window(self.keys, "seg_start")
        return self._changes(self.keys).withColumns(
            {
                "_seg_no": row_number().over(window),
                "seg_end": date_sub(lead("seg_start").over(window), 1),
            }
        )


def _with_span_start(
    df: DataFrame, group_cols: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add the start date of each row's contiguous span. Rows must be unique by group and start."""
    is_contiguous = (
        datediff(start, F.max(end).over(_preceding_window(group_cols, start))) <= 1
    )
    return (
        df.withColumn("_opens", when(is_contiguous, None).otherwise(col(start)))
        .withColumn(
            "span_start", F.max("_opens").over(_cumulative_window(group_cols, start))
        )
        .drop("_opens")
    )


def _ordered_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(order_by)


def _preceding_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return _ordered_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return _ordered_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
