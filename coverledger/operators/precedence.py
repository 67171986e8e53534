"""Resolve which of several overlapping intervals takes precedence on each day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    datediff,
    explode,
    length,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from coverledger.operators.intervals import Intervals


def resolve_overlaps(intervals: Intervals) -> DataFrame:
    """Flatten labelled intervals into non-overlapping segments with the same columns.

    Each covered day is assigned to the interval with the latest start, with ties broken by the
    lowest label. When that interval ends, the one it interrupted resumes.

    Each interval is decomposed into a few dyadic ranges (aligned ranges of 1, 2, 4, ... days), and
    a day falls in one range of each length. The top-priority interval is found per range, and each
    segment takes the top priority among the ranges that contain its first day. Both steps are keyed
    by range, so a key with many intervals is distributed across many tasks, and its intervals are
    never cross-joined with its segments.
    """
    keys = intervals.keys
    start = intervals.start
    end = intervals.end
    label = intervals.label
    range_keys = [*keys, "level", "range_no"]

    start_day = unix_date(start)
    end_day_exclusive = unix_date(end) + 1
    start_index = -_range_index(-start_day)
    end_index = _range_index(end_day_exclusive)
    # Keep only the unpaired range at each end; those in between merge into next-level ranges.
    unpaired_ranges = array(
        when(start_index % 2 != 0, start_index), when(end_index % 2 != 0, end_index - 1)
    )
    best_per_range = (
        intervals.valid()
        .withColumn("level", _explode_levels(end_day_exclusive - start_day))
        .filter(start_index < end_index)
        .withColumn("range_no", explode(unpaired_ranges))
        .dropna(subset="range_no")
        .groupBy(*range_keys)
        .agg(F.min(struct(-start_day, label)).alias("winner"))
    )

    key_window = Window.partitionBy(*keys)
    timeline_days = (
        datediff(F.max("seg_end").over(key_window), F.min("seg_start").over(key_window))
        + 1
    )
    return (
        intervals.segments()
        .withColumn("extent", timeline_days)
        .filter(col("interval_count") > 0)
        .withColumn("level", _explode_levels(col("extent")))
        .withColumn("range_no", _range_index(unix_date("seg_start")))
        .join(best_per_range, range_keys)
        .groupBy(*keys, col("seg_start").alias(start), col("seg_end").alias(end))
        .agg(F.min("winner")[label].alias(label))
    )


def _explode_levels(num_days: Column) -> Column:
    """Explode into one row per level whose range length, ``2 ** level``, is at most ``num_days``."""
    return explode(sequence(lit(0), length(F.bin(num_days)) - 1))


def _range_index(epoch_day: Column) -> Column:
    return call_function("shiftright", epoch_day, col("level"))
