"""High watermarks for incremental loads: select only rows dated after everything already loaded.

Without a watermark, every row is new. With one, rows dated at or before it are old, and rows
without a valid date are never loaded. Both are counted, because they are skipped without an error.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest

from coverledger.functions.dates import format_timestamp, timestamp_literal
from coverledger.sources.tables import union_tables

# Each source's watermark as yyyy-MM-dd HH:mm:ss. It is absent or None before the first load.
Watermarks = Mapping[str, str | None]


@dataclass(frozen=True)
class Increment:
    """One source's rows, new-row filter, watermarks and row counts for an incremental run."""

    rows: DataFrame
    is_new: Column
    mark_before: str | None
    mark_after: str | None
    rows_new: int
    rows_old: int
    rows_undated: int

    @property
    def rows_read(self) -> int:
        return self.rows_new + self.rows_old + self.rows_undated


def is_after_watermark(event_time: Column, watermark: Column) -> Column:
    """Return true if ``event_time`` is after the watermark, or if there is no watermark."""
    return watermark.isNull() | (event_time > watermark)


def count_by_watermark(event_time: Column, watermark: Column) -> list[Column]:
    """Return ``rows_new``, ``rows_old`` and ``rows_undated`` aggregates, which sum to the row count."""
    return [
        count_if(is_after_watermark(event_time, watermark)).alias("rows_new"),
        count_if(event_time <= watermark).alias("rows_old"),
        count_if(watermark.isNotNull() & event_time.isNull()).alias("rows_undated"),
    ]


def find_increments(
    sources: Mapping[str, DataFrame],
    event_times: Mapping[str, Column],
    watermarks: Watermarks,
) -> dict[str, Increment]:
    """Compute the increment of every source in one job. Watermarks never decrease."""
    previous = {name: timestamp_literal(watermarks.get(name)) for name in sources}
    summaries = {
        name: df.select(event_times[name].alias("dated")).agg(
            format_timestamp(greatest(F.max("dated"), previous[name])).alias(
                "mark_after"
            ),
            *count_by_watermark(col("dated"), previous[name]),
        )
        for name, df in sources.items()
    }
    return {
        name: Increment(
            sources[name],
            is_after_watermark(event_times[name], previous[name]),
            watermarks.get(name),
            *summary,
        )
        for name, *summary in union_tables(summaries, "source_name").collect()
    }
