"""Rolling totals over calendar days and period-over-period spike detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date, when

from coverledger.functions.dates import days_inclusive
from coverledger.functions.numbers import zero_if_null, relative_change


@dataclass(frozen=True)
class SpikeRule:
    """Flags a total over ``days`` that exceeds the previous period's by more than ``threshold``.

    A threshold of 2 means 200%, so exactly tripling is not a spike. The previous total must be
    positive. A new series appears to grow because its previous period is incomplete;
    ``require_full_history`` suppresses spikes until the series spans both periods.
    """

    days: int = 90
    threshold: float = 2.0
    require_full_history: bool = False

    def is_spike(self) -> Column:
        """Return an exact, never-null predicate on the columns of :func:`with_rolling_totals`."""
        factor = lit(1 + Decimal(str(self.threshold)))
        previous_total = col("previous_total")
        condition = (previous_total > 0) & (
            col("current_total") > previous_total * factor
        )
        if self.require_full_history:
            condition &= col("history_days") >= 2 * self.days
        return coalesce(condition, lit(False))


def compute_daily_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Sum ``amount_col`` per key and date as ``daily_total``, dropping null keys and dates."""
    totals_df = df.groupBy(*keys, date_col).agg(F.sum(amount_col).alias("daily_total"))
    return totals_df.dropna(subset=[*keys, date_col])


def with_rolling_totals(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Add rolling period totals to the output of :func:`compute_daily_totals`.

    ``current_total`` covers the ``days`` calendar days ending on the row's date, and
    ``previous_total`` covers the preceding period of the same length. Each is null if its period
    has no non-null amounts. ``history_days`` is the age of the series in days.

    Spark recomputes a sliding window frame for every row, so each total is derived as the
    difference of two cumulative sums instead. This is exact for decimals and integers.
    """
    date_window = Window.partitionBy(*keys).orderBy(unix_date(date_col))
    total_type = daily_df.schema["daily_total"].dataType

    def cumulative(agg_expr: Column, lag: int) -> Column:
        return agg_expr.over(
            date_window.rangeBetween(Window.unboundedPreceding, -lag * days)
        )

    def period_total(lag: int) -> Column:
        total = col(f"_sum{lag}") - zero_if_null(f"_sum{lag + 1}")
        return when(
            col(f"_count{lag}") > col(f"_count{lag + 1}"), total.cast(total_type)
        )

    sums = {f"_sum{lag}": cumulative(F.sum("daily_total"), lag) for lag in range(3)}
    counts = {f"_count{lag}": cumulative(count("daily_total"), lag) for lag in range(3)}
    history_days = days_inclusive(cumulative(F.min(date_col), 0), date_col)
    return (
        daily_df.withColumns({**sums, **counts, "history_days": history_days})
        .withColumns(
            {"current_total": period_total(0), "previous_total": period_total(1)}
        )
        .drop(*sums, *counts)
    )


def detect_spikes(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, rule: SpikeRule
) -> DataFrame:
    """Return the spike rows of :func:`with_rolling_totals`, without merging consecutive days."""
    return with_rolling_totals(daily_df, keys, date_col, rule.days).filter(
        rule.is_spike()
    )


def detect_spike_episodes(
    daily_df: DataFrame, keys: Sequence[str], date_col: str, rule: SpikeRule
) -> DataFrame:
    """Merge consecutive spikes into episodes. A non-spike day ends one; a missing day does not.

    Returns the keys, ``episode_start``, ``episode_end``, ``spike_days``, ``peak_change`` and
    ``episode_total``.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_rolling_totals(daily_df, keys, date_col, rule.days)
        .withColumn("_spike", rule.is_spike())
        .withColumn("_calm_days", count_if(~col("_spike")).over(cumulative_window))
        .filter("_spike")
        .groupBy(*keys, "_calm_days")
        .agg(
            F.min(date_col).alias("episode_start"),
            F.max(date_col).alias("episode_end"),
            count("*").alias("spike_days"),
            F.max(relative_change("previous_total", "current_total")).alias(
                "peak_change"
            ),
            zero_if_null(F.sum("daily_total")).alias("episode_total"),
        )
        .drop("_calm_days")
    )
