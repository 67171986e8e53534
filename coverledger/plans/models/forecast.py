"""Forecast each company's claim cost with exponential smoothing.

The last 90 days alone are a noisy predictor, so the forecast is an exponentially weighted average
of the company's full history in 30-day periods. Outlier claims and the peak period are capped so
that one-off spikes are not projected forward. The half-life and a scale factor for growth and
late-arriving claims are tuned by a backtest that uses only historical data.

Periods are indexed relative to the forecast date: 0 starts on it, and -1 ends the day before.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    stddev_pop,
    to_date,
    when,
)

from coverledger.functions.dates import days_between
from coverledger.functions.numbers import MONEY_TOTAL, zero_if_null, total_cost
from coverledger.plans.domain import parse_claim_dates
from coverledger.schemas import AMOUNT_TYPE
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table

_PERIOD_DAYS = 30
_HORIZON = 3

# Hyperparameter grid for the backtest, and the defaults used when there is no data to backtest on.
_HALF_LIVES = (2, 4, 6, 9)
_SCALE_FACTORS = (0.8, 0.9, 1.0, 1.05, 1.1, 1.15, 1.2, 1.3)
_DEFAULT_HYPERPARAMS = (4, 1.0)

# Amounts are capped at this many standard deviations above the mean, on a log scale.
_CAP_DEVIATIONS = 2


def claim_cost_forecast(
    spark: SparkSession, data_dir: str, *, forecast_on: date = date(2025, 7, 1)
) -> DataFrame:
    """Forecast each company's cost over the next 90 days, as a baseline for evaluating spikes.

    Only claims known as of ``forecast_on`` are used. The previous 90 days' cost and the actual
    cost reported so far are included for comparison.
    """
    costs_df = materialize(
        _period_costs(read_table(spark, data_dir, "claims_raw"), forecast_on)
    )
    half_life, scale_factor = _tune_hyperparams(costs_df.filter(_is_known_at(0)))
    return _smooth_costs(costs_df, 0, [half_life]).select(
        "company_ein",
        "last_90d_cost",
        "actual_cost",
        F.round(col("smoothed_cost") * scale_factor, 2).alias("forecast_cost"),
    )


def _period_costs(claims_df: DataFrame, forecast_on: date) -> DataFrame:
    """Sum ``cost`` and ``capped_cost`` by company, service ``period`` and ``known_in`` period."""
    service_period, received_period = (
        floor(days_between(lit(forecast_on), to_date(name)) / _PERIOD_DAYS)
        for name in ("service_date", "received_at")
    )
    with_periods_df = (
        parse_claim_dates(claims_df)
        .dropna(subset=["company_ein", "service_date"])
        .withColumns(
            {
                "period": service_period,
                "known_in": greatest(service_period, received_period),
            }
        )
    )
    cap = _amount_cap(with_periods_df.filter(_is_known_at(0)))
    capped_amount = greatest(least(zero_if_null("amount"), lit(cap)), lit(0))
    return with_periods_df.groupBy("company_ein", "period", "known_in").agg(
        total_cost("amount").alias("cost"),
        total_cost(capped_amount).alias("capped_cost"),
    )


def _is_known_at(period: int) -> Column:
    return col("known_in") < period


def _amount_cap(claims_df: DataFrame) -> Decimal | None:
    log_amount = log("amount")
    log_cap = F.round(avg(log_amount) + _CAP_DEVIATIONS * stddev_pop(log_amount), 2)
    return claims_df.agg(exp(log_cap).try_cast(AMOUNT_TYPE)).first()[0]


def _tune_hyperparams(history_df: DataFrame) -> tuple[int, float]:
    """Return the half-life and scale factor that minimize absolute error over the last horizon."""
    abs_error = F.abs(col("smoothed_cost") * col("factor") - col("actual_cost"))
    best_params = (
        _smooth_costs(history_df, -_HORIZON, _HALF_LIVES)
        .withColumn("factor", explode(lit(list(_SCALE_FACTORS))))
        .groupBy("half_life", "factor")
        .agg(F.sum(abs_error.cast(MONEY_TOTAL)).alias("missed"))
        .orderBy("missed", "half_life", "factor")
        .first()
    )
    return (
        (best_params.half_life, best_params.factor)
        if best_params
        else _DEFAULT_HYPERPARAMS
    )


def _smooth_costs(
    costs_df: DataFrame, start_period: int, half_lives: Sequence[int]
) -> DataFrame:
    """Compute trailing, actual and smoothed costs at ``start_period`` per company and half-life.

    Companies with no known history at ``start_period`` are excluded.
    """
    is_known = _is_known_at(start_period)
    age = col("age")
    periods_df = costs_df.groupBy(
        "company_ein", (start_period - col("period")).alias("age")
    ).agg(
        F.sum("cost").alias("cost"),
        F.sum(when(is_known, col("cost"))).alias("known_cost"),
        F.sum(when(is_known, col("capped_cost"))).alias("usual_cost"),
    )
    # Winsorize: cap the highest-cost period at the second highest.
    cost_window = Window.partitionBy("company_ein").orderBy(desc("usual_cost"), "age")
    is_peak = row_number().over(cost_window) == 1
    next_highest_cost = lead("usual_cost").over(cost_window)
    winsorized_cost = when(is_peak, zero_if_null(next_highest_cost)).otherwise(
        col("usual_cost")
    )

    decay = F.pow(0.5, 1 / col("half_life"))
    # Average a new company over its own lifetime, but over at least one horizon.
    lifetime = F.max(when(col("usual_cost").isNotNull(), age))
    total_weight = (1 - F.pow(decay, greatest(lifetime, lit(_HORIZON)))) / (1 - decay)
    cost_per_period = F.sum(col("levelled") * F.pow(decay, age - 1)) / total_weight
    return (
        periods_df.withColumn("levelled", winsorized_cost)
        .withColumn("half_life", explode(lit(list(half_lives))))
        .groupBy("company_ein", "half_life")
        .agg(
            lifetime.alias("lifetime"),
            total_cost(when(age <= _HORIZON, col("known_cost"))).alias("last_90d_cost"),
            total_cost(when(age.between(1 - _HORIZON, 0), col("cost"))).alias(
                "actual_cost"
            ),
            (cost_per_period * _HORIZON).alias("smoothed_cost"),
        )
        .dropna(subset="lifetime")
    )
