"""Rolling claim costs and cost spike detection.

Only days with a claim are evaluated. Every row with a company and a valid date is counted as
received, including duplicates and refunds.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    max_by,
    row_number,
)

from coverledger.functions.numbers import MONEY_TOTAL, safe_divide, relative_change
from coverledger.operators.joins import join_lookup
from coverledger.operators.rolling import (
    SpikeRule,
    compute_daily_totals,
    detect_spike_episodes,
    with_rolling_totals,
    detect_spikes,
)
from coverledger.plans.domain import parse_claim_dates, latest_claims
from coverledger.sources.reports import Report
from coverledger.sources.scratch import materialize
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table, union_tables

# A spike is a 90-day cost more than 200% above the cost of the previous 90 days.
WINDOW_DAYS = 90
COST_SPIKE = SpikeRule(days=WINDOW_DAYS, threshold=2.0)

SPIKE_REPORT = Report("sql_spikes", order_by=["company_ein", "window_end"])

_COMPANY_KEYS = ["company_ein"]


def spike_measures() -> list[Column]:
    """Return the spike output columns: window end, both costs and the change (2.5 means 250%)."""
    return [
        col("service_date").alias("window_end"),
        col("previous_total").cast("double").alias("prev_90d_cost"),
        col("current_total").cast("double").alias("current_90d_cost"),
        relative_change("previous_total", "current_total").alias("pct_change"),
    ]


def build_spike_report(
    claims_df: DataFrame, threshold: float = COST_SPIKE.threshold
) -> DataFrame:
    """Detect spikes in raw claims and return them in the spike report schema."""
    rule = SpikeRule(WINDOW_DAYS, threshold)
    window_start = date_sub("service_date", WINDOW_DAYS - 1).alias("window_start")
    spikes_df = detect_spikes(
        _compute_daily_costs(claims_df, _COMPANY_KEYS),
        _COMPANY_KEYS,
        "service_date",
        rule,
    )
    return spikes_df.select("company_ein", window_start, *spike_measures())


def cost_spike_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    threshold: float = COST_SPIKE.threshold,
) -> DataFrame:
    """Report the days on which a company's 90-day cost more than tripled from the prior 90 days.

    Publishes ``sql_spikes``.
    """
    store = Store(spark, output_dir)
    claims_df = read_table(spark, data_dir, "claims_raw", quarantine_in=store)
    return SPIKE_REPORT.publish(store, build_spike_report(claims_df, threshold))


def rolling_claim_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's daily cost with its current and previous 90-day totals."""
    daily_df = _compute_daily_costs(
        read_table(spark, data_dir, "claims_raw"), _COMPANY_KEYS
    )
    return with_rolling_totals(
        daily_df, _COMPANY_KEYS, "service_date", WINDOW_DAYS
    ).select(
        "company_ein",
        "service_date",
        col("daily_total").alias("daily_cost"),
        col("current_total").alias("current_90d_cost"),
        col("previous_total").alias("prev_90d_cost"),
    )


def cost_spikes_full_history(
    spark: SparkSession, data_dir: str, *, threshold: float = COST_SPIKE.threshold
) -> DataFrame:
    """Detect spikes per company and claim type, excluding false positives from partial history."""
    series_keys = ["company_ein", "claim_type"]
    rule = SpikeRule(WINDOW_DAYS, threshold, require_full_history=True)
    daily_df = _compute_daily_costs(
        read_table(spark, data_dir, "claims_raw"), series_keys
    )
    return detect_spikes(daily_df, series_keys, "service_date", rule).select(
        *series_keys, *spike_measures()
    )


def spike_episodes(
    spark: SparkSession, data_dir: str, *, threshold: float = COST_SPIKE.threshold
) -> DataFrame:
    """Merge a company's consecutive spike days into episodes, so one surge raises one alert."""
    daily_df = _compute_daily_costs(
        read_table(spark, data_dir, "claims_raw"), _COMPANY_KEYS
    )
    return detect_spike_episodes(
        daily_df, _COMPANY_KEYS, "service_date", SpikeRule(WINDOW_DAYS, threshold)
    ).select(
        "company_ein",
        "episode_start",
        "episode_end",
        "spike_days",
        col("peak_change").alias("peak_pct_change"),
        col("episode_total").cast(MONEY_TOTAL).alias("episode_cost"),
    )


def spike_top_claims(spark: SparkSession, data_dir: str, *, top: int = 5) -> DataFrame:
    """Return the ``top`` largest claims in the window of each company's latest spike."""
    claims_df = read_table(spark, data_dir, "claims_raw")
    latest_spikes_df = materialize(
        detect_spikes(
            _compute_daily_costs(claims_df, _COMPANY_KEYS),
            _COMPANY_KEYS,
            "service_date",
            COST_SPIKE,
        )
        .groupBy("company_ein")
        .agg(
            F.max("service_date").alias("window_end"),
            max_by("current_total", "service_date").alias("window_cost"),
        )
    )
    in_spike_window = datediff("window_end", "service_date").between(0, WINDOW_DAYS - 1)
    # Spark pushes the rank limit down to each task before the shuffle.
    rank_window = Window.partitionBy("company_ein").orderBy(
        desc("amount"), "service_date", "claim_id"
    )
    return (
        join_lookup(
            parse_claim_dates(claims_df), latest_spikes_df, _COMPANY_KEYS, "inner"
        )
        .filter(in_spike_window & col("amount").isNotNull())
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top)
        .select(
            "company_ein",
            "window_end",
            col("rank_no").cast("bigint"),
            "claim_id",
            "service_date",
            "amount",
            safe_divide("amount", "window_cost").alias("cost_share"),
        )
    )


def spikes_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spikes that are caused or masked by duplicate claims.

    ``found_in`` is raw for spikes caused by duplicates and deduplicated for those they mask.
    """
    claims_df = read_table(spark, data_dir, "claims_raw")
    deduplicated_df = latest_claims(claims_df).unionByName(
        claims_df.filter(col("claim_id").isNull())
    )
    series_keys = ["found_in", "company_ein"]
    daily_df = _compute_daily_costs(
        union_tables({"raw": claims_df, "deduplicated": deduplicated_df}, "found_in"),
        series_keys,
    )
    return (
        detect_spikes(daily_df, series_keys, "service_date", COST_SPIKE)
        .select(*series_keys, *spike_measures())
        .withColumn(
            "sets", count("*").over(Window.partitionBy("company_ein", "window_end"))
        )
        .filter(col("sets") == 1)
        .select(
            "company_ein", "window_end", "found_in", "prev_90d_cost", "current_90d_cost"
        )
    )


def _compute_daily_costs(claims_df: DataFrame, series_keys: list[str]) -> DataFrame:
    return compute_daily_totals(
        parse_claim_dates(claims_df), series_keys, "service_date", "amount"
    )
