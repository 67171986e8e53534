"""Score claim amounts by their deviation from the baseline for their claim type.

Amounts are compared on a log scale, so an amount sent in cents instead of dollars deviates equally
for every type. The baseline uses the median and quartiles, which are robust to outliers in the
training data.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    isnull,
    least,
    lit,
    log,
    rand,
    rint,
    tanh,
    when,
)

from coverledger.operators.joins import join_lookup
from coverledger.operators.ordering import RowOrder
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table

# Quartiles are estimated from a histogram with 2% bins. All possible amounts fit in 2,100 bins.
_BIN_WIDTH = 0.02

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# Heavy duplication can shrink or inflate a type's spread, so it is clamped to this range.
_MIN_SPREAD, _MAX_SPREAD = 0.5, 1.0

# An amount this many times its type's median is extreme and outranks all non-extreme amounts.
EXTREME_RATIO = 50

# Down-weight low amounts, since they are less costly than high ones.
_LOW_AMOUNT_WEIGHT = 0.5

# Leaves a margin for the approximation error of the histogram-based median.
_NON_EXTREME_SCORE_CAP = 0.99

# Scores are rounded to multiples of this step.
_SCORE_STEP = 1 / 1024


def claim_anomaly_scores(
    spark: SparkSession, data_dir: str, *, flagged_share: float = 0.05
) -> DataFrame:
    """Fit baseline amounts on the old feed and flag the most anomalous claims in the new feed.

    Targets anomalies that pass every schema test. Only positive amounts are scored, and exactly
    ``flagged_share`` of them are flagged, rounded up to a whole row.
    """
    old_df, new_df = (
        read_table(spark, data_dir, name)
        .filter(col("amount") > 0)
        .select("claim_id", "company_ein", "claim_type", "amount")
        for name in ("claims_raw", "claims_new_feed")
    )
    return _flag_top_scores(
        score_amounts(old_df, new_df), "anomaly_score", flagged_share
    )


def score_amounts(training_df: DataFrame, claims_df: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, which for an extreme amount is the log of its ratio to the median.

    All other amounts score below the extreme threshold. Within that range, a high amount scores
    higher when its type's spread is narrower. Low amounts approach the threshold asymptotically, as
    do claims with a null or unseen type, which are compared with the pooled training data.
    """
    histogram_df = materialize(
        training_df.groupBy(
            "claim_type", rint(log("amount") / _BIN_WIDTH).alias("bin")
        ).count()
    )
    pooled_df = histogram_df.groupBy(lit("").alias("claim_type"), "bin").agg(
        F.sum("count").alias("count")
    )
    _, pooled_median, _ = _log_amount_stats(pooled_df).first() or ("", 0.0, 1.0)
    threshold = math.log(EXTREME_RATIO)
    deviation = (log("amount") - coalesce("median", lit(pooled_median))) / threshold
    normalized_score = (
        when(
            deviation < 0,
            tanh(-deviation * _LOW_AMOUNT_WEIGHT) * _NON_EXTREME_SCORE_CAP,
        )
        .when(isnull("median"), tanh(deviation) * _NON_EXTREME_SCORE_CAP)
        .otherwise(
            greatest(deviation, F.pow(deviation, "spread") * _NON_EXTREME_SCORE_CAP)
        )
    )
    return (
        join_lookup(claims_df, _log_amount_stats(histogram_df), ["claim_type"])
        .withColumn(
            "anomaly_score",
            rint(normalized_score * threshold / _SCORE_STEP) * _SCORE_STEP,
        )
        .drop("median", "spread")
    )


def _log_amount_stats(histogram_df: DataFrame) -> DataFrame:
    """Compute the ``median`` and ``spread`` of log amounts per claim type."""
    type_window = Window.partitionBy("claim_type")
    cumulative_share = F.sum("count").over(type_window.orderBy("bin")) / F.sum(
        "count"
    ).over(type_window)

    def min_log_amount(condition: Column) -> Column:
        return F.min(when(condition, col("bin"))) * _BIN_WIDTH

    p25, p50, p75 = (
        min_log_amount(col("reached") >= quantile) for quantile in (0.25, 0.5, 0.75)
    )
    # With an even count, the median lies between two amounts, which may be far apart.
    median = log((exp(p50) + exp(min_log_amount(col("reached") > 0.5))) / 2)
    spread = greatest((p75 - p25) / _IQR_PER_STDDEV, lit(_MIN_SPREAD))
    return (
        histogram_df.withColumn("reached", cumulative_share)
        .groupBy("claim_type")
        .agg(median.alias("median"), least(spread, lit(_MAX_SPREAD)).alias("spread"))
    )


def _flag_top_scores(df: DataFrame, score_col: str, flagged_share: float) -> DataFrame:
    """Add ``is_flagged``, which is true for the highest-scoring ``flagged_share`` of rows.

    Any number of rows can tie at the cutoff. Materialized random jitter smaller than one score
    step breaks ties without reordering distinct scores.
    """
    jittered_df = materialize(
        df.withColumn("_place", rand(0) * _SCORE_STEP / 2 - col(score_col))
    )
    row_order = RowOrder(jittered_df, "_place")
    flagged_count = math.ceil(Fraction(str(flagged_share)) * row_order.row_count)
    is_flagged = (col("_rank") < flagged_count).alias("is_flagged")
    return row_order.number(jittered_df, "_rank").select(*df.columns, is_flagged)
