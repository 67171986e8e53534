"""Root cause analysis of the cost difference between the old and new claim feeds."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from coverledger.functions.dates import parse_date
from coverledger.functions.identifiers import ein_format, standard_ein
from coverledger.functions.numbers import zero_if_null, safe_divide, total_cost
from coverledger.operators.joins import join_lookup
from coverledger.plans.domain import (
    CLAIM_VERSION_COLUMNS,
    NEW_FEED_START,
    received_before,
)
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table, union_tables

# Causes of a cost difference. For any set of claims, they sum to new cost minus old cost.
CAUSES = (
    "amounts_in_cents",
    "changed_amounts",
    "repeated_rows",
    "added_claims",
    "dropped_claims",
    "rows_without_id",
)

_MEASURES = ("old_cost", *CAUSES)


def feed_regression_diagnosis(
    spark: SparkSession,
    data_dir: str,
    *,
    new_feed_start: date = NEW_FEED_START,
    top: int = 50,
) -> DataFrame:
    """Rank the slices of claims that best explain the cost difference between the feeds.

    A slice filters on one or two dimensions: company, claim type, service date and EIN format. Its
    ``unexplained_change`` is the residual ``cost_change`` after adjusting for overall growth and,
    for a two-dimension slice, for the growth of either parent slice. This keeps slices that are
    merely large, or redundant with another slice, from ranking highly.

    All slices are scored and the ``top`` highest-ranked are returned. Rank 0 is the overall total.
    Each row breaks down its change by cause and reports the main cause.
    """
    old_df, new_df = (
        read_table(spark, data_dir, name) for name in ("claims_raw", "claims_new_feed")
    )
    slices_df = materialize(
        _aggregate_slices(_cost_changes(old_df, new_df, new_feed_start))
    )
    overall_df = slices_df.filter(col("first").isNull())
    overall_change, overall_growth = overall_df.select(
        "cost_change", "growth"
    ).first() or (0, 0.0)

    parent_growth_df = slices_df.filter(col("second").isNull()).select(
        "first", "growth"
    )
    for join_key in ("first", "second"):
        slices_df = join_lookup(
            slices_df, parent_growth_df.toDF(join_key, f"{join_key}_growth"), [join_key]
        )
    is_pair = col("second").isNotNull()
    unexplained_change = least(
        _excess_change(lit(overall_growth)),
        when(is_pair, _excess_change(col("first_growth"))),
        when(is_pair, _excess_change(col("second_growth"))),
    )["signed"]

    cause_magnitudes = [
        struct(F.abs(name).alias("size"), lit(name).alias("name")) for name in CAUSES
    ]
    sort_keys = [
        col("first").isNotNull(),
        F.abs("unexplained_change").desc(),
        "first",
        "second",
    ]
    return (
        slices_df.withColumn("unexplained_change", unexplained_change)
        .orderBy(*sort_keys)
        .limit(top + 1)
        .select(
            (row_number().over(Window.orderBy(*sort_keys)).cast("bigint") - 1).alias(
                "rank_no"
            ),
            concat_ws(" and ", coalesce("first", lit("all claims")), "second").alias(
                "slice"
            ),
            "old_cost",
            (col("old_cost") + col("cost_change")).alias("new_cost"),
            "cost_change",
            safe_divide("cost_change", lit(overall_change)).alias("share_of_change"),
            "unexplained_change",
            greatest(*cause_magnitudes)["name"].alias("main_cause"),
            *CAUSES,
        )
    )


def _cost_changes(
    old_df: DataFrame, new_df: DataFrame, new_feed_start: date
) -> DataFrame:
    """Return the latest ``claim``, old cost and change by cause for each claim in the parallel run.

    Earlier rows from the old feed are included if either feed sent the same claim during that run.
    """
    is_earlier = received_before(new_feed_start)
    recent_df = union_tables({"old": old_df.filter(~is_earlier), "new": new_df}, "feed")
    recent_ids_df = recent_df.select("claim_id").distinct()
    earlier_df = join_lookup(
        old_df.filter(is_earlier), recent_ids_df, ["claim_id"], "left_semi"
    )

    is_old = col("feed") == "old"
    amount = col("amount")
    measures = {
        "claim": struct(*CLAIM_VERSION_COLUMNS),
        "old_cost": when(is_old, amount),
        "change": when(is_old, -amount).otherwise(amount),
    }
    with_id_df = recent_df.dropna(subset="claim_id").unionByName(
        union_tables({"old": earlier_df}, "feed")
    )
    without_id_df = (
        recent_df.filter(isnull("claim_id"))
        .withColumns(measures)
        .select("claim", "old_cost", col("change").alias("rows_without_id"))
    )
    return _attribute_changes(with_id_df.withColumns(measures)).unionByName(
        without_id_df, allowMissingColumns=True
    )


def _attribute_changes(claims_df: DataFrame) -> DataFrame:
    """Break down each claim's ``change`` by cause.

    Claims are matched by id and take their attributes from the new feed when present. A changed
    date or EIN format therefore identifies the affected claims, rather than appearing as cost
    moving between slices.
    """
    matched_df = claims_df.groupBy("claim_id").agg(
        F.max(when(col("feed") == "old", col("claim"))).alias("old"),
        F.max(when(col("feed") == "new", col("claim"))).alias("new"),
        total_cost("old_cost").alias("old_cost"),
        total_cost("change").alias("change"),
    )
    in_old_feed = col("old").isNotNull()
    in_new_feed = col("new").isNotNull()
    latest_change = zero_if_null("new.amount") - zero_if_null("old.amount")
    is_in_cents = col("new.amount").eqNullSafe(col("old.amount") * 100)
    return matched_df.select(
        coalesce("new", "old").alias("claim"),
        "old_cost",
        when(is_in_cents, latest_change).alias("amounts_in_cents"),
        when(in_old_feed & in_new_feed & ~is_in_cents, latest_change).alias(
            "changed_amounts"
        ),
        (col("change") - latest_change).alias("repeated_rows"),
        when(~in_old_feed, latest_change).alias("added_claims"),
        when(~in_new_feed, latest_change).alias("dropped_claims"),
    )


def _aggregate_slices(changes_df: DataFrame) -> DataFrame:
    """Aggregate changes by zero, one and two dimensions, labeled in ``first`` and ``second``."""
    dimensions = {
        "company_ein": standard_ein("claim.company_ein"),
        "claim_type": col("claim.claim_type"),
        "service_date": parse_date("claim.service_date").cast("string"),
        "ein_format": ein_format("claim.company_ein"),
    }
    dimension_labels = [
        coalesce(concat(lit(f"{name} = "), value), lit(f"no {name}")).alias(name)
        for name, value in dimensions.items()
    ]
    totals = [total_cost(name).alias(name) for name in _MEASURES]
    null_label = lit(None).cast("string")
    dimension_cols = [col(name) for name in dimensions]
    grouping_sets = [
        (null_label, null_label),
        *combinations([*dimension_cols, null_label], 2),
    ]
    slice_keys = [
        struct(first.alias("first"), second.alias("second"))
        for first, second in grouping_sets
    ]
    return (
        changes_df.groupBy(*dimension_labels)
        .agg(*totals)
        .select(inline(array(*slice_keys)), *_MEASURES)
        .groupBy("first", "second")
        .agg(*totals, total_cost(sum(map(col, CAUSES))).alias("cost_change"))
        .withColumn("growth", zero_if_null(safe_divide("cost_change", "old_cost")))
    )


def _excess_change(growth_rate: Column) -> Column:
    """Return the change not explained by ``growth_rate``, as a struct that sorts by magnitude."""
    residual = F.round(col("cost_change") - col("old_cost") * growth_rate, 2)
    return struct(F.abs(residual).alias("size"), residual.alias("signed"))
