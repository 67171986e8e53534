"""Point-in-time matching of claims and employees to their company's coverage.

Both are reduced to one row per company, type and day before joining to plans, which avoids a
many-to-many join for companies with millions of claims and thousands of plans.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from coverledger.functions.dates import (
    days_between,
    days_inclusive,
    month_start,
    parse_date,
)
from coverledger.functions.numbers import zero_if_null, total_cost
from coverledger.operators.joins import join_as_of, join_lookup, join_within
from coverledger.operators.precedence import resolve_overlaps
from coverledger.plans.domain import (
    COVERAGE_KEYS,
    REPORTING_DATE,
    TOLERATED_GAP_DAYS,
    latest_employees,
    count_daily_new_hires,
    parse_claim_dates,
    plan_coverage_intervals,
)
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table

_CLAIM_DAY_KEYS = (*COVERAGE_KEYS, "service_date")


def uncovered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with no active plan for their company and type on the service date.

    ``reason`` is no_plan, before_first, in_gap (regardless of gap length) or after_last.
    """
    claims_df = _read_claims(spark, data_dir)
    status_df = _build_coverage_status(_read_coverage_spans(spark, data_dir))
    claim_days_df = claims_df.select(*_CLAIM_DAY_KEYS).distinct()
    uncovered_days_df = materialize(
        join_as_of(claim_days_df, status_df, COVERAGE_KEYS, "service_date", "since")
        .select(*_CLAIM_DAY_KEYS, coalesce("status", lit("no_plan")).alias("reason"))
        .filter(col("reason") != "covered")
    )
    return join_lookup(claims_df, uncovered_days_df, _CLAIM_DAY_KEYS, "inner").select(
        "claim_id",
        "company_ein",
        col("plan_type").alias("claim_type"),
        "service_date",
        "amount",
        "reason",
    )


def carrier_monthly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each claim to the active plan and sum costs per carrier, plan type and month.

    Where plans overlap, the latest start date takes precedence, so no claim is double-counted.
    """
    effective_plans_df = resolve_overlaps(
        plan_coverage_intervals(read_table(spark, data_dir, "plans_raw"))
    )
    daily_claims_df = _aggregate_daily_claims(_read_claims(spark, data_dir))
    return (
        join_within(
            daily_claims_df,
            effective_plans_df,
            COVERAGE_KEYS,
            "service_date",
            "start_date",
            "end_date",
        )
        .groupBy(
            "carrier_name",
            "plan_type",
            month_start("service_date").alias("service_month"),
        )
        .agg(
            F.sum("claims").alias("claim_count"), total_cost("cost").alias("total_cost")
        )
    )


def gap_exposure(
    spark: SparkSession, data_dir: str, *, longer_than: int = TOLERATED_GAP_DAYS
) -> DataFrame:
    """Return each coverage gap's claim count, claim cost and cumulative hires as of its end date."""
    gap_keys = [*COVERAGE_KEYS, "gap_start", "gap_end"]
    coverage = replace(
        plan_coverage_intervals(read_table(spark, data_dir, "plans_raw")), label=None
    )
    gaps_df = materialize(coverage.gaps(longer_than).select(*gap_keys))

    # Most claims fall before their company's first gap or after its last, so filter them out early.
    gap_bounds_df = gaps_df.groupBy(*COVERAGE_KEYS).agg(
        F.min("gap_start").alias("first_day"), F.max("gap_end").alias("last_day")
    )
    in_bounds = col("service_date").between(col("first_day"), col("last_day"))
    daily_claims_df = _aggregate_daily_claims(
        join_lookup(_read_claims(spark, data_dir), gap_bounds_df, COVERAGE_KEYS).filter(
            in_bounds
        )
    )
    gap_claims_df = (
        join_within(
            daily_claims_df,
            gaps_df,
            COVERAGE_KEYS,
            "service_date",
            "gap_start",
            "gap_end",
        )
        .groupBy(*gap_keys)
        .agg(F.sum("claims").alias("claims"), total_cost("cost").alias("cost"))
    )

    cumulative_hires = F.sum("joiners").over(
        Window.partitionBy("company_ein").orderBy("start_date")
    )
    headcounts_df = count_daily_new_hires(
        read_table(spark, data_dir, "employees_raw")
    ).select("company_ein", "start_date", cumulative_hires.alias("employees"))
    gap_ends_df = gaps_df.select("company_ein", "gap_end").distinct()
    gap_headcounts_df = join_as_of(
        gap_ends_df, headcounts_df, ["company_ein"], "gap_end", "start_date"
    )

    return (
        gaps_df.join(gap_claims_df, gap_keys, "left")
        .join(gap_headcounts_df, ["company_ein", "gap_end"], "left")
        .select(
            *gap_keys,
            zero_if_null("claims").alias("claim_count"),
            zero_if_null("cost").alias("claim_cost"),
            zero_if_null("employees").alias("employee_count"),
        )
    )


def employee_coverage_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each employee's start date to first coverage, per company plan type.

    ``first_covered`` and ``wait_days`` are null if there is no coverage on or after the start date.
    """
    hire_date_keys = ["company_ein", "start_date"]
    employees_df = (
        read_table(spark, data_dir, "employees_raw")
        .select("file_pos", "company_ein", parse_date("start_date").alias("start_date"))
        .dropna(subset=hire_date_keys)
    )
    spans_df = _read_coverage_spans(spark, data_dir)
    plan_types_df = spans_df.select(*COVERAGE_KEYS).distinct()
    lookup_keys_df = join_lookup(
        employees_df.select(*hire_date_keys).distinct(),
        plan_types_df,
        ["company_ein"],
        "inner",
    )
    matched_spans_df = join_as_of(
        lookup_keys_df, spans_df, COVERAGE_KEYS, "start_date", "span_end", forward=True
    )

    first_covered = when(
        col("span_start").isNotNull(), greatest("span_start", "start_date")
    )
    return join_lookup(employees_df, matched_spans_df, hire_date_keys, "inner").select(
        "file_pos",
        "plan_type",
        *hire_date_keys,
        first_covered.alias("first_covered"),
        days_between("start_date", first_covered).alias("wait_days"),
    )


def expiring_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = REPORTING_DATE,
    within_days: int = 90
) -> DataFrame:
    """Return coverage that expires within ``within_days`` of ``as_of`` without a timely renewal.

    ``resumes_on`` is set if a later plan exists but starts after the tolerated gap.
    ``employee_count`` is the number of employees whose latest record belongs to the company.
    """
    resumes_on = lead("span_start").over(
        Window.partitionBy(*COVERAGE_KEYS).orderBy("span_start")
    )
    gap_days = days_between("last_covered_day", "resumes_on") - 1
    expiring_df = (
        _read_coverage_spans(spark, data_dir)
        .select(
            *COVERAGE_KEYS,
            col("span_end").alias("last_covered_day"),
            days_inclusive(lit(as_of), "span_end").alias("days_left"),
            resumes_on.alias("resumes_on"),
        )
        .filter(col("days_left").between(1, within_days))
        .filter(gap_days.isNull() | (gap_days > TOLERATED_GAP_DAYS))
    )
    employees_df = read_table(spark, data_dir, "employees_raw")
    headcounts_df = (
        latest_employees(employees_df.select("person_id", "file_pos", "company_ein"))
        .groupBy("company_ein")
        .agg(count("*").alias("employee_count"))
    )
    return expiring_df.join(headcounts_df, "company_ein", "left").fillna(
        {"employee_count": 0}
    )


def _read_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plans and merge them into continuous coverage spans, regardless of carrier."""
    coverage = replace(
        plan_coverage_intervals(read_table(spark, data_dir, "plans_raw")), label=None
    )
    return coverage.spans().drop("interval_count")


def _read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read claims with non-null keys and a valid date, renaming ``claim_type`` to ``plan_type``."""
    claims_df = parse_claim_dates(read_table(spark, data_dir, "claims_raw"))
    return claims_df.withColumnRenamed("claim_type", "plan_type").dropna(
        subset=_CLAIM_DAY_KEYS
    )


def _aggregate_daily_claims(claims_df: DataFrame) -> DataFrame:
    agg_exprs = [count("*").alias("claims"), F.sum("amount").alias("cost")]
    return claims_df.groupBy(*_CLAIM_DAY_KEYS).agg(*agg_exprs)


def _build_coverage_status(spans_df: DataFrame) -> DataFrame:
    """Return each coverage ``status`` change and its effective date ``since`` (null if initial)."""
    span_window = Window.partitionBy(*COVERAGE_KEYS).orderBy("span_start")
    flagged_df = spans_df.withColumns(
        {
            "is_first": lag("span_start").over(span_window).isNull(),
            "is_last": lead("span_start").over(span_window).isNull(),
        }
    )

    def status_change(effective_date: Column, status: Column) -> Column:
        return struct(effective_date.alias("since"), status.alias("status"))

    status_after_span = when(col("is_last"), "after_last").otherwise("in_gap")
    status_changes = array(
        when(
            col("is_first"), status_change(lit(None).cast("date"), lit("before_first"))
        ),
        status_change(col("span_start"), lit("covered")),
        status_change(date_add("span_end", 1), status_after_span),
    )
    return flagged_df.select(*COVERAGE_KEYS, inline(status_changes)).dropna(
        subset="status"
    )
