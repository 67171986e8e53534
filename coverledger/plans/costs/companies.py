"""Company and industry summaries combining employees, plans, claims and company attributes.

Each source is aggregated before being combined, to avoid join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from coverledger.functions.dates import month_start
from coverledger.functions.numbers import zero_if_null, safe_divide, total_cost
from coverledger.operators.enrichment import ATTRIBUTES, Enricher
from coverledger.plans.domain import (
    count_daily_new_hires,
    parse_claim_dates,
    read_sources,
    build_replay_enricher,
)
from coverledger.sources.scratch import materialize
from coverledger.sources.tables import read_table


def company_overview(
    spark: SparkSession, data_dir: str, *, enricher: Enricher | None = None
) -> DataFrame:
    """Return one row per company with employee, plan and claim metrics and enriched attributes."""
    enricher = enricher or build_replay_enricher(spark, data_dir)
    sources = {
        name: df.dropna(subset="company_ein")
        for name, df in read_sources(spark, data_dir).items()
    }
    employee_stats_df = (
        sources["employees"]
        .groupBy("company_ein")
        .agg(count_distinct("person_id").alias("employee_count"))
    )
    plan_stats_df = (
        sources["plans"]
        .groupBy("company_ein")
        .agg(
            count("*").alias("plan_rows"),
            count_distinct("carrier_name").alias("carrier_count"),
        )
    )
    claim_stats_df = (
        parse_claim_dates(sources["claims"])
        .groupBy("company_ein")
        .agg(
            count("*").alias("claim_rows"),
            total_cost("amount").alias("claim_cost"),
            F.max("service_date").alias("last_service_date"),
        )
    )
    companies_df = (
        employee_stats_df.join(plan_stats_df, "company_ein", "full")
        .join(claim_stats_df, "company_ein", "full")
        .fillna(0)
    )
    return enricher.resolve(companies_df).select(*companies_df.columns, *ATTRIBUTES)


def industry_cost_per_employee(
    spark: SparkSession, data_dir: str, *, enricher: Enricher | None = None
) -> DataFrame:
    """Compare monthly claim cost per employee across industries.

    An industry's headcount is the cumulative number of hires at its companies through that month.
    Companies with an unknown industry are grouped together.
    """
    enricher = enricher or build_replay_enricher(spark, data_dir)
    monthly_costs_df = (
        parse_claim_dates(read_table(spark, data_dir, "claims_raw"))
        .dropna(subset=["company_ein", "service_date"])
        .groupBy("company_ein", month_start("service_date").alias("service_month"))
        .agg(count("*").alias("claims"), F.sum("amount").alias("cost"))
    )
    new_hires_df = count_daily_new_hires(
        read_table(spark, data_dir, "employees_raw")
    ).select("company_ein", month_start("start_date").alias("service_month"), "joiners")
    activity_df = materialize(
        monthly_costs_df.unionByName(new_hires_df, allowMissingColumns=True)
    )
    cumulative_hires = F.sum("joiners").over(
        Window.partitionBy("industry").orderBy("service_month")
    )
    return (
        enricher.enrich(activity_df)
        .groupBy("industry", "service_month")
        .agg(
            F.sum("claims").alias("claim_count"),
            total_cost("cost").alias("total_cost"),
            F.sum("joiners").alias("joiners"),
        )
        .withColumn("employee_count", zero_if_null(cumulative_hires))
        .filter(col("claim_count").isNotNull())
        .withColumn("cost_per_employee", safe_divide("total_cost", "employee_count"))
        .drop("joiners")
    )
