"""Batch jobs that clean the full employee file and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from coverledger.concurrency import run_concurrently
from coverledger.functions.identifiers import email_domain
from coverledger.functions.numbers import zero_if_null
from coverledger.operators.enrichment import Enricher
from coverledger.operators.joins import join_lookup
from coverledger.operators.validation import find_failed_checks
from coverledger.operators.versions import deduplicate_with_counts
from coverledger.plans.employees.cleaner import (
    CLEAN_TABLE,
    ERROR_REPORT,
    STRICT_RULES,
    Backfill,
    EmployeeCleaner,
    Selection,
    file_order,
    fill_titles,
    standard_cleaner,
)
from coverledger.schemas import EMPLOYEE_SCHEMA
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table


def clean_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    enricher: Enricher | None = None,
) -> DataFrame:
    """Clean, validate and enrich all employee rows, keeping invalid and duplicate rows.

    Publishes ``clean_data`` and ``validation_errors``.
    """
    store = Store(spark, output_dir)
    employees = Selection.whole(
        read_table(spark, data_dir, "employees_raw", quarantine_in=store)
    )
    cleaner = standard_cleaner(spark, data_dir, enricher)
    with store.commit() as txn:
        cleaned, _ = run_concurrently(
            spark,
            lambda: txn.replace(CLEAN_TABLE, cleaner.clean(employees)),
            lambda: ERROR_REPORT.write(txn, cleaner.errors(employees)),
        )
    return cleaned.drop("file_pos")


def clean_employees_strict(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean employees, dropping duplicate and invalid rows and filling titles only within a name.

    Publishes ``strict_employees``, the invalid rows as ``employee_quarantine``, and row counts by
    outcome as ``cleaning_summary``.
    """
    employees = read_table(spark, data_dir, "employees_raw")
    cleaner = EmployeeCleaner(
        read_table(spark, data_dir, "company_lookup"), rules=STRICT_RULES
    )
    deduplicated = cleaner.repaired(employees)
    cleaned = cleaner.completed(cleaner.valid(deduplicated), file_order(deduplicated))
    invalid = find_failed_checks(
        deduplicated, STRICT_RULES.checks(), deduplicated.columns
    )
    summary = deduplicated.agg(
        zero_if_null(F.sum("copies")).alias("rows_in"),
        zero_if_null(F.sum(col("copies") - 1)).alias("duplicates"),
        count_if(~STRICT_RULES.is_valid()).alias("invalid_rows"),
        count_if(STRICT_RULES.is_valid()).alias("rows_out"),
    )
    with Store(spark, output_dir).commit() as txn:
        txn.replace_all(
            strict_employees=cleaned,
            employee_quarantine=invalid,
            cleaning_summary=summary,
        )
    return txn.read("strict_employees")


def employee_validation_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List every failed email and start date check by row. Publishes ``validation_errors``."""
    store = Store(spark, output_dir)
    employees = read_table(spark, data_dir, "employees_raw", quarantine_in=store)
    return ERROR_REPORT.publish(
        store, EmployeeCleaner().errors(Selection.whole(employees))
    )


def dedupe_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical employee rows, keeping the first with its occurrence count."""
    return deduplicate_with_counts(
        read_table(spark, data_dir, "employees_raw"), EMPLOYEE_SCHEMA.names, "file_pos"
    )


def title_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source row of each filled title, since a backfill can use another person's."""
    employees = read_table(spark, data_dir, "employees_raw")
    return (
        fill_titles(employees, file_order(employees), Backfill.ANYONE)
        .filter(col("fill_kind") != "present")
        .select("file_pos", "title", "fill_kind", "donor_pos")
    )


def ein_inference_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inferred, unresolved, agreeing and conflicting EIN lookups per email domain."""
    counts = (
        read_table(spark, data_dir, "employees_raw")
        .groupBy(email_domain("email").alias("domain"), "company_ein")
        .count()
    )
    lookup = read_table(spark, data_dir, "company_lookup").toDF("domain", "lookup_ein")
    source_ein = col("company_ein")
    lookup_ein = col("lookup_ein")
    outcomes = {
        "row_count": lit(True),
        "inferred": source_ein.isNull() & lookup_ein.isNotNull(),
        "unresolved": source_ein.isNull() & lookup_ein.isNull(),
        "agreeing": source_ein == lookup_ein,
        "conflicting": source_ein != lookup_ein,
    }
    totals = [
        F.sum(when(condition, col("count")).otherwise(0)).alias(name)
        for name, condition in outcomes.items()
    ]
    return (
        join_lookup(counts, lookup, ["domain"])
        .groupBy("domain", "lookup_ein")
        .agg(*totals)
    )
