"""Data quality checks for the three source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, when

from coverledger.functions.dates import parse_date
from coverledger.functions.identifiers import is_standard_ein, standard_ein
from coverledger.functions.numbers import total_cost
from coverledger.operators.joins import join_lookup
from coverledger.operators.validation import (
    Check,
    find_failed_checks,
    profile_columns,
    run_table_tests,
)
from coverledger.plans.domain import (
    CLAIM_VALUE_COLUMNS,
    parse_claim_dates,
    latest_claims,
)
from coverledger.schemas import CLAIM_SCHEMA, EMPLOYEE_SCHEMA, PLAN_SCHEMA
from coverledger.sources.reports import Report
from coverledger.sources.store import Store
from coverledger.sources.tables import (
    RAW_TABLES,
    read_with_native_schema,
    read_unioned_tables,
    read_table,
    union_tables,
)

PLAN_ERROR_REPORT = Report("plan_validation_errors")

# Per source table: the columns compared to detect duplicate rows, and the columns with not-null
# and uniqueness constraints.
TABLE_TESTS = {
    "employees_raw": {
        "columns": EMPLOYEE_SCHEMA.names,
        "required": ["person_id", "email", "company_ein", "start_date"],
        "unique": ["person_id"],
    },
    "plans_raw": {
        "columns": PLAN_SCHEMA.names,
        "required": ["company_ein", "plan_type", "start_date", "end_date"],
    },
    "claims_raw": {
        "columns": CLAIM_SCHEMA.names,
        "required": ["claim_id", "company_ein", "service_date", "amount"],
        "unique": ["claim_id"],
    },
}


def plan_checks(has_valid_ein: Column) -> list[Check]:
    """Return the validation checks for raw plan rows, using the caller's EIN validity condition."""
    start_date = parse_date("start_date")
    end_date = parse_date("end_date")
    return [
        Check("company_ein", "Invalid EIN", ~has_valid_ein),
        Check("plan_type", "Missing value", col("plan_type").isNull()),
        Check("start_date", "Invalid date", start_date.isNull()),
        Check("end_date", "Invalid date", end_date.isNull()),
        Check("end_date", "End before start", end_date < start_date),
    ]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three source tables: column names, types and non-null counts."""
    profiles = {
        name: profile_columns(read_with_native_schema(spark, data_dir, name))
        for name in RAW_TABLES
    }
    return union_tables(profiles, "table_name")


def key_and_null_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null, uniqueness and duplicate-row tests, and count the failures of each."""
    results = {
        name: run_table_tests(read_table(spark, data_dir, name), **test_config)
        for name, test_config in TABLE_TESTS.items()
    }
    return union_tables(results, "table_name")


def plan_validation_errors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """List plan rows with a malformed EIN, missing type, invalid date or end before start.

    Publishes ``plan_validation_errors``.
    """
    checks = plan_checks(is_standard_ein("company_ein"))
    errors_df = find_failed_checks(
        read_table(spark, data_dir, "plans_raw"), checks, PLAN_SCHEMA.names
    )
    return PLAN_ERROR_REPORT.publish(Store(spark, output_dir), errors_df)


def invalid_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable business dates by format pattern, with digits masked as 9.

    A frequent pattern such as 99/99/9999 indicates a sender-specific format, which can be
    recovered by adding a date format.
    """
    dates_by_table = {}
    for name in RAW_TABLES:
        df = read_table(spark, data_dir, name)
        date_columns = [column for column in df.columns if column.endswith("_date")]
        dates_by_table[name] = df.unpivot([], date_columns, "column_name", "text")
    return (
        union_tables(dates_by_table, "table_name")
        .filter(parse_date("text").isNull())
        .groupBy(
            "table_name",
            "column_name",
            regexp_replace("text", r"\d", "9").alias("layout"),
        )
        .agg(count("*").alias("row_count"), F.min("text").alias("example"))
    )


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim ids. A ``version_count`` of 1 means the claim was resent unchanged."""
    versions_df = (
        read_table(spark, data_dir, "claims_raw")
        .dropna(subset="claim_id")
        .groupBy("claim_id", *CLAIM_VALUE_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    return (
        versions_df.groupBy("claim_id")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            F.min("first").alias("first_received_at"),
            F.max("last").alias("last_received_at"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .filter(col("row_count") > 1)
    )


def orphan_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find EINs missing from both the company lookup and the declared headcounts.

    ``repaired_ein`` is set when the value matches a known EIN after normalization.
    """
    known_eins_df = (
        read_unioned_tables(spark, data_dir, ["company_lookup", "expected_counts"])
        .select("company_ein")
        .distinct()
    )
    orphans_df = (
        read_unioned_tables(spark, data_dir, RAW_TABLES)
        .dropna(subset="company_ein")
        .groupBy("table_name", "company_ein")
        .agg(count("*").alias("row_count"))
        .join(known_eins_df, "company_ein", "left_anti")
        .withColumn("standard", standard_ein("company_ein"))
    )
    repair_lookup_df = known_eins_df.select("company_ein", "company_ein").toDF(
        "standard", "repaired_ein"
    )
    return join_lookup(orphans_df, repair_lookup_df, ["standard"]).select(
        "table_name", "company_ein", "row_count", "repaired_ein"
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw claim row counts and amounts with the deduplicated, validly dated output.

    For each company, ``rows_in`` is the sum of the other four counts.
    """
    claims_df = read_table(spark, data_dir, "claims_raw")
    stages = {
        "in": claims_df.select("company_ein", "claim_id", "amount"),
        "latest": parse_claim_dates(latest_claims(claims_df)),
    }
    is_input = col("stage") == "in"
    is_latest = col("stage") == "latest"
    has_id = col("claim_id").isNotNull()
    has_valid_date = col("service_date").isNotNull()
    return (
        union_tables(stages, "stage")
        .groupBy("company_ein")
        .agg(
            count_if(is_input).alias("rows_in"),
            count_if(is_input & ~has_id).alias("rows_no_id"),
            (count_if(is_input & has_id) - count_if(is_latest)).alias(
                "rows_superseded"
            ),
            count_if(is_latest & ~has_valid_date).alias("rows_bad_date"),
            count_if(is_latest & has_valid_date).alias("rows_out"),
            total_cost(when(is_input, col("amount"))).alias("amount_in"),
            total_cost(when(is_latest & has_valid_date, col("amount"))).alias(
                "amount_out"
            ),
        )
    )
