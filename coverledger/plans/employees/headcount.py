"""Reconciliation of roster headcounts against the counts that companies declared."""

from pyspark.sql import DataFrame, SparkSession

from coverledger.operators.reconcile import GAPLESS_BANDS, reconcile_counts
from coverledger.plans.domain import latest_employees, with_inferred_ein
from coverledger.sources.reports import Report
from coverledger.sources.store import Store
from coverledger.sources.tables import read_table

ROSTER_REPORT = Report("sql_roster", order_by=["company_name"])


def build_roster_report(employees: DataFrame, expected: DataFrame) -> DataFrame:
    """Reconcile roster row counts with declared headcounts. ``company_name`` holds the EIN."""
    counts = reconcile_counts(employees, expected, ["company_ein"])
    return counts.withColumnRenamed("company_ein", "company_name")


def roster_mismatch_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare each company's declared headcount with its roster rows and classify the difference.

    Raw rows are counted, without deduplication or EIN inference. Publishes ``sql_roster``.
    """
    store = Store(spark, output_dir)
    employees, expected = (
        read_table(spark, data_dir, name, quarantine_in=store)
        for name in ("employees_raw", "expected_counts")
    )
    return ROSTER_REPORT.publish(store, build_roster_report(employees, expected))


def roster_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile headcounts after deduplication and EIN inference, including undeclared companies.

    Any remaining mismatch is real, not an artefact of duplicate or incomplete rows.
    """
    employees = with_inferred_ein(
        read_table(spark, data_dir, "employees_raw"),
        read_table(spark, data_dir, "company_lookup"),
    )
    people = latest_employees(employees.select("person_id", "file_pos", "company_ein"))
    expected = read_table(spark, data_dir, "expected_counts")
    return reconcile_counts(
        people, expected, ["company_ein"], GAPLESS_BANDS, include_unlisted=True
    )
